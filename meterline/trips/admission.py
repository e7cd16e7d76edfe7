"""Primary key validation for batches that are inserted atomically and in order.

A batch is rejected if an earlier *accepted* batch contains one of its ids, so each outcome can
depend on all earlier ones. This only matters for ids shared by several otherwise valid batches.
Those (batch, id) pairs are range-partitioned into slices of bounded size, and each task processes
its slice in order. A batch that depends on an earlier slice stays pending until the next pass. The
first slice has no such dependency, so a chain of conflicts of any length needs extra passes only
where it crosses a slice boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, lit, when

from meterline.operators.grouping import sum_per_key
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import SLICE_COL, RangeSlices
from meterline.operators.shaping import union_all
from meterline.sources.folders import Folder
from meterline.sources.scratch import (
    materialize,
    materialize_as_table,
    temporary_folder,
)

ACCEPTED = "accepted"
# A batch that spans slices takes the maximum of its per-slice statuses.
_CLEAR, _OPEN, _BLOCKED = range(3)


def batch_outcomes(existing_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return each batch's ``row_count``, ``outcome`` and number of rows ``inserted``.

    The outcome is the first match among ``null_key``, ``repeated_key`` (within the batch),
    ``existing_key`` (in the table or an earlier accepted batch) and ``accepted``.
    """
    claims_df = _count_key_claims(existing_df, feed_df)
    reject_reason = (
        when(bool_or(isnull("trip_id")), "null_key")
        .when(F.max("rows") > 1, "repeated_key")
        .when(F.max("stored") > 0, "existing_key")
    )
    batch_lookup = LookupTable(
        claims_df.groupBy("batch_id").agg(
            F.sum("rows").alias("row_count"), reject_reason.alias("fault")
        ),
        ["batch_id"],
    )
    conflicts_df = batch_lookup.attach(claims_df.where(col("batches") > 1)).where(
        isnull("fault")
    )
    with temporary_folder(feed_df.sparkSession, "admission") as temp_dir:
        rejected_dfs = [
            rejected_df.withColumns({"row_count": lit(0), "fault": lit("existing_key")})
            for rejected_df in _iter_conflicting_batches(
                materialize(conflicts_df.select("batch_id", "trip_id")), temp_dir
            )
        ]
    return (
        union_all([batch_lookup.table, *rejected_dfs])
        .groupBy("batch_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            coalesce(F.max("fault"), lit(ACCEPTED)).alias("outcome"),
        )
        .withColumn(
            "inserted", col("row_count") * (col("outcome") == ACCEPTED).cast("long")
        )
    )


def _count_key_claims(existing_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return one row per batch and trip id, with its row count in ``rows``.

    Ids shared with another batch or the table also get ``batches``, the number of batches that
    contain the id, and ``stored``, which is 1 if the id exists in the table.
    """
    claims_df = materialize(
        feed_df.groupBy("batch_id", "trip_id").agg(count("*").alias("rows"))
    )
    feed_ids = LookupTable(claims_df.select("trip_id").distinct(), ["trip_id"])
    batch_keys_df = claims_df.select(
        "trip_id", lit(1).alias("batches"), lit(0).alias("stored")
    )
    table_keys_df = feed_ids.matching(existing_df.select("trip_id")).select(
        "trip_id", lit(0), lit(1)
    )
    key_counts_df = sum_per_key(batch_keys_df.union(table_keys_df), ["trip_id"])
    shared_ids = LookupTable(
        key_counts_df.where(col("batches") + col("stored") > 1), ["trip_id"]
    )
    return shared_ids.attach(claims_df, keep_unmatched=True)


def _iter_conflicting_batches(
    claims_df: DataFrame, temp_dir: Folder
) -> Iterator[DataFrame]:
    """Yield the batches found in each pass to share an id with an earlier accepted batch."""
    while not claims_df.isEmpty():
        slices = RangeSlices.cut(claims_df, ["batch_id", "trip_id"])
        status_lookup = LookupTable(_resolve_batch_statuses(slices), ["batch_id"])
        yield status_lookup.table.where(col("verdict") == _BLOCKED).select("batch_id")
        if slices.count == 1:
            return
        with_status_df = status_lookup.attach(claims_df)
        accepted_ids_df = with_status_df.where(col("verdict") == _CLEAR).select(
            "trip_id"
        )
        pending_df = with_status_df.where(col("verdict") == _OPEN).drop("verdict")
        rejected_df = (
            LookupTable(accepted_ids_df, ["trip_id"])
            .matching(pending_df)
            .select("batch_id")
            .distinct()
        )
        rejected_lookup = LookupTable(rejected_df, ["batch_id"])
        yield rejected_lookup.table
        claims_df = materialize_as_table(
            rejected_lookup.not_matching(pending_df), temp_dir
        )


def _resolve_batch_statuses(slices: RangeSlices) -> DataFrame:
    """Mark each batch accepted (``_CLEAR``), rejected (``_BLOCKED``) or pending (``_OPEN``)."""

    # Nested so that it is serialized to the executors by value.
    def resolve_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch_id")
        ids_by_batch: dict[int, list[int]] = {}
        for batch_id, trip_id in zip(pdf["batch_id"].tolist(), pdf["trip_id"].tolist()):
            ids_by_batch.setdefault(batch_id, []).append(trip_id)
        accepted_ids: set[int] = set()
        pending_ids = set(
            pdf.loc[pdf["first_slice"] < pdf[SLICE_COL], "trip_id"].tolist()
        )
        # A slice's first batch may start in the previous slice and could still be rejected there.
        boundary_batch_id = (
            next(iter(ids_by_batch)) if pdf[SLICE_COL].iat[0] > 0 else None
        )
        statuses = []
        for batch_id, trip_ids in ids_by_batch.items():
            status = _BLOCKED
            if accepted_ids.isdisjoint(trip_ids):
                status = _CLEAR if pending_ids.isdisjoint(trip_ids) else _OPEN
                is_accepted = status == _CLEAR and batch_id != boundary_batch_id
                (accepted_ids if is_accepted else pending_ids).update(trip_ids)
            statuses.append((batch_id, status))
        return pd.DataFrame(statuses, columns=["batch_id", "verdict"])

    claims_df = slices.rows.withColumn("first_slice", lit(0))
    if slices.count > 1:
        first_slices_df = slices.rows.groupBy("trip_id").agg(
            F.min(SLICE_COL).alias("first_slice")
        )
        claims_df = LookupTable(first_slices_df, ["trip_id"]).attach(slices.rows)
    return (
        RangeSlices(claims_df, slices.count)
        .shuffled()
        .groupBy(SLICE_COL)
        .applyInPandas(resolve_slice, "batch_id long, verdict int")
        .groupBy("batch_id")
        .agg(F.max("verdict").alias("verdict"))
    )
