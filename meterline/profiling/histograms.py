"""Exact equi-depth histograms, for estimating range selectivity and balancing partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from meterline.functions.clock import truncate_to_hour
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_running_totals
from meterline.profiling.values import (
    COLUMN_NAME_COL,
    SLOTS,
    as_number,
    is_orderable,
    slot_for_type,
    stack_columns,
)
from meterline.sources.scratch import materialize


def histogram_bounds(
    df: DataFrame, columns: Sequence[str], num_buckets: int = 100
) -> DataFrame:
    """Compute equi-depth histogram bounds for each numeric or timestamp column.

    For ``n`` sorted values, bound ``k`` is at position ``ceil(k * n / num_buckets)``, at least 1.
    Null and NaN are excluded. Timestamps have high cardinality, so they are first counted by hour,
    and only the hours that contain a bound are reread and sorted.
    """
    values = stack_columns(df, columns).filter(is_orderable())
    coarse_counts = (
        values.withColumn("time", truncate_to_hour(col("time")))
        .groupBy(COLUMN_NAME_COL, *SLOTS)
        .count()
    )
    bound_position = expr(
        f"(bound_no * count_total + {num_buckets - 1}) div {num_buckets}"
    )
    targets = (
        with_running_totals(
            materialize(coarse_counts), ["count"], SLOTS, [COLUMN_NAME_COL]
        )
        .withColumn("bound_no", explode(_matching_bound_numbers(num_buckets)))
        .withColumn(
            "position", greatest(bound_position, lit(1)) - _preceding_row_count()
        )
    )
    targets = materialize(
        targets.select(
            COLUMN_NAME_COL, "bound_no", "position", as_number().alias("number"), "time"
        )
    )
    bounds = targets.filter(isnull("time")).drop("position")
    time_cols = [
        name for name in columns if slot_for_type(df.schema[name].dataType) == "time"
    ]
    if time_cols:
        time_bounds = _timestamps_at_positions(
            stack_columns(df, time_cols), targets.filter(col("time").isNotNull())
        )
        bounds = bounds.unionByName(time_bounds, allowMissingColumns=True)
    return bounds.toDF(COLUMN_NAME_COL, "bound_no", "number_bound", "time_bound")


def _preceding_row_count() -> Column:
    return col("count_through") - col("count")


def _matching_bound_numbers(num_buckets: int) -> Column:
    """Return the indexes of the bounds that fall on the current value, or null if there are none."""

    def last_bound_within(row_count: Column) -> Column:
        return call_function("div", row_count * num_buckets, col("count_total")).cast(
            "int"
        )

    first_bound = when(_preceding_row_count() == 0, 0).otherwise(
        last_bound_within(_preceding_row_count()) + 1
    )
    last_bound = last_bound_within(col("count_through"))
    return when(first_bound <= last_bound, sequence(first_bound, last_bound))


def _timestamps_at_positions(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the timestamp at each target position within its hour."""
    join_keys = [COLUMN_NAME_COL, "hour"]
    positions = collect_list(struct("bound_no", "position")).alias("wanted")
    hour_lookup = LookupTable(
        targets.groupBy(COLUMN_NAME_COL, col("time").alias("hour")).agg(positions),
        join_keys,
    )
    candidates = hour_lookup.matching(
        values.withColumn("hour", truncate_to_hour(col("time")))
    )
    counts = materialize(candidates.groupBy(*join_keys, "time").count())
    return (
        hour_lookup.attach(with_running_totals(counts, ["count"], ["time"], join_keys))
        .select("*", inline("wanted"))
        .filter(
            col("position").between(_preceding_row_count() + 1, col("count_through"))
        )
        .select(COLUMN_NAME_COL, "bound_no", "time")
    )
