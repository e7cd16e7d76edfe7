"""Exact column profiles and most common values, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when
from pyspark.sql.types import DecimalType

from meterline.operators.grouping import top_n_per_group
from meterline.operators.shaping import fill_missing_keys
from meterline.profiling.values import (
    COLUMN_NAME_COL,
    SLOTS,
    as_number,
    has_value,
    value_counts,
)


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's row, null and distinct counts, and the min/max pair for its type.

    NaN counts as one distinct value but is never a minimum or maximum. 0.0 and -0.0 are equal.
    """
    columns = columns or df.columns
    count_aggs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(~has_value(), col("count"))),
        "distinct_count": count_if(has_value()),
    }
    min_max_aggs = [
        ("min_number", F.min, as_number()),
        ("max_number", F.max, as_number()),
        ("min_time", F.min, "time"),
        ("max_time", F.max, "time"),
    ]
    # Taking the min of a string would force a sort aggregate over all values. Grouping by the text
    # first lets a hash aggregate reduce the far more numerous IDs and timestamps.
    partial_stats = (
        value_counts(df, columns)
        .groupBy(COLUMN_NAME_COL, "text")
        .agg(
            *[expr.alias(name) for name, expr in count_aggs.items()],
            *[agg_fn(value).alias(name) for name, agg_fn, value in min_max_aggs],
        )
    )
    report = partial_stats.groupBy(COLUMN_NAME_COL).agg(
        *[F.sum(name).alias(name) for name in count_aggs],
        *[agg_fn(name).alias(name) for name, agg_fn, _ in min_max_aggs],
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    return fill_missing_keys(report, COLUMN_NAME_COL, columns, list(count_aggs))


def common_values(
    trips: DataFrame, columns: Sequence[str], top_n: int = 100
) -> DataFrame:
    """Return each column's ``top_n`` most frequent non-null values as text, breaking ties by text."""
    decimal_strings = [
        when(col(COLUMN_NAME_COL) == name, col("number").cast(data_type).cast("string"))
        for name in columns
        if isinstance(data_type := trips.schema[name].dataType, DecimalType)
    ]
    value_text = coalesce(
        *decimal_strings, *[col(slot).cast("string") for slot in SLOTS]
    )
    counts = value_counts(trips, columns).filter(has_value())
    formatted_counts = counts.select(
        COLUMN_NAME_COL,
        value_text.alias("value_text"),
        col("count").alias("trip_count"),
    )
    sort_keys = [-col("trip_count"), "value_text"]
    return top_n_per_group(
        formatted_counts, top_n, "value_rank", sort_keys, [COLUMN_NAME_COL]
    ).select(
        COLUMN_NAME_COL,
        "value_rank",
        "value_text",
        "trip_count",
        try_divide("trip_count", lit(trips.count())).alias("frequency"),
    )
