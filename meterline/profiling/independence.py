"""Cardinality estimation errors caused by assuming that columns are independent.

A query planner estimates a filter's cardinality by multiplying the selectivities of its predicates.
Correlated columns, such as an airport zone and its high totals, make that estimate inaccurate and
lead to poor plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    product,
    struct,
    when,
)

from meterline.reports.saved_filters import selectivity

_FULL_FILTER = "whole"
_PREDICATE_COLUMNS = {
    "zone": ["pickup_zone"],
    "time": ["pickup_from", "pickup_before"],
    "total": ["total_min", "total_max"],
}


def cardinality_estimate_errors(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each filter's ``matched`` trip count, ``independent_estimate`` and ``error_factor``.

    The error factor (q-error) is the larger count divided by the smaller, with both floored at 1.
    """
    is_full_filter = col("filter_id.part") == _FULL_FILTER
    matched = F.max(when(is_full_filter, col("matched")))
    combined_selectivity = product(when(~is_full_filter, col("matched_fraction")))
    estimate = coalesce(
        combined_selectivity * F.max(col("matched") + col("removed")), lit(0.0)
    )
    clamped_counts = [greatest(count, lit(1)) for count in (matched, estimate)]
    error_factor = greatest(*clamped_counts) / least(*clamped_counts)
    return (
        selectivity(trips, _expand_filter_predicates(filters))
        .groupBy(col("filter_id.of").alias("filter_id"))
        .agg(
            matched.alias("matched"),
            estimate.alias("independent_estimate"),
            error_factor.alias("error_factor"),
        )
    )


def _expand_filter_predicates(filters: DataFrame) -> DataFrame:
    """Expand each filter into the full filter plus one per column with only that column's predicates."""
    part = col("part")
    return filters.withColumn(
        "part", explode(lit([_FULL_FILTER, *_PREDICATE_COLUMNS]))
    ).select(
        struct(col("filter_id").alias("of"), part).alias("filter_id"),
        *[
            when(part.isin(_FULL_FILTER, dimension), col(predicate_col)).alias(
                predicate_col
            )
            for dimension, predicate_cols in _PREDICATE_COLUMNS.items()
            for predicate_col in predicate_cols
        ],
    )
