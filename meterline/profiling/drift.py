"""Distribution drift between stored and incoming rows, used to detect stale statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from meterline.operators.grouping import sum_per_key
from meterline.operators.ordering import with_running_totals
from meterline.operators.shaping import fill_missing_keys
from meterline.profiling.values import (
    COLUMN_NAME_COL,
    SLOTS,
    is_orderable,
    value_counts,
)
from meterline.sources.scratch import materialize


def column_drift(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    categorical_cols: Sequence[str],
    ordered_cols: Sequence[str],
) -> DataFrame:
    """Measure each column's drift between the stored and incoming distributions, from 0 to 1.

    Categorical columns use the total variation distance. Ordered columns use the maximum difference
    between the two empirical CDFs (the Kolmogorov-Smirnov statistic). Null and NaN are excluded.
    """
    columns = [*categorical_cols, *ordered_cols]
    group_cols = [COLUMN_NAME_COL, *SLOTS]
    count = col("count")
    zero = lit(0)
    stored_counts = value_counts(stored_df, columns).select(
        *group_cols, count.alias("stored"), zero.alias("new")
    )
    incoming_counts = value_counts(incoming_df, columns).select(
        *group_cols, zero, count
    )
    counts = sum_per_key(
        stored_counts.union(incoming_counts).filter(is_orderable()), group_cols
    )

    def abs_frequency_diff(suffix: str) -> Column:
        stored_frequency = try_divide(f"stored{suffix}", "stored_total")
        return F.abs(stored_frequency - try_divide(f"new{suffix}", "new_total"))

    is_categorical = col(COLUMN_NAME_COL).isin(list(categorical_cols))
    total_variation = F.sum(abs_frequency_diff("")) / 2
    distance = (
        when(~is_categorical, F.max(abs_frequency_diff("_through")))
        .when(total_variation > 1, 1.0)
        .otherwise(total_variation)
    )
    report = (
        with_running_totals(
            materialize(counts), ["stored", "new"], SLOTS, [COLUMN_NAME_COL]
        )
        .groupBy(COLUMN_NAME_COL)
        .agg(
            F.sum("stored").alias("stored_values"),
            F.sum("new").alias("new_values"),
            distance.alias("drift"),
        )
    )
    measure = when(is_categorical, "total_variation").otherwise("cumulative_gap")
    return fill_missing_keys(
        report, COLUMN_NAME_COL, columns, ["stored_values", "new_values"]
    ).select(
        COLUMN_NAME_COL,
        measure.alias("measure"),
        "stored_values",
        "new_values",
        "drift",
    )
