"""Correlation of columns with insertion order, which indicates whether clustering would help."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, sqrt, try_divide, when

from meterline.operators.ordering import with_running_totals
from meterline.operators.shaping import fill_missing_keys
from meterline.profiling.values import COLUMN_NAME_COL, SLOTS, has_value, stack_columns
from meterline.sources.scratch import materialize


def order_correlation(
    df: DataFrame, columns: Sequence[str], key_col: str = "trip_id"
) -> DataFrame:
    """Compute the Spearman correlation between a unique key and each column, ignoring nulls.

    A single pass in key order ranks the keys for all columns. Ties get their average rank, so each
    value needs only its count and the sum of its key ranks, which avoids joining ranks back to the
    rows. Ranks are centred first to keep the sums numerically stable at any row count.
    """
    non_null_flags = {
        f"has_{name}": col(name).isNotNull().cast("int") for name in columns
    }
    ranked = with_running_totals(
        df.select(key_col, *columns).withColumns(non_null_flags),
        list(non_null_flags),
        [key_col],
    )

    def centred_key_rank(name: str) -> Column:
        return col(f"has_{name}_through") - (col(f"has_{name}_total") + 1) / 2

    value_stats = (
        stack_columns(ranked, columns, key_rank=centred_key_rank)
        .filter(has_value())
        .groupBy(COLUMN_NAME_COL, *SLOTS)
        .agg(count("*").alias("count"), F.sum("key_rank").alias("key_ranks"))
    )
    value_rank = col("count_through") - (col("count") + col("count_total")) / 2
    n = F.sum("count").cast("double")
    sum_squares_product = (
        (n * n * n - n) / 12 * F.sum(col("count") * value_rank * value_rank)
    )
    correlation = try_divide(
        F.sum(value_rank * col("key_ranks")), sqrt(sum_squares_product)
    )
    clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    report = (
        with_running_totals(
            materialize(value_stats), ["count"], SLOTS, [COLUMN_NAME_COL]
        )
        .groupBy(COLUMN_NAME_COL)
        .agg(F.sum("count").alias("value_count"), clamped.alias("rank_correlation"))
    )
    return fill_missing_keys(report, COLUMN_NAME_COL, columns, ["value_count"])
