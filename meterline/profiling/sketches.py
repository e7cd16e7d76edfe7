"""Estimates from mergeable sketches, which need one scan and shuffle a few kilobytes per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from meterline.functions.clock import truncate_to_month

# 8,192 registers give a standard error of about 1.2%.
_LOG2_REGISTERS = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_by_month(trips: DataFrame) -> DataFrame:
    """Return exact row and null counts and approximate distinct counts per column and pickup month.

    ``period_name`` is ``yyyy-MM``, ``unknown`` for trips without a pickup time, or ``all``, whose
    estimate merges the monthly HyperLogLog sketches to avoid a second scan.
    """
    columns = trips.columns
    # Hashing normalizes all columns to one type and stops the sketch from skipping empty strings.
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in columns}
    column_aggs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            hll_sketch_agg(hash_expr, _LOG2_REGISTERS).alias("sketch"),
        )
        for name, hash_expr in hashes.items()
    ]
    month_name = regexp_replace(col("month").cast("string"), r"-01\z", "")
    monthly_df = (
        trips.groupBy(truncate_to_month(col("pickup_datetime")).alias("month"))
        .agg(count("*").alias("rows"), array(*column_aggs).alias("columns"))
        .select(
            coalesce(month_name, lit("unknown")).alias("name"),
            "rows",
            inline("columns"),
        )
        .withColumn("period_name", explode(array("name", lit("all"))))
    )
    zero_counts_df = trips.sparkSession.tvf.explode(lit(columns)).select(
        col("col").alias("column_name"),
        lit("all").alias("period_name"),
        lit(0).alias("rows"),
        lit(0).alias("filled"),
    )
    row_count = F.sum("rows")
    non_null_count = F.sum("filled")
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        monthly_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name", "period_name")
        .agg(
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            least(distinct_estimate, non_null_count).alias("distinct_estimate"),
        )
    )


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Return each zone's fare count and approximate median, 90th and 99th percentile fares."""
    percentiles = percentile_approx(
        "fare_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trips.filter(col("fare_amount").isNotNull())
        .groupBy("pickup_zone")
        .agg(
            count("*").alias("fare_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
