"""Estimate each zone's typical fare range by iterative three-sigma clipping.

Trips are scanned once and aggregated to a count per zone and distinct fare. A zone with few enough
distinct fares is then clipped to convergence in a single task. Larger zones use distributed
iterations until they converge or fit in a task. All clipping decisions use integer arithmetic.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate, count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf, when

from meterline import settings
from meterline.operators.lookup import LookupTable
from meterline.operators.shaping import union_all
from meterline.schemas import MONEY
from meterline.sources.folders import Folder
from meterline.sources.scratch import (
    materialize,
    materialize_as_table,
    temporary_folder,
)

# Pickle by value so executors can run this module's helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_SIGMAS = 3
_ZONE_KEYS = ["pickup_zone"]
_CLIPPED_SCHEMA = (
    "pickup_zone string, fare_count long, kept_count long, lowest long, highest long, "
    "mean double, rounds int"
)


def sigma_clip_fares(trips: DataFrame) -> DataFrame:
    """Return each zone's ``fare_count``, ``rounds``, and retained fare count, range and mean.

    Each iteration removes all fares more than three population standard deviations from the mean
    of the remaining fares; ``rounds`` counts the iterations that removed at least one fare.
    """
    counts = (
        trips.where(col("fare_amount").isNotNull())
        .groupBy(*_ZONE_KEYS, "fare_amount")
        .count()
    )
    cents = (col("fare_amount") * 100).cast("long")
    fares = materialize(counts.select(*_ZONE_KEYS, cents.alias("cents"), "count"))
    with temporary_folder(trips.sparkSession, "clipping") as temp_dir:
        partial_stats = materialize(union_all(_iter_clipping_passes(fares, temp_dir)))
    return partial_stats.groupBy(*_ZONE_KEYS).agg(
        F.sum("fare_count").alias("fare_count"),
        F.max("kept_count").alias("kept_count"),
        _cents_to_money(F.max("lowest")).alias("min_kept"),
        _cents_to_money(F.max("highest")).alias("max_kept"),
        (F.max("mean") / 100).alias("mean_kept"),
        F.max("rounds").alias("rounds"),
    )


def _iter_clipping_passes(fares: DataFrame, temp_dir: Folder) -> Iterator[DataFrame]:
    """Yield partial results; each pass fully clips zones that fit in a task and the rest once."""
    max_rows = settings.TASK_MAX_ROWS.of(fares.sparkSession)
    for iteration in count():
        zone_sizes = fares.groupBy(*_ZONE_KEYS).agg(F.count("*").alias("width"))
        large_zones = LookupTable(
            zone_sizes.where(col("width") > max_rows).drop("width"), _ZONE_KEYS
        )
        small_zone_stats = (
            large_zones.not_matching(fares)
            .groupBy(*_ZONE_KEYS)
            .applyInPandas(_clip_zone, _CLIPPED_SCHEMA)
        )
        yield small_zone_stats.withColumn("rounds", col("rounds") + iteration)
        if not large_zones.row_count:
            return
        partial_stats, fares = _clip_once(large_zones.matching(fares))
        fares = materialize_as_table(fares, temp_dir)
        yield partial_stats.withColumn("rounds", lit(iteration))


def _cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") * Decimal("0.01")).cast(MONEY)


def _clip_bounds(num_fares: int, total: int, sum_sq: int) -> tuple[int, int]:
    """Return the inclusive integer bounds within ``CLIP_SIGMAS`` standard deviations of the mean.

    This runs in Python because the intermediate products overflow Spark's widest decimal type.
    """
    scaled_margin = math.isqrt(CLIP_SIGMAS**2 * (num_fares * sum_sq - total * total))
    return -((scaled_margin - total) // num_fares), (total + scaled_margin) // num_fares


def _clip_zone(fares: pd.DataFrame) -> pd.DataFrame:
    """Clip one zone to convergence. Prefix sums reduce each iteration to two binary searches."""
    fares = fares.sort_values("cents")
    cents = fares["cents"].tolist()
    counts = fares["count"].tolist()
    prefix_sums = [
        list(
            accumulate((n * value**power for value, n in zip(cents, counts)), initial=0)
        )
        for power in range(3)
    ]
    start, end = 0, len(cents)
    for iteration in count():
        num_fares, total, sum_sq = (
            prefix[end] - prefix[start] for prefix in prefix_sums
        )
        low, high = _clip_bounds(num_fares, total, sum_sq)
        if low <= cents[start] and cents[end - 1] <= high:
            zone = fares["pickup_zone"].iat[0]
            inlier_stats = (num_fares, cents[start], cents[end - 1], total / num_fares)
            return pd.DataFrame([(zone, prefix_sums[0][-1], *inlier_stats, iteration)])
        start, end = bisect_left(cents, low, start, end), bisect_right(
            cents, high, start, end
        )


def _clip_once(fares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one distributed clipping iteration.

    Returns per-zone statistics for the fares that were clipped or whose zone has converged, and
    the remaining fares for the next iteration.
    """
    cents = col("cents").cast("decimal(11,0)")
    weight = col("count").cast("decimal(14,0)")
    bounds_udf = udf(lambda *sums: _clip_bounds(*map(int, sums)), "low long, high long")
    sums = F.sum("count"), F.sum(weight * cents), F.sum(weight * cents * cents)
    zone_bounds = fares.groupBy(*_ZONE_KEYS).agg(
        bounds_udf(*sums).alias("limits"),
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
    )
    low = col("limits.low")
    high = col("limits.high")
    zone_bounds = zone_bounds.withColumn(
        "settled", (low <= col("lowest")) & (col("highest") <= high)
    )
    fares_with_bounds = LookupTable(zone_bounds, _ZONE_KEYS).attach(fares)
    needs_next_pass = ~col("settled") & col("cents").between(low, high)
    inlier_aggs = {
        "kept_count": F.sum("count"),
        "lowest": F.min("cents"),
        "highest": F.max("cents"),
        "mean": F.sum(weight * cents).cast("double") / F.sum("count"),
    }
    partial_stats = (
        fares_with_bounds.where(~needs_next_pass)
        .groupBy(*_ZONE_KEYS, "settled")
        .agg(
            F.sum("count").alias("fare_count"),
            *[
                when(col("settled"), expr).alias(name)
                for name, expr in inlier_aggs.items()
            ],
        )
        .drop("settled")
    )
    return partial_stats, fares_with_bounds.where(needs_next_pass).select(fares.columns)
