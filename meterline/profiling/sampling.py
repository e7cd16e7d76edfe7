"""Deterministic trip sampling and sample-based estimates.

A trip's random value depends only on its id and the seed, so a sample is the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructType

from meterline.functions.draws import uniform
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_row_number
from meterline.reports.revenue import revenue_by
from meterline.reports.saved_filters import selectivity
from meterline.schemas import MONEY_SUM, TRIPS
from meterline.sources.datasets import read_parquet
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import materialize

# Candidate cutoffs, as multiples of the sampling rate. Each stratum uses the lowest sufficient one.
_CUTOFF_FACTORS = (1.05, 1.5, 4, 16)


def estimate_zone_revenue(
    trips: DataFrame, inverse_rate: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each zone's revenue from a Bernoulli sample at rate ``1 / inverse_rate``."""
    sample_df = trips.filter(
        uniform("trip_id", seed, "revenue preview") < 1 / inverse_rate
    )
    estimated_revenue = (coalesce("revenue", lit(0)) * inverse_rate).cast(MONEY_SUM)
    return revenue_by(sample_df).select(
        "pickup_zone",
        col("trip_count").alias("sampled_trips"),
        estimated_revenue.alias("estimated_revenue"),
    )


def stratified_sample(
    trips: DataFrame,
    inverse_rate: int = 100,
    seed: int = 0,
    stratum_col: str = "pickup_zone",
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / inverse_rate)`` of the ``n`` trips in each stratum.

    Selects the trips with the lowest random values. A first scan finds a cutoff per stratum that
    is guaranteed to retain enough rows, so little more than the sample is shuffled and sorted.
    """
    random_value = uniform("trip_id", seed, "stratified sample")
    quota = call_function("div", count("*") + (inverse_rate - 1), lit(inverse_rate))
    cutoffs = [factor / inverse_rate for factor in _CUTOFF_FACTORS]
    valid_cutoffs = [
        when(count_if(random_value < cutoff) >= quota, cutoff) for cutoff in cutoffs
    ]
    strata_df = trips.groupBy(stratum_col).agg(
        quota.alias("_quota"), coalesce(*valid_cutoffs, lit(1.0)).alias("_cutoff")
    )
    candidates_df = materialize(
        LookupTable(strata_df, [stratum_col])
        .attach(trips)
        .filter(random_value < col("_cutoff"))
    )
    ranked_df = with_row_number(
        candidates_df, "_place", [random_value, "trip_id"], within=[stratum_col]
    )
    return ranked_df.filter(col("_place") <= col("_quota")).select(trips.columns)


class SelectivityEstimator:
    """Estimates filter selectivity cheaply from a stored uniform sample of the filter columns.

    Unlike per-column histograms, the sample preserves correlations between zone, time and total.
    It does not grow with the table, and at 100,000 rows a fraction's standard error is below 0.0016.
    """

    SCHEMA = StructType(
        [TRIPS["pickup_zone"], TRIPS["pickup_datetime"], TRIPS["total_amount"]]
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)

    def build(
        self, trips: DataFrame, sample_size: int = 100_000, seed: int = 0
    ) -> SelectivityEstimator:
        """Replace the stored sample with up to ``sample_size`` trips, by lowest random value."""
        random_value = uniform("trip_id", seed, "filter summary")
        row_count = trips.count()
        if row_count > sample_size:
            trips = (
                trips.filter(random_value < sample_size / row_count)
                .orderBy(random_value)
                .limit(sample_size)
            )
        with VersionedFolder(self.root).publishing() as (staging_dir, _):
            trips.select(self.SCHEMA.names).write.parquet(staging_dir.path)
        return self

    def estimate(self, filters: DataFrame) -> DataFrame:
        """Estimate the fraction of trips that each filter matches, using only the stored sample."""
        sample_df = read_parquet(
            self.spark, [VersionedFolder(self.root).current().path], self.SCHEMA
        )
        fraction = col("matched_fraction").alias("estimated_fraction")
        return selectivity(sample_df, filters).select("filter_id", fraction)
