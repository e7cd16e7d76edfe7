"""Profiling jobs for the trips table that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.profiling import (
    correlation,
    drift,
    exact,
    histograms,
    independence,
    sampling,
    sketches,
)
from meterline.sources.datasets import read_table
from meterline.sources.scratch import new_scratch_path

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
CATEGORICAL_COLUMNS = ("pickup_zone", "dropoff_zone", "payment_type", "passenger_count")
AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")
MEASURE_COLUMNS = ("trip_distance", *AMOUNT_COLUMNS)
LAYOUT_COLUMNS = ("pickup_datetime", "pickup_zone", "fare_amount", "total_amount")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and distinct counts, minimum and maximum of every column."""
    return exact.profile(read_table(spark, data_dir, "trips"))


def column_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common values of each categorical and amount column, to reveal skew."""
    return exact.common_values(
        read_table(spark, data_dir, "trips"), [*CATEGORICAL_COLUMNS, *AMOUNT_COLUMNS]
    )


def column_histogram_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact percentiles of each timestamp, distance and amount column."""
    return histograms.histogram_bounds(
        read_table(spark, data_dir, "trips"), [*TIME_COLUMNS, *MEASURE_COLUMNS]
    )


def column_order_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each layout column with insertion order; near 1, clustering brings no benefit."""
    return correlation.order_correlation(
        read_table(spark, data_dir, "trips"), LAYOUT_COLUMNS
    )


def new_trips_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-column drift between the stored trips and the new trips."""
    new_trips = read_table(spark, data_dir, "new_trips")
    return drift.column_drift(
        read_table(spark, data_dir, "trips"),
        new_trips,
        CATEGORICAL_COLUMNS,
        MEASURE_COLUMNS,
    )


def filter_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's cardinality estimation error, assuming independent columns."""
    filters = read_table(spark, data_dir, "trip_filters")
    return independence.cardinality_estimate_errors(
        read_table(spark, data_dir, "trips"), filters
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, per pickup month and overall."""
    return sketches.distinct_by_month(read_table(spark, data_dir, "trips"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare quantiles for each pickup zone."""
    return sketches.fare_quantiles(read_table(spark, data_dir, "trips"))


def approx_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue per zone from a 10% random sample of the trips."""
    return sampling.estimate_zone_revenue(read_table(spark, data_dir, "trips"))


def approx_filter_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact summary of the trips, and use it to estimate each saved filter's selectivity."""
    estimator = sampling.SelectivityEstimator(
        spark, new_scratch_path(spark, "filter-summary")
    )
    estimator.build(read_table(spark, data_dir, "trips"))
    return estimator.estimate(read_table(spark, data_dir, "trip_filters"))


def zone_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample of the trips that includes every pickup zone."""
    return sampling.stratified_sample(read_table(spark, data_dir, "trips"))
