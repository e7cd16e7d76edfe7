"""Entry points that run the trip listings and revenue reports on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.clock import TimeRange
from meterline.reports import listings, revenue, saved_filters
from meterline.reports.stored_totals import DailyRevenue
from meterline.sources.datasets import read_table
from meterline.sources.scratch import new_scratch_path
from meterline.sources.table import Load

REPORT_YEAR = 2023
REPORT_RANGE = TimeRange(datetime(2023, 1, 1), datetime(2024, 1, 1))
DST_RANGE = TimeRange(datetime(2023, 3, 12, 2, 30), datetime(2023, 11, 5, 1, 30))
REPORT_ZONE = "JFK"


def trips_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips picked up in 2023."""
    return listings.picked_up_in(read_table(spark, data_dir, "trips"), REPORT_YEAR)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up from 2023-03-12 02:30 (inclusive) to 2023-11-05 01:30 (exclusive)."""
    return listings.picked_up_in(read_table(spark, data_dir, "trips"), DST_RANGE)


def zone_trips_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips picked up at JFK, sorted and numbered by descending fare."""
    trips = read_table(spark, data_dir, "trips")
    return listings.numbered_by_fare(listings.picked_up_at(trips, REPORT_ZONE))


def top_fares_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest fares of 2023 per pickup zone."""
    return listings.top_fares(trips_in_year(spark, data_dir))


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per pickup zone, sorted and numbered by descending revenue."""
    zone_totals = revenue.revenue_by(read_table(spark, data_dir, "trips"))
    return revenue.numbered_by_revenue(zone_totals.drop("trip_count"))


def revenue_by_zone_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2023 trip count and revenue per pickup zone, sorted by descending revenue."""
    trips = listings.picked_up_in(read_table(spark, data_dir, "trips"), REPORT_RANGE)
    return revenue.numbered_by_revenue(revenue.revenue_by(trips))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per zone, with prior-month revenue, year-to-date total and rank."""
    return revenue.monthly_by_zone(read_table(spark, data_dir, "trips"))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by pickup zone and payment type, with subtotals and a grand total."""
    return revenue.subtotals(read_table(spark, data_dir, "trips"))


def route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue, median fare and mean duration per route."""
    return revenue.by_route(read_table(spark, data_dir, "trips"))


def saved_filter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue-by-zone report for every saved filter."""
    filters = read_table(spark, data_dir, "trip_filters")
    return saved_filters.revenue_per_filter(
        read_table(spark, data_dir, "trips"), filters
    )


def filter_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that each saved filter matches and removes."""
    filters = read_table(spark, data_dir, "trip_filters")
    return saved_filters.selectivity(read_table(spark, data_dir, "trips"), filters)


def revenue_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily revenue per zone, apply the change feed and return the summary."""
    trips = read_table(spark, data_dir, "trips")
    summary = DailyRevenue(spark, new_scratch_path(spark, "daily-revenue")).build(trips)
    summary.refresh(trips, read_table(spark, data_dir, "trip_feed"), Load("trip_feed"))
    return summary.read()
