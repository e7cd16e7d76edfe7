"""Streaming jobs that process all input in a data directory and return their final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.datasets import read_table, stream_table
from meterline.sources.scratch import new_scratch_path
from meterline.streaming.records import RecordLoader, RejectRateMonitor
from meterline.streaming.revenue import HourlyRevenue, LiveZoneRevenue
from meterline.streaming.trips import LatestTrips, start_append_stream
from meterline.trips.store import TripStore


def stream_records_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files as a stream, and return every record with its outcome."""
    loader = RecordLoader(spark, new_scratch_path(spark, "record-stream"))
    loader.start(stream_table(spark, data_dir, "record_files")).awaitTermination()
    return loader.tables().outcomes()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records, and return the hourly reject rates."""
    monitor = RejectRateMonitor(spark, new_scratch_path(spark, "reject-rates"))
    monitor.start(stream_table(spark, data_dir, "raw_records")).awaitTermination()
    return monitor.read()


def stream_append_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new trips into a copy of the trips table, and return them with their assigned ids."""
    store = TripStore(spark, new_scratch_path(spark, "trip-store"))
    store.create(read_table(spark, data_dir, "trips"), ids_are_unique=True)
    initial_manifest = store.table.manifest()
    start_append_stream(
        store, stream_table(spark, data_dir, "new_trips")
    ).awaitTermination()
    return store.table.read(since=initial_manifest)


def stream_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into an empty table, and return the latest version of each trip."""
    latest_trips = LatestTrips(spark, new_scratch_path(spark, "newest-trips"))
    latest_trips.start(stream_table(spark, data_dir, "trip_feed")).awaitTermination()
    return latest_trips.read()


def stream_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add streamed trips to the totals for existing trips, and return revenue by zone."""
    zone_revenue = LiveZoneRevenue(spark, new_scratch_path(spark, "live-revenue"))
    new_trips_df = stream_table(spark, data_dir, "new_trips")
    zone_revenue.start(
        read_table(spark, data_dir, "trips"), new_trips_df
    ).awaitTermination()
    return zone_revenue.read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips received within a day of pickup, by pickup hour and zone."""
    hourly_revenue = HourlyRevenue(spark, new_scratch_path(spark, "hourly-revenue"))
    hourly_revenue.start(stream_table(spark, data_dir, "new_trips")).awaitTermination()
    return hourly_revenue.read()
