"""Layout jobs that run on a data directory. Copies are written to shared scratch space."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterline.functions.clock import TimeRange
from meterline.operators.shaping import union_all
from meterline.plans.choice import rows_read_per_layout
from meterline.plans.copies import StoreCopies
from meterline.plans.layouts import LAYOUTS, ClusteredCopy
from meterline.plans.tuning import compare_layouts, benchmark_zone_copy
from meterline.reports.queries import REPORT_YEAR, REPORT_ZONE
from meterline.sources.datasets import read_table
from meterline.sources.scratch import materialize_as_table, new_scratch_path
from meterline.sources.table import Load
from meterline.trips.keys import with_serial_ids
from meterline.trips.store import TripStore

MIDSUMMER_RANGE = TimeRange(datetime(2023, 6, 15), datetime(2023, 7, 15))
HIGH_TOTAL_RANGE = (Decimal("100.00"), Decimal("105.00"))


def _create_copy(spark: SparkSession, data_dir: str, layout: str) -> ClusteredCopy:
    copy = LAYOUTS[layout](spark, new_scratch_path(spark, f"trips-{layout}"))
    copy.create(read_table(spark, data_dir, "trips"))
    return copy


def _create_layout_manager(spark: SparkSession, data_dir: str) -> StoreCopies:
    store = TripStore(spark, new_scratch_path(spark, "trip-store"))
    return StoreCopies(
        store.create(read_table(spark, data_dir, "trips"), ids_are_unique=True)
    )


def layout_zone_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trips by zone and fare, and return each trip's position within its zone."""
    trips = _create_copy(spark, data_dir, "by_zone_fare").with_zone_positions()
    return trips.select("trip_id", "pickup_zone", "fare_amount", "zone_position")


def layout_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trips by pickup time, and read mid-June to mid-July 2023 from the copy."""
    return _create_copy(spark, data_dir, "by_time").picked_up_in(MIDSUMMER_RANGE)


def layout_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trips by total, and read those with totals of 100.00 to 105.00 from the copy."""
    return _create_copy(spark, data_dir, "by_total").with_total_between(
        *HIGH_TOTAL_RANGE
    )


def layout_refresh_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new trips to the time-clustered copy, and return the growth per month."""
    copy = _create_copy(spark, data_dir, "by_time")
    max_id = read_table(spark, data_dir, "trips").agg(F.max("trip_id")).first()[0] or 0
    new_trips = read_table(spark, data_dir, "new_trips")
    baseline = copy.table.manifest()
    copy.add(
        with_serial_ids(new_trips, new_trips.columns, max_id + 1).rows,
        Load("new_trips"),
    )
    return copy.growth_by_month(baseline)


def layouts_follow_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table, refresh all three copies, and return each copy's trips."""
    manager = _create_layout_manager(spark, data_dir)
    for layout in LAYOUTS:
        manager[layout].create()
    manager.store.upsert(read_table(spark, data_dir, "trip_feed"))
    manager.refresh()
    return union_all(
        manager[layout].trips().select(lit(layout).alias("layout"), "*")
        for layout in LAYOUTS
    )


def layout_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the zone/fare copy twice and drop it twice, listing JFK trips after each step."""
    report = materialize_as_table(
        benchmark_zone_copy(_create_layout_manager(spark, data_dir), REPORT_ZONE)
    )
    return report.drop("step_seconds", "listing_seconds")


def report_before_after_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each common query's row count and amount sum per layout, verifying that they match."""
    trips = read_table(spark, data_dir, "trips")
    return compare_layouts(trips, REPORT_YEAR, REPORT_ZONE).drop("seconds")


def layout_choice_for_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of trips each saved filter would scan per layout, and its best layout."""
    filters = read_table(spark, data_dir, "trip_filters")
    return rows_read_per_layout(read_table(spark, data_dir, "trips"), filters)
