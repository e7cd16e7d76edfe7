"""Entry points for running trips table jobs against a data directory.

Jobs that modify the table use a copy in shared scratch space; the data directory is read-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from meterline.sources.datasets import read_table
from meterline.sources.scratch import new_scratch_path
from meterline.trips import audit, csv_export, csv_import, history, keys, spellings
from meterline.trips.generator import generate_random_trips
from meterline.trips.store import TripStore

MIN_GENERATED_TRIPS = 500_000


def _create_store(trips: DataFrame) -> TripStore:
    spark = trips.sparkSession
    return TripStore(spark, new_scratch_path(spark, "trip-store")).create(
        trips, ids_are_unique=True
    )


def _export_and_read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "trips")
    export = csv_export.export_trips(trips, new_scratch_path(spark, "trip-export"))
    return csv_export.exported_lines(spark, export.trips_path)


def generate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return synthetic trips, matching the input row count with a minimum of 500,000."""
    num_trips = max(MIN_GENERATED_TRIPS, read_table(spark, data_dir, "trips").count())
    return _create_store(generate_random_trips(spark, num_trips)).read()


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trips table with its declared schema and primary key, and return its rows."""
    return _create_store(read_table(spark, data_dir, "trips")).read()


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs from 1 to the new trips in arrival order, without inserting them."""
    new_trips = read_table(spark, data_dir, "new_trips")
    return keys.with_serial_ids(new_trips, new_trips.columns).rows


def append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new trips with consecutive serial IDs and return the inserted rows."""
    store = _create_store(read_table(spark, data_dir, "trips"))
    return store.append(read_table(spark, data_dir, "new_trips"))


def append_keyed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each feed batch atomically and return the outcome of every batch."""
    store = _create_store(read_table(spark, data_dir, "trips"))
    return store.insert_batches(read_table(spark, data_dir, "trip_feed"))


def trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new trips and corrections by ID and return the resulting table."""
    store = _create_store(read_table(spark, data_dir, "trips"))
    store.upsert(read_table(spark, data_dir, "trip_feed"))
    return store.read()


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every trip with its validity interval."""
    trips = read_table(spark, data_dir, "trips")
    feed = read_table(spark, data_dir, "trip_feed")
    return history.write_history(trips, feed, new_scratch_path(spark, "trip-history"))


def zone_spelling_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips with canonical zone spellings and return their zones and ``changed`` flag."""
    trips = read_table(spark, data_dir, "trips")
    cleaned = spellings.write_cleaned_trips(
        trips, new_scratch_path(spark, "cleaned-zones")
    )
    return cleaned.select("trip_id", "pickup_zone", "dropoff_zone", "changed")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys that inserting the whole feed would produce."""
    trips = read_table(spark, data_dir, "trips")
    feed = read_table(spark, data_dir, "trip_feed")
    return keys.find_key_violations(trips, feed)


def trip_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the trip ID sequence, which indicate failed inserts or lost rows."""
    return keys.find_id_gaps(read_table(spark, data_dir, "trips"))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trips that were inserted under a different ID."""
    return audit.find_duplicates(read_table(spark, data_dir, "trips"))


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that violate each consistency or range rule."""
    return audit.count_rule_violations(read_table(spark, data_dir, "trips"))


def trips_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines that match the schema as typed trips with their file and line number."""
    return csv_import.get_valid_lines(read_table(spark, data_dir, "trip_csv_lines"))


def trips_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines into a table keyed by trip ID, quarantining rejected lines."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return csv_import.import_trips(lines, new_scratch_path(spark, "trip-import")).trips


def trips_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that a load would reject, with the reject reason."""
    return csv_import.get_rejected_lines(read_table(spark, data_dir, "trip_csv_lines"))


def trips_csv_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each exported trip exists in the table and which columns differ."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return csv_import.reconcile(lines, read_table(spark, data_dir, "trips"))


def trips_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trips as CSV files, and return each trip's record as read back from them."""
    trip_id = substring_index("line_text", ",", 1).cast("long")
    return _export_and_read_lines(spark, data_dir).select(
        trip_id.alias("trip_id"), "line_text"
    )


def trips_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and re-import the trips to show what a downstream system would receive."""
    lines = _export_and_read_lines(spark, data_dir)
    return csv_import.import_trips(lines, new_scratch_path(spark, "trip-import")).trips
