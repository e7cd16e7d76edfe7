"""Declared schemas of the input tables and the expected value ranges for trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

TRIP_VALUES = StructType(
    [
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("pickup_zone", StringType()),
        StructField("dropoff_zone", StringType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", MONEY),
        StructField("tip_amount", MONEY),
        StructField("total_amount", MONEY),
        StructField("payment_type", StringType()),
    ]
)

TRIPS = StructType([StructField("trip_id", LongType()), *TRIP_VALUES])

NEW_TRIPS = StructType([StructField("received_at", TimestampNTZType()), *TRIP_VALUES])

TRIP_FEED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        *TRIPS,
    ]
)

TRIP_CSV_LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

TRIP_FILTERS = StructType(
    [
        StructField("filter_id", LongType()),
        StructField("pickup_zone", StringType()),
        StructField("pickup_from", TimestampNTZType()),
        StructField("pickup_before", TimestampNTZType()),
        StructField("total_min", MONEY),
        StructField("total_max", MONEY),
    ]
)

FILE_IDENTITY = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_path", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

RECORD_FILES = StructType([*FILE_IDENTITY, StructField("csv_text", StringType())])

RECORD_TEXT = StructType(
    [StructField(name, StringType()) for name in ("id", "name", "amount", "note")]
)

RAW_RECORDS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("read_at", TimestampNTZType()),
        *RECORD_TEXT,
    ]
)

# Expected zones, payment types and inclusive value ranges for trips. The generator samples from
# them, and the audit counts the stored trips that fall outside them.
ZONES = (
    "JFK",
    "LaGuardia",
    "Midtown",
    "Brooklyn",
    "Bronx",
    "Queens",
    "Harlem",
    "Staten Island",
)
PAYMENT_TYPES = ("credit_card", "cash", "no_charge", "dispute")
VALUE_RANGES = {
    "passenger_count": (1, 4),
    "trip_distance": (0, 30),
    "fare_amount": (5, 85),
    "tip_amount": (0, 20),
    "total_amount": (5, 105),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to their declared types."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise ValueError(f"the rows lack the declared columns {', '.join(missing)}")
    return df.select(
        [
            (
                field.name
                if actual_types[field.name] == field.dataType
                else col(field.name).cast(field.dataType)
            )
            for field in schema
        ]
    )
