"""Data quality checks for problems that the trips schema and primary key cannot prevent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from meterline.operators.lookup import LookupTable
from meterline.schemas import PAYMENT_TYPES, TRIP_VALUES, VALUE_RANGES
from meterline.sources.scratch import materialize


def in_range(col_name: str) -> Column:
    """Return whether a column is in its expected range. NaN gives false, and null gives null."""
    return col(col_name).between(*VALUE_RANGES[col_name])


def _violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition, which is null if a required value is missing."""
    return {
        "dropoff_before_pickup": col("dropoff_datetime") < col("pickup_datetime"),
        "total_mismatch": col("total_amount") != col("fare_amount") + col("tip_amount"),
        "passenger_range": ~in_range("passenger_count"),
        "distance_range": ~in_range("trip_distance"),
        "fare_range": ~in_range("fare_amount"),
        "tip_range": ~in_range("tip_amount"),
        "total_range": ~in_range("total_amount"),
        "unknown_payment": ~col("payment_type").isin(*PAYMENT_TYPES),
    }


def passes_rules(*rule_names: str) -> Column:
    """Return whether a trip violates none of the named rules. Defaults to all rules."""
    rules = _violation_conditions()
    return ~greatest(lit(False), *[rules[name] for name in rule_names or rules])


def count_rule_violations(trips_df: DataFrame) -> DataFrame:
    """Count the checked, unchecked and violating trips for each rule in a single scan."""
    rules = _violation_conditions()
    flags_df = trips_df.select(
        "trip_id", *[condition.alias(name) for name, condition in rules.items()]
    )
    rule_metrics = [
        struct(
            lit(name).alias("rule_name"),
            count(name).alias("checked"),
            (count("*") - count(name)).alias("unchecked"),
            count_if(name).alias("violations"),
            F.min(when(col(name), col("trip_id"))).alias("first_trip_id"),
        )
        for name in rules
    ]
    return flags_df.agg(array(*rule_metrics).alias("findings")).select(
        inline("findings")
    )


def find_duplicates(trips_df: DataFrame) -> DataFrame:
    """Return trips that match a lower-id trip on all non-key columns, with the original's id.

    Candidates are found by shuffling a 64-bit hash of each trip. The full table is shuffled only
    if there are too many duplicate hashes even for a Bloom filter. Candidates are then compared
    by value, so hash collisions cannot cause false positives.
    """
    value_cols = TRIP_VALUES.names
    hashed_df = trips_df.withColumn("fingerprint", xxhash64(*value_cols))
    duplicate_hashes_df = (
        hashed_df.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    candidates_df = materialize(
        LookupTable(duplicate_hashes_df, ["fingerprint"]).matching(hashed_df)
    )
    groups_df = candidates_df.groupBy(*value_cols).agg(
        F.min("trip_id").alias("original_trip_id"), count("*").alias("copies")
    )
    return (
        LookupTable(groups_df, value_cols)
        .attach(candidates_df)
        .filter(col("trip_id") != col("original_trip_id"))
        .select("trip_id", "original_trip_id", "copies", "total_amount")
    )
