"""Inspect and profile CSV files before loading. All functions take records from a CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    size,
    when,
)

from meterline.functions.csv_text import field_at


def fields_by_name(records: DataFrame) -> DataFrame:
    """Return one row per record and distinct header name, with the field as a string or null."""
    fields_df = _explode_named_fields(records.filter(col("record_no") > 0))
    return fields_df.select("file_id", "record_no", "column_name", "field_text")


def ragged_records(records: DataFrame) -> DataFrame:
    """Return records whose field count differs from their header's, with any extra fields."""
    expected_count = col("header_fields")
    actual_count = size("fields")
    extra_fields = F.slice(
        "fields", expected_count + 1, greatest(actual_count - expected_count, lit(0))
    )
    return records.filter(
        (col("record_no") > 0) & (actual_count != expected_count)
    ).select(
        "file_id",
        "record_no",
        "header_fields",
        actual_count.alias("record_fields"),
        extra_fields.alias("surplus"),
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Return file and record counts, value statistics and the landing time range per header name.

    Pre-aggregating by name and value avoids skew from names that appear in every file.
    """
    is_header = col("record_no") == 0
    value = col("field_text")
    value_counts_df = (
        _explode_named_fields(records)
        .groupBy("column_name", when(~is_header, value).alias("field_text"))
        .agg(
            count_if(is_header).alias("files"),
            count_if(~is_header).alias("records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    return value_counts_df.groupBy("column_name").agg(
        F.sum("files").alias("files"),
        F.sum("records").alias("records"),
        F.sum(when(value.isNull(), 0).otherwise(col("records"))).alias("filled"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )


def _explode_named_fields(records: DataFrame) -> DataFrame:
    exploded_df = records.select(
        "*", explode("positions").alias("column_name", "position")
    )
    return exploded_df.withColumn(
        "field_text", field_at(col("fields"), col("position"))
    )
