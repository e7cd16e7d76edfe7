"""Standardize zone names that differ only in case, whitespace or Unicode form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from meterline.operators.lookup import LookupTable
from meterline.sources.datasets import read_parquet
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import materialize

_ZONE_COLUMNS = ("pickup_zone", "dropoff_zone")


def build_spelling_map(trips: DataFrame) -> DataFrame:
    """Return each ``spelling`` in either zone column with its ``count`` and ``standard`` spelling.

    Spellings with the same normalized form belong to one zone. The canonical spelling is the most
    frequent one, with ties broken by code point order, or null if the normalized form is empty.
    """
    spellings = trips.select(explode(array(*_ZONE_COLUMNS)).alias("spelling")).dropna()
    counts = materialize(
        spellings.groupBy("spelling")
        .count()
        .withColumn("plain", _normalize_spelling("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("count"), "spelling")).alias(
        "standard"
    )
    canonical = LookupTable(
        counts.filter("plain != ''").groupBy("plain").agg(most_frequent), ["plain"]
    )
    return canonical.attach(counts, keep_unmatched=True).select(
        "spelling", "count", "standard"
    )


def write_cleaned_trips(trips: DataFrame, output_path: str) -> DataFrame:
    """Publish the ``spellings`` mapping and the cleaned ``trips``, and return the cleaned trips.

    Other columns are preserved, and ``changed`` flags rows where either zone was corrected.
    """
    spark = trips.sparkSession
    spelling_map = materialize(build_spelling_map(trips))
    variants = spelling_map.filter(~col("spelling").eqNullSafe(col("standard")))
    cleaned = trips.withColumn("changed", lit(False))
    for zone_col in _ZONE_COLUMNS:
        corrections = LookupTable(
            variants.toDF(zone_col, "_count", "_standard"), [zone_col]
        )
        has_correction = isnotnull("_count")
        canonical_zone = when(has_correction, col("_standard")).otherwise(col(zone_col))
        cleaned = (
            corrections.attach(cleaned, keep_unmatched=True)
            .withColumns(
                {zone_col: canonical_zone, "changed": col("changed") | has_correction}
            )
            .drop("_count", "_standard")
        )
    with VersionedFolder(Folder(spark, output_path)).publishing() as (
        staging_dir,
        published_dir,
    ):
        spelling_map.write.parquet((staging_dir / "spellings").path)
        cleaned.write.parquet((staging_dir / "trips").path)
    return read_parquet(spark, [(published_dir / "trips").path], cleaned.schema)


def _normalize_spelling(col_name: str) -> Column:
    """Apply NFKC normalization, convert to lowercase, and collapse and trim whitespace."""

    # Spark has no built-in Unicode normalization. The UDF processes each distinct spelling once.
    @arrow_udf("string")
    def normalize_and_lowercase(texts: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFKC", text).lower() for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return trim(
        regexp_replace(normalize_and_lowercase(col_name), r"\p{IsWhite_Space}+", " ")
    )
