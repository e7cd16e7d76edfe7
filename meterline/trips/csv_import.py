"""Parse, validate and import exported trip CSV lines against the declared schema.

Input DataFrames have the columns ``file_id``, ``line_no`` and ``line_text``, and come from a table
or from ``sources.csv_files.file_lines``. The pair (``file_id``, ``line_no``) must be unique. Empty
lines and header lines are skipped wherever they appear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from meterline.functions.csv_text import is_well_quoted, split_fields
from meterline.functions.typed_text import parse_value
from meterline.operators.figures import ObservedMetrics
from meterline.operators.lookup import LookupTable
from meterline.operators.shaping import with_columns_once
from meterline.schemas import TRIP_CSV_LINES, TRIP_VALUES, TRIPS
from meterline.sources.datasets import read_parquet
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import (
    materialize,
    materialize_as_table,
    temporary_folder,
)

REJECTED_LINES = StructType(
    [
        *TRIP_CSV_LINES,
        StructField("reject_reason", StringType()),
        StructField("bad_column", StringType()),
    ]
)
_HEADER_PREFIX = "trip_id,"
_LINE_KEY = ["file_id", "line_no"]


@dataclass(frozen=True)
class ImportedTrips:
    """The output tables of an import: loaded trips and rejected lines."""

    trips: DataFrame
    refused: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed trip columns and flag each invalid line with its first error.

    ``reject_reason`` is ``field_count``, ``missing_key``, ``bad_value`` (with the leftmost invalid
    column in ``bad_column``), or null for a valid line. Empty fields are parsed as null.
    """
    line_text = col("line_text")
    data_lines = _filter_data_lines(lines)
    raw_cols = {
        f"_{name}": get("_fields", index) for index, name in enumerate(TRIPS.names)
    }
    typed_cols = {
        field.name: parse_value(col(f"_{field.name}"), field.dataType)
        for field in TRIPS
    }
    parsed = (
        data_lines.withColumn("_fields", split_fields(line_text))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
    )

    parse_errors = [
        when((col(f"_{name}") != "") & isnull(name), name) for name in TRIPS.names
    ]
    reject_reason = (
        when(
            (size("_fields") != len(TRIPS)) | ~is_well_quoted(line_text), "field_count"
        )
        .when(col("_trip_id") == "", "missing_key")
        .when(col("_misfit").isNotNull(), "bad_value")
    )
    validated = with_columns_once(
        parsed.withColumn("_misfit", coalesce(*parse_errors)),
        {"reject_reason": reject_reason},
    )
    bad_column = when(col("reject_reason") == "bad_value", col("_misfit"))
    return validated.select(
        *lines.columns, *TRIPS.names, "reject_reason", bad_column.alias("bad_column")
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines as typed trips with file and line number. IDs are not deduplicated."""
    valid_lines = parse_lines(lines).filter(isnull("reject_reason"))
    return valid_lines.select("file_id", "line_no", *TRIPS.names)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that violate the schema or primary key, with their text and reject reason."""
    validated = _flag_duplicate_keys(parse_lines(lines).drop(*TRIP_VALUES.names))
    return _get_rejects_with_text(validated, lines).select(REJECTED_LINES.names)


def import_trips(lines: DataFrame, output_path: str) -> ImportedTrips:
    """Split all data lines into ``trips`` and ``refused`` and publish both as a new version."""
    root = Folder(lines.sparkSession, output_path)
    input_metrics = ObservedMetrics(lines=count("*"))
    parsed = parse_lines(input_metrics.of(_filter_data_lines(lines)))
    rejects_schema = parsed.drop(*TRIPS.names).schema

    def read_outputs(folder: Folder) -> ImportedTrips:
        return ImportedTrips(
            read_parquet(root.spark, [(folder / "trips").path], TRIPS),
            read_parquet(root.spark, [(folder / "refused").path], rejects_schema),
        )

    with (
        temporary_folder(root.spark, "typed-lines") as scratch_dir,
        VersionedFolder(root).publishing() as (staging_dir, published_dir),
    ):
        validated = _flag_duplicate_keys(parsed, scratch_dir)
        trips = validated.filter(isnull("reject_reason")).select(TRIPS.names)
        trips.write.parquet((staging_dir / "trips").path)
        _get_rejects_with_text(validated, lines).write.parquet(
            (staging_dir / "refused").path
        )
        written = read_outputs(staging_dir)
        if written.trips.count() + written.refused.count() != (
            input_metrics["lines"] or 0
        ):
            raise RuntimeError(
                "the loaded and the refused lines do not add up to all data lines"
            )
    return read_outputs(published_dir)


def reconcile(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Compare each valid line with the stored trip: ``same``, ``different`` or ``not_stored``."""
    exported = materialize(get_valid_lines(lines))
    exported_ids = LookupTable(exported.select("trip_id").distinct(), ["trip_id"])
    stored = exported_ids.matching(trips).select(
        "trip_id",
        lit(True).alias("is_stored"),
        *[
            _empty_string_to_null(field).alias(f"stored_{field.name}")
            for field in TRIP_VALUES
        ],
    )
    mismatches = [
        when(~col(name).eqNullSafe(col(f"stored_{name}")), name)
        for name in TRIP_VALUES.names
    ]
    differences = col("differences")
    status = (
        when(isnull("is_stored"), "not_stored")
        .when(differences == "", "same")
        .otherwise("different")
    )
    return (
        LookupTable(stored, ["trip_id"])
        .attach(exported, keep_unmatched=True)
        .withColumn("differences", concat_ws(",", *mismatches))
        .withColumn("status", status)
        .withColumn(
            "differing_columns", when(col("status") == "different", differences)
        )
        .select("file_id", "line_no", "trip_id", "status", "differing_columns")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    line_text = col("line_text")
    return lines.filter((line_text != "") & ~line_text.startswith(_HEADER_PREFIX))


def _empty_string_to_null(field: StructField) -> Column:
    """Convert empty strings to null, since the CSV import does not distinguish the two."""
    value = col(field.name)
    return when(value != "", value) if isinstance(field.dataType, StringType) else value


def _get_rejects_with_text(validated: DataFrame, lines: DataFrame) -> DataFrame:
    """Return rejected lines with their text, rescanning the source only for duplicate keys."""
    error_cols = ["reject_reason", "bad_column"]
    is_duplicate = col("reject_reason") == "duplicate_key"
    invalid = validated.filter(isnotnull("line_text")).select(
        *lines.columns, *error_cols
    )
    duplicates = LookupTable(
        validated.filter(is_duplicate).select(*_LINE_KEY, *error_cols), _LINE_KEY
    )
    return (
        invalid.unionByName(duplicates.attach(lines))
        if duplicates.row_count
        else invalid
    )


def _flag_duplicate_keys(
    parsed: DataFrame, scratch_dir: Folder | None = None
) -> DataFrame:
    """Flag a valid line as ``duplicate_key`` if its ID appears on an earlier valid line.

    Lines are parsed once and materialized in columnar form. Only lines that fail schema validation
    keep their raw text.
    """
    invalid_text = when(isnotnull("reject_reason"), col("line_text"))
    parsed = materialize_as_table(
        parsed.withColumn("line_text", invalid_text), scratch_dir
    )
    line_key = struct(*_LINE_KEY)
    first_occurrences = (
        parsed.filter(isnull("reject_reason"))
        .groupBy("trip_id")
        .agg(F.min(line_key).alias("first"), count("*").alias("lines"))
        .filter(col("lines") > 1)
        .drop("lines")
    )
    is_duplicate = line_key != col("first")
    return (
        LookupTable(first_occurrences, ["trip_id"])
        .attach(parsed, keep_unmatched=True)
        .withColumn(
            "reject_reason",
            coalesce("reject_reason", when(is_duplicate, "duplicate_key")),
        )
        .select(parsed.columns)
    )
