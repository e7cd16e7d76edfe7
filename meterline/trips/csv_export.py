"""Export trips as CSV files for downstream systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, raise_error, when

from meterline.functions.typed_text import format_value
from meterline.schemas import TRIP_CSV_LINES, TRIPS
from meterline.sources.csv_files import read_file_records
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.split_files import PROBLEM_COL

SAMPLE_ROWS = 10

# Strings are quoted if and only if they are empty or contain a comma, a quote or a line break.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExportPaths:
    """Output directories of a completed export."""

    trips_path: str
    sample_path: str


def export_trips(
    trips_df: DataFrame, target_path: str, rows_per_file: int = 200_000
) -> ExportPaths:
    """Publish a new version with all trips in ``trips`` and the ten lowest-id trips in ``sample``.

    Every file has a header row. The latest version under ``target_path`` is the current export.
    """
    with VersionedFolder(Folder(trips_df.sparkSession, target_path)).publishing() as (
        staging_dir,
        published_dir,
    ):
        _write(trips_df, (staging_dir / "trips").path, rows_per_file)
        _write(
            _get_lowest_id_trips(trips_df), (staging_dir / "sample").path, SAMPLE_ROWS
        )
    return ExportPaths((published_dir / "trips").path, (published_dir / "sample").path)


def exported_lines(
    spark: SparkSession, path: str, scratch: Folder | None = None
) -> DataFrame:
    """Read an export's records verbatim, in the schema that the CSV import expects.

    A record with quoted line breaks counts as one line. Headers are skipped. An unreadable file
    fails the job.
    """
    Folder(spark, path).refuse_hidden_files()
    read_error = raise_error(concat_ws(": ", "file_path", PROBLEM_COL))
    is_record = when(isnull(PROBLEM_COL), col("record_no") > 0).otherwise(read_error)
    records_df = read_file_records(
        spark, path, keep_carriage_returns=True, scratch=scratch
    )
    lines_df = records_df.filter(is_record).select(
        "file_id", col("record_no") + 1, "record_text"
    )
    return lines_df.toDF(*TRIP_CSV_LINES.names)


def _get_lowest_id_trips(trips_df: DataFrame) -> DataFrame:
    """Return the lowest-id trips, finding the ids first to fully read only their row groups."""
    id_rows = trips_df.select("trip_id").orderBy("trip_id").take(SAMPLE_ROWS)
    sample_df = trips_df.filter(
        col("trip_id").isin([row["trip_id"] for row in id_rows])
    )
    return sample_df.repartition(1).sortWithinPartitions("trip_id")


def _write(trips_df: DataFrame, path: str, rows_per_file: int) -> None:
    formatted_cols = [
        format_value(col(field.name), field.dataType).alias(field.name)
        for field in TRIPS
    ]
    trips_df.select(formatted_cols).write.options(
        maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS
    ).csv(path)
