"""Readers for a data folder's input tables, each stored as ``<name>.parquet`` (a file or folder)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterline import schemas
from meterline.sources.folders import Folder, as_glob

SCHEMAS = {
    "trips": schemas.TRIPS,
    "new_trips": schemas.NEW_TRIPS,
    "trip_feed": schemas.TRIP_FEED,
    "trip_csv_lines": schemas.TRIP_CSV_LINES,
    "trip_filters": schemas.TRIP_FILTERS,
    "record_files": schemas.RECORD_FILES,
    "raw_records": schemas.RAW_RECORDS,
}

FILES_PER_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return read_parquet(spark, [table_path(data_dir, table_name)], SCHEMAS[table_name])


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read literal Parquet paths with one schema. Return an empty DataFrame if there are none."""
    if paths:
        return spark.read.schema(schema).parquet(*map(as_glob, paths))
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, or the rows of a single file."""
    source = Folder(spark, path)
    stream_path = source.path
    if source.is_file():
        # The file source only accepts folders and globs, so match a single file with a glob.
        stream_path = f"{as_glob(stream_path.removesuffix(source.name))}{{{as_glob(source.name)}}}"
    return _file_stream_reader(spark, schema, files_per_batch).parquet(stream_path)


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file that lands in a folder, without reading its contents."""
    reader = _file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    return reader.load(str(folder)).select("path")


def _file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d")
