"""Full load: extract CSV files, validate their records and replace the stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from meterline.records.errors import (
    ExtractError,
    LoadError,
    NoReadableFilesError,
    TransformError,
    stage,
)
from meterline.records.loading import (
    COUNT_COLUMNS,
    FAILED,
    LOADED,
    RecordTables,
    write_tables,
)
from meterline.sources.csv_sources import CsvSource, DeliveryTableSource, open_source
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import temporary_folder

logger = logging.getLogger(__name__)

DEFAULT_ENVIRONMENT = "DEVELOPMENT"
_MAX_LOGGED_FILES = 1_000


@dataclass(frozen=True)
class RunCounts:
    """Metrics for one run. Record counts exclude failed files; ``loaded`` is read from storage."""

    files: int
    failed_files: int
    total: int
    kept: int
    missing_name: int
    invalid_amount: int
    loaded: int


@dataclass(frozen=True)
class EtlResult:
    """The published tables and counts of an ETL run."""

    tables: RecordTables
    counts: RunCounts


def run_etl(
    spark: SparkSession,
    source: str | CsvSource,
    target_path: str,
    environment: str = DEFAULT_ENVIRONMENT,
) -> EtlResult:
    """Load ``source`` into the tables ``clean``, ``rejected`` and ``files`` under ``target_path``.

    A source path can be a CSV file, a directory or glob of them, or a Parquet table of deliveries.
    The three tables are published together as the next numbered version, so reruns are idempotent.
    An interrupted run or a source with no readable files leaves the previous version in place. A
    missing source fails before anything is written.
    """
    logger.info(
        "Loading %s into %s in environment %s", source, target_path, environment
    )
    with temporary_folder(spark, "etl") as scratch_dir:
        with stage(ExtractError):
            source = (
                source if isinstance(source, CsvSource) else open_source(spark, source)
            )
            records = source.records(scratch=scratch_dir)
        with stage(LoadError), VersionedFolder(
            Folder(spark, target_path)
        ).publishing() as (staging_dir, published_dir):
            # This write also fails fast on an unwritable target, before any record is read.
            staging_dir.write_text("_environment.txt", environment)
            with stage(TransformError):
                tables = write_tables(records, staging_dir)
            counts = compute_run_counts(tables)
            log_run(tables, counts)
            if counts.files == counts.failed_files and not isinstance(
                source, DeliveryTableSource
            ):
                if tables.files().filter(col("status") == FAILED).isEmpty():
                    raise NoReadableFilesError(tables.files())
    return EtlResult(RecordTables(published_dir), counts)


def get_loaded_tables(spark: SparkSession, target_path: str) -> RecordTables:
    """Return the tables from the latest completed load into ``target_path``."""
    return RecordTables(VersionedFolder(Folder(spark, target_path)).current())


def compute_run_counts(tables: RecordTables) -> RunCounts:
    """Aggregate the file report and reconcile its valid record count with the clean table."""
    totals_df = tables.files().agg(
        count("*").alias("files"),
        count_if(col("status") != LOADED).alias("failed_files"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS],
    )
    counts = RunCounts(**totals_df.first().asDict(), loaded=tables.clean().count())
    if counts.loaded != counts.kept:
        raise LoadError(
            f"{counts.kept} records were kept, but {counts.loaded} are stored"
        )
    return counts


def log_run(tables: RecordTables, counts: RunCounts) -> None:
    """Log a run's counts and failed files. Individual rejected records are in the reject table."""
    logger.info(
        "Kept %d of %d records and loaded %d", counts.kept, counts.total, counts.loaded
    )
    if counts.missing_name:
        logger.warning("Skipped %d records without a name", counts.missing_name)
    if counts.invalid_amount:
        logger.warning(
            "Skipped %d records whose amount is no number", counts.invalid_amount
        )
    if counts.failed_files:
        logger.error(
            "%d of %d files were not loaded", counts.failed_files, counts.files
        )
        for file in tables.failed_files().orderBy("file_path").take(_MAX_LOGGED_FILES):
            error_type = TransformError if file["status"] == FAILED else ExtractError
            cause = "no amount column" if file["status"] == FAILED else file["status"]
            logger.error("%s", error_type(f"{file['file_path']}: {cause}"))
    if counts.failed_files > _MAX_LOGGED_FILES:
        logger.error("The other files that were not loaded are in the table of files")
