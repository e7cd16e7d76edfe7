"""Maintain a clean table holding only the records from the latest version of each file path."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from meterline.operators.figures import ObservedMetrics
from meterline.operators.grouping import latest_per_key
from meterline.operators.lookup import LookupTable
from meterline.records.loading import CLEAN_SCHEMA, validate_records
from meterline.records.validation import REJECT_REASON_COL, RECORD_RULES
from meterline.schemas import FILE_IDENTITY, conform_to_schema
from meterline.sources.csv_sources import CsvSource, iter_file_batches
from meterline.sources.folders import Folder
from meterline.sources.scratch import materialize_as_table, temporary_folder
from meterline.sources.table import Table

logger = logging.getLogger(__name__)

_VERSION_COLUMNS = ["landed_at", "file_id"]


class LatestRecords:
    """Stores the valid records from the current version of each file path.

    The current version is the last to land among those with both a name and an amount column,
    with ties going to the greatest ``file_id``. Its header row is stored too, so a version with no
    valid records still clears its path and still supersedes a late-arriving older version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, CLEAN_SCHEMA, ["file_path", "record_no"])

    def read(self) -> DataFrame:
        """Return the current records, excluding header rows."""
        return self.table.read().filter(col("record_no") > 0)

    def merge(self, source: CsvSource) -> None:
        """Upsert delivered files by path, tolerating duplicate and out-of-order deliveries.

        A newer file that is unreadable or lacks the name or amount column is logged and skipped.
        """
        newer_files = LookupTable(self._newer_than_stored(source.files()), ["file_id"])
        for batch in iter_file_batches(source, newer_files):
            with temporary_folder(self.table.spark, "reload") as scratch_dir:
                self._merge_records(source.records(batch, scratch_dir), scratch_dir)

    def _merge_records(self, records: DataFrame, scratch_dir: Folder) -> None:
        base_manifest = self.table.manifest()
        has_required_columns = col("has_name") & col("has_amount")
        skipped_path = when(
            ~has_required_columns & (col("record_no") == 0), col("file_path")
        )
        skip_metrics = ObservedMetrics(
            files=count(skipped_path), first=F.min(skipped_path)
        )
        valid_df = skip_metrics.of(validate_records(records)).filter(
            has_required_columns & isnull(REJECT_REASON_COL)
        )
        incoming_df = materialize_as_table(
            conform_to_schema(RECORD_RULES.with_numbers(valid_df), CLEAN_SCHEMA),
            scratch_dir,
        )
        if skip_metrics["files"]:
            logger.error(
                "Left out %d files, among them %s",
                skip_metrics["files"],
                skip_metrics["first"],
            )
        latest_versions_df = latest_per_key(
            _versions(incoming_df), ["file_path"], _VERSION_COLUMNS
        )
        updates_df = LookupTable(
            latest_versions_df.select("file_id"), ["file_id"]
        ).matching(incoming_df)
        self.table.merge(updates_df, ["file_path"], base=base_manifest)

    def _newer_than_stored(self, files: DataFrame) -> DataFrame:
        version = struct(*_VERSION_COLUMNS)
        stored_versions_df = _versions(self.table.read()).select(
            "file_path", version.alias("in_force")
        )
        joined_df = LookupTable(stored_versions_df, ["file_path"]).attach(
            files, keep_unmatched=True
        )
        return joined_df.filter(isnull("in_force") | (version > col("in_force"))).drop(
            "in_force"
        )


def _versions(records: DataFrame) -> DataFrame:
    return records.filter(col("record_no") == 0).select(FILE_IDENTITY.names)
