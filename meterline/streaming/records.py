"""Streaming record ingestion and reject rate monitoring."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from meterline.functions.clock import truncate_to_hour
from meterline.records.incremental import RecordStore
from meterline.records.loading import RecordTables
from meterline.records.validation import INVALID_AMOUNT, MISSING_NAME, RECORD_RULES
from meterline.sources.csv_files import read_file_records
from meterline.sources.csv_sources import DeliveryTableSource
from meterline.sources.datasets import stream_file_paths
from meterline.sources.folders import Folder, as_glob
from meterline.sources.table import Load, Table
from meterline.streaming.runner import start_stream

logger = logging.getLogger(__name__)

_HOURLY_COUNTS_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        *[
            StructField(name, LongType())
            for name in ("total", MISSING_NAME, INVALID_AMOUNT)
        ],
    ]
)


class RecordLoader:
    """Validates and loads each incoming CSV file exactly once.

    Each micro-batch is one run of a ``RecordStore``, which must have no other writers. Failed
    files are listed in ``tables().failed_files()`` and do not stop the stream.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._store = RecordStore(spark, f"{path}/batches")

    def start(
        self, deliveries_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of deliveries, one file per row."""
        return self._start(
            deliveries_df,
            lambda batch_df, _: DeliveryTableSource(batch_df).records(),
            interval,
        )

    def watch(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start ingesting CSV files from a directory. Files must be placed there atomically.

        The stream ignores hidden and empty files. Any present at startup are logged.
        """
        spark = self._store.spark
        for file in Folder(spark, input_dir).files_passed_over():
            logger.warning(
                "%s is hidden or empty, and will not be loaded", file["path"]
            )

        def read_records(files_df: DataFrame, scratch: Folder) -> DataFrame:
            # A batch has a bounded number of paths. Reading by path lets large files be split.
            paths = [as_glob(row["path"]) for row in files_df.collect()]
            return read_file_records(spark, paths, scratch=scratch)

        return self._start(stream_file_paths(spark, input_dir), read_records, interval)

    def tables(self) -> RecordTables:
        """Return the current clean, reject and file tables."""
        return self._store.tables()

    def _start(
        self,
        files_df: DataFrame,
        read_records: Callable[[DataFrame, Folder], DataFrame],
        interval: str | None,
    ) -> StreamingQuery:
        def load_batch(batch_df: DataFrame, idempotency_key: Load) -> None:
            run_id = idempotency_key.number + 1
            if not self._store.has_run(run_id):
                self._store.write_run(partial(read_records, batch_df), run_id).finish()

        return start_stream(files_df, self.path, "files", load_batch, interval)


class RejectRateMonitor:
    """Tracks the hourly reject rate to detect upstream data quality problems.

    There is no watermark because records can arrive weeks late and must still be counted. The
    streaming state holds one row per hour.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._table = Table(
            spark, f"{path}/hourly", _HOURLY_COUNTS_SCHEMA, ["hour_start"]
        )

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start monitoring a stream of raw records."""
        hourly_df = RECORD_RULES.counts(
            records_df, [truncate_to_hour(col("read_at")).alias("hour_start")]
        )
        return start_stream(
            hourly_df, self.path, "records", self._update, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current counts and ``reject_rate`` for each hour."""
        reject_count = col(MISSING_NAME) + col(INVALID_AMOUNT)
        return self._table.read().withColumn("reject_rate", reject_count / col("total"))

    def _update(self, updated_counts_df: DataFrame, _: Load) -> None:
        # A replayed batch must still be evaluated, or Spark's state store would miss it.
        # Upserting the same counts again is idempotent.
        self._table.merge(updated_counts_df, ["hour_start"])
