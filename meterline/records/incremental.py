"""Incremental loading of newly landed files, processing each file exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterline.functions.clock import truncate_to_day
from meterline.functions.number_text import finite_or_null
from meterline.operators.grouping import sum_per_key
from meterline.operators.lookup import LookupTable
from meterline.records.errors import ExtractError, stage
from meterline.records.loading import RecordTables, write_tables
from meterline.sources.csv_sources import CsvSource, iter_file_batches
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import temporary_folder


@dataclass(frozen=True)
class PendingRun:
    """A run whose output is staged but not yet committed."""

    staged: Folder
    target: Folder

    def finish(self) -> None:
        """Commit the run, marking its files processed and publishing their records in one step."""
        self.staged.publish_as(self.target)


class RecordStore:
    """Append-only clean, reject and file tables, with one directory per run.

    A run's records and its list of processed files share that directory and are committed by a
    single rename. An uncommitted run has no effect, and the next run reprocesses its files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._runs = VersionedFolder(self.root)

    def tables(self) -> RecordTables:
        """Return the tables across all committed runs."""
        return RecordTables(self.root, VersionedFolder.PATTERN)

    def has_run(self, run_number: int) -> bool:
        """Return whether the given run has been committed. Run numbers start at 1."""
        return self._runs.folder(run_number).exists()

    def write_run(
        self, read_records: Callable[[Folder], DataFrame], run_number: int
    ) -> PendingRun:
        """Stage a run of the CSV records from ``read_records``, which takes a scratch directory."""
        staging_dir = self.root.new_staging()
        with temporary_folder(self.spark, "run") as scratch_dir:
            write_tables(read_records(scratch_dir), staging_dir)
        return PendingRun(staging_dir, self._runs.folder(run_number))

    def write_new_files(self, source: CsvSource) -> PendingRun | None:
        """Stage the next batch of unprocessed files, if any. Processed files are not read again."""
        return next(self._pending_runs(source), None)

    def load_new_files(self, source: CsvSource) -> RecordTables | None:
        """Load and commit all unprocessed files, and return the new runs' tables, if any."""
        committed_runs = []
        for run in self._pending_runs(source):
            run.finish()
            committed_runs.append(run.target.name)
        return (
            RecordTables(self.root, f"{{{','.join(committed_runs)}}}")
            if committed_runs
            else None
        )

    def _pending_runs(self, source: CsvSource) -> Iterator[PendingRun]:
        next_run_number = self._runs.latest() + 1
        with stage(ExtractError):
            files = source.files()
        new_files = LookupTable(
            files.join(self.tables().files(), "file_id", "left_anti"), ["file_id"]
        )
        for run_number, batch in enumerate(
            iter_file_batches(source, new_files), next_run_number
        ):
            yield self.write_run(partial(source.records, batch), run_number)


def daily_loads(tables: RecordTables) -> DataFrame:
    """Count processed files and loaded records, and sum the finite amounts, per landing date."""
    landed_date = truncate_to_day(col("landed_at")).alias("landed_date")
    files = tables.files().select(
        landed_date, lit(1).alias("files"), lit(0).alias("loaded")
    )
    records = tables.clean().select(
        landed_date,
        lit(1).alias("loaded"),
        finite_or_null(col("amount")).alias("amount_sum"),
    )
    return sum_per_key(
        files.unionByName(records, allowMissingColumns=True), ["landed_date"]
    )
