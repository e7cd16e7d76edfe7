"""CSV sources for a load: a delivery table, a path or glob, or an explicit file list.

Every source provides ``files()``, which lists files without opening them, and ``records()``, which
reads all of them or a subset keyed by ``file_id``, using the schema described in ``csv_files``.
Every listed file has a row 0 in the records, so no file is silently dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    size,
    when,
)

from meterline import settings
from meterline.operators.lookup import LookupTable
from meterline.schemas import RECORD_FILES
from meterline.sources import direct_reads
from meterline.sources.csv_files import (
    FILE,
    read_file_records,
    fits_single_task,
    parse_split_files,
    explode_records,
    parse_whole_files,
    with_fields,
)
from meterline.sources.folders import Folder, as_glob
from meterline.sources.scratch import materialize
from meterline.sources.split_files import (
    HIDDEN,
    NOT_FOUND,
    PROBLEM_COL,
    file_identity_columns,
    with_file_identity,
)

_BLOCK_RECORDS = 1_000
# On-disk bytes per task below which repartitioning never pays off, and above which it always does.
_SMALL_SPLIT_BYTES = 1 << 18
_HUGE_SPLIT_BYTES = 1 << 29


@dataclass(frozen=True)
class DeliveryTableSource:
    """A table with one delivered CSV file per row."""

    table: DataFrame

    def files(self) -> DataFrame:
        """List the files without reading their contents."""
        return self.table.select(FILE)

    def records(
        self, only: LookupTable | None = None, scratch: Folder | None = None
    ) -> DataFrame:
        """Read the records in a single scan of the CSV text."""
        files = candidates = self.table
        if only is not None:
            # The requested files are usually recent, so a range filter lets the scan skip the rest.
            min_id, max_id = only.table.agg(F.min("file_id"), F.max("file_id")).first()
            candidates = files.filter(col("file_id").between(min_id, max_id))
            files = only.matching(candidates)
        records = explode_records(files, col("csv_text"))
        # Splitting text into records needs no shuffle. The remaining work costs several times more,
        # so repartition by block of records if a very large delivery could cause skew.
        if _may_be_skewed(candidates):
            block_id = floor(col("record_no") / _BLOCK_RECORDS)
            num_partitions = settings.parallelism(files.sparkSession)
            records = records.repartition(num_partitions, "file_id", block_id)
        return with_fields(records)


@dataclass(frozen=True)
class GlobSource:
    """The CSV files under a path or glob.

    A name starting with ``_`` or ``.`` marks a file as hidden from readers, for example while it
    is being written. Such files are skipped and reported with the problem ``hidden``.
    """

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """List the files, including hidden and empty ones."""
        listed_files = with_file_identity(
            self.spark.read.format("binaryFile").load(self.path)
        )
        return listed_files.select(FILE).union(self._passed_over.select(FILE))

    def records(
        self, only: LookupTable | None = None, scratch: Folder | None = None
    ) -> DataFrame:
        """Read the records, materializing the lines of large files in ``scratch``."""
        paths = self.path
        skipped_files = self._passed_over
        if only is not None:
            files_to_read = only.table.join(
                skipped_files, "file_id", "left_anti"
            ).select("file_path")
            paths = [as_glob(path) for (path,) in files_to_read.collect()]
            skipped_files = only.matching(skipped_files)
        placeholders = parse_whole_files(skipped_files.withColumn("value", lit("")))
        if not paths:
            return placeholders
        return read_file_records(self.spark, paths, scratch=scratch).unionByName(
            placeholders
        )

    @cached_property
    def _passed_over(self) -> DataFrame:
        """The hidden and empty files that Spark's readers silently skip."""
        skipped_files = list(Folder(self.spark, self.path).files_passed_over())
        field_types = {
            "path": pa.string(),
            "size": pa.int64(),
            "modified": pa.timestamp("ms", "UTC"),
        }
        files = self.spark.createDataFrame(
            pa.Table.from_pylist(skipped_files, pa.schema(field_types))
        )
        files_with_ids = files.withColumns(
            file_identity_columns(*map(col, field_types))
        )
        return files_with_ids.select(
            *FILE, when(col("size") > 0, HIDDEN).alias(PROBLEM_COL)
        )


@dataclass(frozen=True)
class NamedFiles:
    """The files listed in a ``file_path`` column. Any name is allowed and globs are not expanded.

    Spark's readers cannot open every file name, and one bad file fails the whole read. Instead, the
    executors stat and read each file directly through Arrow's file systems. A missing or corrupt
    file is reported as ``not_found`` or ``unreadable`` without affecting the others.
    """

    paths: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, *paths: str) -> NamedFiles:
        """Create a source from absolute or relative file paths."""
        absolute_paths = pa.array(
            [Folder(spark, path).absolute() for path in paths], pa.string()
        )
        return cls(spark.createDataFrame(pa.table({"file_path": absolute_paths})))

    def files(self) -> DataFrame:
        """List the files, including missing ones."""
        return self._listing.select(FILE)

    def records(
        self, only: LookupTable | None = None, scratch: Folder | None = None
    ) -> DataFrame:
        """Read the records, materializing the lines of large files in ``scratch``."""
        files = self._listing if only is None else only.matching(self._listing)
        is_small = fits_single_task(files.sparkSession, col("file_path"), col("size"))
        is_small |= isnull("size")
        small_files = files.filter(is_small).drop("size")
        large_files = files.filter(~is_small).select(FILE)
        records = parse_whole_files(direct_reads.with_file_content(small_files))
        if large_files.isEmpty():
            return records
        return records.unionByName(
            parse_split_files(
                large_files, direct_reads.read_lines(large_files), scratch
            )
        )

    @cached_property
    def _listing(self) -> DataFrame:
        num_partitions = settings.parallelism(self.paths.sparkSession)
        paths = (
            self.paths.select("file_path")
            .repartition(num_partitions, "file_path")
            .distinct()
        )
        metadata = direct_reads.with_file_metadata(paths)
        files = metadata.withColumns(
            file_identity_columns(col("file_path"), col("size"), col("modified"))
        )
        return materialize(
            files.select(
                *FILE, "size", when(isnull("size"), NOT_FOUND).alias(PROBLEM_COL)
            )
        )


CsvSource = DeliveryTableSource | GlobSource | NamedFiles


def open_source(spark: SparkSession, path: str) -> CsvSource:
    """Open the path as a delivery table if it ends in ``.parquet``, otherwise as CSV files."""
    if not path:
        raise ValueError("a source path is required")
    location = Folder(spark, path)
    if location.name.endswith(".parquet"):
        location.refuse_hidden_files()
        return DeliveryTableSource(
            spark.read.schema(RECORD_FILES).parquet(location.path)
        )
    if not location.is_file():
        return GlobSource(spark, location.path)
    if re.match("[_.]", location.name):
        return NamedFiles.at(spark, location.path)
    return GlobSource(spark, as_glob(location.path))


def iter_file_batches(source: CsvSource, files: LookupTable) -> Iterator[LookupTable]:
    """Split a subset of ``source.files()`` into batches to pass to ``records``.

    Spark takes its input as a list of paths, so the batch size is limited for a ``GlobSource``.
    """
    num_batches = min(1, files.row_count)
    if isinstance(source, GlobSource):
        num_batches = -(-files.row_count // settings.FILES_PER_RUN.of(source.spark))
    for batch_index in range(num_batches):
        batch_files = files.table.filter(pmod("file_id", num_batches) == batch_index)
        batch = files if num_batches == 1 else LookupTable(batch_files, ["file_id"])
        if batch.row_count:
            yield batch


def _may_be_skewed(deliveries: DataFrame) -> bool:
    """Estimate from the table's file sizes whether any task reads far more data than average."""
    if deliveries._jdf.queryExecution().analyzed().metadataOutput().isEmpty():
        return True
    by_file = deliveries.select("_metadata").groupBy("_metadata.file_path")
    file_stats = by_file.agg(
        F.max("_metadata.file_size").alias("file_size"),
        size(collect_set("_metadata.file_block_start")).alias("tasks"),
    )
    total_bytes, max_task_bytes = file_stats.agg(
        F.sum("file_size"), F.max(expr("file_size / tasks"))
    ).first()
    bytes_per_core = (
        total_bytes or 0
    ) / deliveries.sparkSession.sparkContext.defaultParallelism
    return (max_task_bytes or 0) > min(
        max(2 * bytes_per_core, _SMALL_SPLIT_BYTES), _HUGE_SPLIT_BYTES
    )
