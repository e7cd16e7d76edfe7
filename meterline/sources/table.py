"""A Parquet table with atomic, idempotent appends and merges.

A plain Parquet folder offers neither guarantee: a failed append leaves partial files, and an
overwrite deletes before it writes. Here each write creates a version folder with a small manifest
of the active paths and committed idempotency keys. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, crc32, lit, substring_index
from pyspark.sql.types import StructType

from meterline import settings
from meterline.operators.blocks import partition_by_range
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import SortOrder
from meterline.operators.shaping import has_small_input, row_hash
from meterline.schemas import conform_to_schema
from meterline.sources.datasets import read_parquet
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import materialize_as_table, temporary_folder

# Integer metadata committed with the data, or a callable that returns it after the data is written.
CommitMetadata = Mapping[str, int] | Callable[[], Mapping[str, int]] | None

_MANIFEST_FILE = "_manifest.json"
_PARTITION_COL = "part"
# Partition folder prefix for rows copied unchanged from replaced files.
_RETAINED_PREFIX = "kept"
_PARTITION_GLOB = "*=*"
# Keep row groups small, since they are the unit of data skipping and task splitting.
_ROW_GROUP_ROWS = 150_000
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
# Rows are many times larger in memory than on disk, so sorting a split of Spark's default size
# would spill.
_SORTED_SPLIT_BYTES = "32m"


class Load(NamedTuple):
    """Identifies a write so that retries are no-ops. Numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table at one version; version 0 means the table has no commits.

    Each path is a partition folder such as ``v00000007/part=3``, or an individual file if other
    files in its folder have been replaced.
    """

    version: int = 0
    paths: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    def has(self, idempotency_key: Load | None) -> bool:
        """Return whether the write with this idempotency key is already committed."""
        return (
            idempotency_key is not None
            and self.loads.get(idempotency_key.source, -1) >= idempotency_key.number
        )

    def paths_after(self, version: int) -> list[str]:
        """Return the active paths written after ``version``."""
        return [path for path in self.paths if int(path.split("/")[0][1:]) > version]

    def paths_of(self, partitions: Collection[int]) -> list[str]:
        """Return the active paths for the given partitions."""
        return [
            path
            for path in self.paths
            if int(path.split("/")[1].split("=")[1]) in partitions
        ]

    def is_one_write(self) -> bool:
        """Return whether all rows come from one sorted write, so file ranges do not overlap."""
        return self.paths == self.paths_after(self.version - 1) and not _retained_paths(
            self.paths
        )


class Table:
    """A table with a declared schema, stored in files of bounded size sorted by ``order``.

    A merge rewrites only files with matching keys, so its cost scales with the change rather than
    the table. ``part`` is a non-null integer partition expression, such as a row's month. Each
    value is stored in separate folders, which allows partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: SortOrder,
        part: Column | None = None,
        file_rows: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self._versions = VersionedFolder(self.root)
        self._part = part
        self._order = list(order) if part is None else [_PARTITION_COL, *order]
        self._file_rows = file_rows

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, defaulting to the latest."""
        version = self._versions.latest() if version is None else version
        if not version:
            return Manifest()
        return Manifest(
            **json.loads(self._versions.folder(version).read_text(_MANIFEST_FILE))
        )

    def read(self, since: Manifest | None = None) -> DataFrame:
        """Read all current rows, or only those written after the ``since`` snapshot."""
        return self.scan(self.manifest().paths_after(since.version if since else 0))

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given manifest paths."""
        return read_parquet(
            self.spark, [(self.root / path).path for path in paths], self.schema
        )

    def append(
        self,
        df: DataFrame,
        idempotency_key: Load | None = None,
        *,
        clustered: bool = False,
        notes: CommitMetadata = None,
        base: Manifest | None = None,
    ) -> None:
        """Append rows, matching columns to the schema by name.

        Set ``clustered`` to skip the shuffle when the input is already suitably partitioned.
        Pass the snapshot the rows were derived from as ``base`` to fail the write if another
        version has been committed since.
        """
        base = base or self.manifest()
        if not base.has(idempotency_key):
            self._commit(
                base, self._arranged(df, not clustered), (), idempotency_key, notes
            )

    def replace(self, df: DataFrame | None, notes: CommitMetadata = None) -> None:
        """Overwrite the table, or truncate it if ``df`` is None, and clear its idempotency keys."""
        sorted_df = None if df is None else self._arranged(df)
        self._commit(Manifest(self._versions.latest()), sorted_df, (), None, notes)

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        idempotency_key: Load | None = None,
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        notes: CommitMetadata = None,
        base: Manifest | None = None,
    ) -> None:
        """Upsert ``updates_df`` on ``keys``, using null-safe key matching.

        Updates replace all existing rows with the same key, and new keys are appended. If given,
        ``combine`` receives the union of the updates and the matching existing rows, and its result
        is written instead. A merge that changes no rows rewrites no files.

        If the affected files are small in total, they are re-sorted with the updates. Otherwise
        each is copied without its replaced rows, which avoids a shuffle, and the updates are
        written to separate sorted files.
        """
        base = base or self.manifest()
        if base.has(idempotency_key):
            return
        with temporary_folder(self.spark, "merge") as temp_dir:
            updates_df = materialize_as_table(
                conform_to_schema(updates_df, self.schema), temp_dir
            )
            key_lookup = _build_key_lookup(updates_df, keys)
            affected_files = self._files_holding(key_lookup, base)
            existing_df = self.scan(affected_files)
            in_place = bool(affected_files) and not has_small_input(existing_df)
            if in_place:
                # Dropping new keys makes the lookup more likely to be small enough to broadcast.
                key_lookup = _build_key_lookup(
                    key_lookup.matching(existing_df.select(*keys)), keys
                )
            if combine:
                updates_df = conform_to_schema(
                    combine(key_lookup.matching(existing_df).union(updates_df)),
                    self.schema,
                )
            if not key_lookup.row_count or (
                affected_files
                and _have_same_rows(key_lookup.matching(existing_df), updates_df)
            ):
                self._commit(base, None, (), idempotency_key, notes)
                return
            if in_place:
                retained_df, moved_df = key_lookup.not_matching_in_place(existing_df)
            else:
                retained_df, moved_df = None, (
                    key_lookup.not_matching(existing_df) if affected_files else None
                )
            output_df = updates_df if moved_df is None else moved_df.union(updates_df)
            self._commit(
                base,
                self._arranged(output_df),
                affected_files,
                idempotency_key,
                notes,
                retained_df,
            )

    def changes(self, old: Manifest, new: Manifest, keys: Sequence[str]) -> DataFrame:
        """Return rows in snapshot ``new`` that are not in ``old``. ``keys`` are the merge keys.

        Reads only added or removed files, and excludes rows that were copied unchanged.
        """
        written_paths = new.paths_after(old.version)
        retained_paths = _retained_paths(written_paths)
        added_df = self.scan(self.without(written_paths, retained_paths))
        removed_df = self.scan(self.without(old.paths, new.paths))
        if retained_paths:
            # A row added after the old snapshot may since have been copied to a retained file.
            interim_paths = self._folders(
                range(old.version + 1, new.version), f"{_PARTITION_COL}=*"
            )
            if superseded_paths := self.without(interim_paths, new.paths):
                added_df = added_df.union(
                    _build_key_lookup(self.scan(superseded_paths), keys).matching(
                        self.scan(retained_paths)
                    )
                )
            removed_df = _build_key_lookup(added_df, keys).matching(removed_df)
        digest = row_hash(self.schema.names).alias("_digest")
        old_digests = LookupTable(removed_df.select(digest), ["_digest"])
        return old_digests.not_matching(added_df.select("*", digest)).drop("_digest")

    def compact(self, after_version: int = 0) -> None:
        """Compact the small files added after ``after_version`` into fewer sorted files."""
        base = self.manifest()
        recent_paths = base.paths_after(after_version)
        if recent_paths:
            self._commit(
                base, self._arranged(self.scan(recent_paths)), recent_paths, None, None
            )

    def unused_paths(self) -> list[str]:
        """Return paths superseded by later writes, safe to delete once no reader is using them."""
        folders = self._folders(
            int(name[1:]) for name in self.root.names(VersionedFolder.PATTERN)
        )
        return [
            (self.root / path).path
            for path in self.without(folders, self.manifest().paths)
        ]

    def without(self, paths: Sequence[str], removed: Collection[str]) -> list[str]:
        """Return ``paths`` minus ``removed``, expanding partially removed folders into files."""
        removed = set(removed)
        partial_folders = {path.rpartition("/")[0] for path in removed}
        return [
            entry
            for path in paths
            for entry in (self._files_in(path) if path in partial_folders else [path])
            if entry not in removed
        ]

    def _folders(
        self, versions: Iterable[int], pattern: str = _PARTITION_GLOB
    ) -> list[str]:
        return [
            f"{version_dir.name}/{partition}"
            for version_dir in map(self._versions.folder, versions)
            for partition in version_dir.names(pattern)
        ]

    def _files_in(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in (self.root / folder).names("*.parquet")]

    def _files_holding(self, key_lookup: LookupTable, base: Manifest) -> list[str]:
        """Find files with matching keys. Reads only key columns and range-prunes on the first."""
        if not base.paths or not key_lookup.row_count:
            return []
        key = col(key_lookup.keys[0])
        key_type = self.schema[key_lookup.keys[0]].dataType
        bound_exprs = [agg_fn(key).cast("string") for agg_fn in (F.min, F.max)]
        *bounds, has_null = key_lookup.table.agg(
            *bound_exprs, bool_or(key.isNull())
        ).first()
        in_range = key.between(*[lit(bound).cast(key_type) for bound in bounds])
        candidates_df = self.scan(base.paths).filter(
            in_range | key.isNull() if has_null else in_range
        )
        file_col = substring_index("_metadata.file_path", "/", -3).alias("file")
        files_df = (
            key_lookup.matching(candidates_df.select(*key_lookup.keys, file_col))
            .select("file")
            .distinct()
        )
        return sorted(path for (path,) in files_df.collect())

    def _arranged(self, df: DataFrame, shuffle: bool = True) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        if self._part is not None:
            df = df.withColumn(_PARTITION_COL, self._part)
        if shuffle and has_small_input(df):
            df = df.repartitionByRange(*self._order)
        elif shuffle:
            df = partition_by_range(df, self._order)
        return df.sortWithinPartitions(*self._order)

    def _write(self, df: DataFrame, staging_dir: Folder, prefix: str) -> None:
        file_rows = self._file_rows or settings.TABLE_FILE_MAX_ROWS.of(self.spark)
        if self._part is not None:
            df = df.withColumnRenamed(_PARTITION_COL, prefix)
        writer = df.write.option("maxRecordsPerFile", file_rows)
        writer = writer.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS)
        writer = writer.option("compression", "zstd").option(
            "parquet.writer.version", "v2"
        )
        if self._part is None:
            writer.parquet((staging_dir / f"{prefix}=0").path)
        else:
            writer.mode("append").partitionBy(prefix).parquet(staging_dir.path)

    def _commit(
        self,
        base: Manifest,
        df: DataFrame | None,
        replaced_paths: Collection[str],
        idempotency_key: Load | None,
        notes: CommitMetadata,
        retained_df: DataFrame | None = None,
    ) -> None:
        staging_dir = self.root.new_staging()
        target_dir = self._versions.folder(base.version + 1)
        split_bytes = self.spark.conf.get(_SPLIT_BYTES, None) or _SORTED_SPLIT_BYTES
        if df is not None:
            with _override_conf(df.sparkSession, _SPLIT_BYTES, split_bytes):
                self._write(df, staging_dir, _PARTITION_COL)
        if retained_df is not None:
            # Force one task per file. Packing files together would mix distant key ranges.
            with _override_conf(
                self.spark, _OPEN_COST, self.spark.conf.get(_SPLIT_BYTES)
            ):
                self._write(
                    self._arranged(retained_df, shuffle=False),
                    staging_dir,
                    _RETAINED_PREFIX,
                )
        written_paths = [
            f"{target_dir.name}/{partition}"
            for partition in staging_dir.names(_PARTITION_GLOB)
        ]
        state = {
            "paths": self.without(base.paths, replaced_paths) + written_paths,
            "loads": {
                **base.loads,
                **(
                    {idempotency_key.source: idempotency_key.number}
                    if idempotency_key
                    else {}
                ),
            },
            "notes": {**base.notes, **((notes() if callable(notes) else notes) or {})},
        }
        if Manifest(base.version, **state) != base:
            staging_dir.write_text(
                _MANIFEST_FILE, json.dumps(asdict(Manifest(base.version + 1, **state)))
            )
            staging_dir.publish_as(target_dir)


def _retained_paths(paths: Iterable[str]) -> list[str]:
    return [path for path in paths if path.split("/")[1].startswith(_RETAINED_PREFIX)]


def _build_key_lookup(df: DataFrame, keys: Sequence[str]) -> LookupTable:
    return LookupTable(df.select(*keys).distinct(), keys)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames are equal multisets. A checksum mismatch skips the shuffle."""
    digest = row_hash(left_df.columns).alias("digest")
    signed_df = left_df.select(digest, lit(1).alias("sign")).union(
        right_df.select(digest, lit(-1))
    )
    if signed_df.agg(
        F.sum(crc32("digest").cast("decimal(20, 0)") * col("sign"))
    ).first()[0]:
        return False
    return (
        signed_df.groupBy("digest")
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
        .isEmpty()
    )
