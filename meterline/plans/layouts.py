"""Clustered copies of the trips table, the Parquet equivalent of database indexes.

Each copy is partitioned and sorted so that a selective query can skip most of its files, through
partition pruning or the min/max statistics in file footers. The clustering keys always end in
``trip_id``, so writes for a hot zone, period or amount are spread over as many tasks as needed.
"""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, min_by, month, year
from pyspark.sql.types import DateType, StructField, StructType

from meterline.functions.clock import TimeRange, truncate_to_day, truncate_to_month
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import descending, with_row_number
from meterline.reports import listings
from meterline.schemas import TRIPS, conform_to_schema
from meterline.sources.table import Load, Manifest, Table

# Manifest metadata key for the source version that a copy reflects.
_SOURCE_VERSION_KEY = "source_version"


class StaleCopyError(RuntimeError):
    """Raised when reading a copy that does not exist or is behind its source."""


class ClusteredCopy(ABC):
    """A full copy of the trips table, stored at a path in a specific sort order.

    All three query types return the same rows on every copy; each subclass optimizes one of them.
    A copy with a ``source`` table can be refreshed from that table's changes and cannot be read
    while stale. A copy without a source stores the trips passed to it.
    """

    SCHEMA = TRIPS

    def __init__(
        self, spark: SparkSession, path: str, source: Table | None = None
    ) -> None:
        self.table = Table(
            spark, path, self.SCHEMA, [*self._order(), "trip_id"], self._part()
        )
        self.source = source
        self._in_use = f"copy arranged {type(self).__name__}"

    @abstractmethod
    def _order(self) -> list[Column]:
        """Return the ascending sort keys for rows within a partition."""

    def _part(self) -> Column | None:
        """Return the integer partition expression, or None if the copy is unpartitioned."""
        return None

    def _stored(self, trips: DataFrame) -> DataFrame:
        return conform_to_schema(trips, TRIPS)

    def exists(self) -> bool:
        """Return whether the copy was created and not dropped. Raise if the path holds another table."""
        manifest = self.table.manifest()
        if manifest.version and self._in_use not in manifest.notes:
            raise ValueError(f"{self.table.root.path} exists, but is no {self._in_use}")
        return bool(manifest.notes.get(self._in_use))

    def is_current(self) -> bool:
        """Return whether the copy exists and is up to date with its source, if it has one."""
        return self._is_current(self.table.manifest())

    def create(self, trips: DataFrame | None = None) -> bool:
        """Create the copy from its source or the given trips. Return False if it already exists."""
        if (trips is None) == (self.source is None):
            raise ValueError(
                "a copy is made either of its source table or of given trips"
            )
        if self.exists():
            return False
        metadata = {self._in_use: 1}
        if self.source:
            manifest = self.source.manifest()
            trips, metadata[_SOURCE_VERSION_KEY] = (
                self.source.scan(manifest.paths),
                manifest.version,
            )
        self.table.replace(self._stored(trips), metadata)
        return True

    def drop(self) -> bool:
        """Mark the copy as dropped without deleting its files. Return False if it does not exist."""
        existed = self.exists()
        if existed:
            self.table.replace(None, {self._in_use: 0})
        return existed

    def add(self, trips: DataFrame, idempotency_key: Load) -> None:
        """Append trips to a copy with no source, once per ``idempotency_key``, rewriting no files."""
        if self.source:
            raise ValueError(
                "a copy of a table gets new trips from that table, by refresh()"
            )
        self.table.append(self._stored(trips), idempotency_key, base=self._current())

    def refresh(
        self, get_changes: Callable[[Manifest, Manifest], DataFrame] | None = None
    ) -> None:
        """Apply the source's inserts and updates since the last refresh.

        Only added or removed source files are diffed, and only the copy's files that contain an
        updated trip are rewritten. The refresh is a single commit, so an interrupted call is safe
        to retry. To share the diff between copies, pass ``get_changes``, which returns the changes
        between two source manifests.
        """
        base_manifest = self.table.manifest()
        if not base_manifest.notes.get(self._in_use) or self._is_current(base_manifest):
            return
        old_manifest = self.source.manifest(base_manifest.notes[_SOURCE_VERSION_KEY])
        new_manifest = self.source.manifest()
        changes = (
            get_changes(old_manifest, new_manifest)
            if get_changes
            else self.source.changes(old_manifest, new_manifest, ["trip_id"])
        )
        metadata = {_SOURCE_VERSION_KEY: new_manifest.version}
        self.table.merge(
            self._stored(changes), ["trip_id"], notes=metadata, base=base_manifest
        )

    def trips(self) -> DataFrame:
        """Return all trips."""
        return self._read().select(TRIPS.names)

    def picked_up_in(self, period: int | TimeRange) -> DataFrame:
        """Return the trips picked up in a calendar year or a half-open time range."""
        return listings.picked_up_in(self.trips(), period)

    def picked_up_at(self, zone: str) -> DataFrame:
        """Return the trips picked up in the given zone."""
        return listings.picked_up_at(self.trips(), zone)

    def with_total_between(self, min_total: Decimal, max_total: Decimal) -> DataFrame:
        """Return the trips whose total amount is within an inclusive range."""
        return listings.with_total_between(self.trips(), min_total, max_total)

    def _is_current(self, manifest: Manifest) -> bool:
        if not manifest.notes.get(self._in_use):
            return False
        return (
            not self.source
            or manifest.notes[_SOURCE_VERSION_KEY] == self.source.manifest().version
        )

    def _current(self) -> Manifest:
        manifest = self.table.manifest()
        if not self._is_current(manifest):
            raise StaleCopyError(
                f"create or refresh the copy in {self.table.root.path} first"
            )
        return manifest

    def _read(self, partitions: Collection[int] | None = None) -> DataFrame:
        manifest = self._current()
        return self.table.scan(
            manifest.paths if partitions is None else manifest.paths_of(partitions)
        )


class ZoneFareCopy(ClusteredCopy):
    """A copy clustered by pickup zone and descending fare, for fast single-zone listings.

    The partition key is a hash of the zone. The zone itself is unsafe as a partition directory
    name: it may be too long, and an empty string would be read back as null.
    """

    ZONE_GROUPS = 17

    def _part(self) -> Column:
        return coalesce(crc32("pickup_zone") % self.ZONE_GROUPS, lit(0))

    def _order(self) -> list[Column]:
        return [col("pickup_zone"), descending("fare_amount")]

    def picked_up_at(self, zone: str) -> DataFrame:
        partition_df = self._read([zlib.crc32(zone.encode()) % self.ZONE_GROUPS])
        return listings.picked_up_at(partition_df, zone)

    def with_zone_positions(self) -> DataFrame:
        """Return all trips with ``zone_position``, the 1-based row number by fare within each zone.

        Files from a single write do not overlap, so positions are derived from file row indexes
        without shuffling the trips. After further writes, row numbers must be recomputed.
        """
        manifest = self._current()
        zone_col = "pickup_zone"
        sort_keys = listings.fare_order()
        trips = self.table.scan(manifest.paths)
        if not manifest.paths or not manifest.is_one_write():
            return with_row_number(trips, "zone_position", sort_keys, within=[zone_col])
        file_path = col("_metadata.file_path")
        row_index = col("_metadata.row_index")
        indexed_trips = trips.select(
            "*", file_path.alias("file"), row_index.alias("at")
        )
        preceding_window = (
            Window.partitionBy(zone_col)
            .orderBy(sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_count = coalesce(F.sum("trips").over(preceding_window), lit(0))
        file_stats = indexed_trips.groupBy("file", zone_col).agg(
            count("*").alias("trips"),
            F.min("at").alias("first_row"),
            *[min_by(name, "at").alias(name) for name in ("fare_amount", "trip_id")],
        )
        offsets = file_stats.select(
            "file", zone_col, (preceding_count - col("first_row") + 1).alias("shift")
        )
        position = (col("at") + col("shift")).alias("zone_position")
        return (
            LookupTable(offsets, ["file", zone_col])
            .attach(indexed_trips)
            .select(*TRIPS.names, position)
        )


class PickupTimeCopy(ClusteredCopy):
    """A copy partitioned by month and sorted by pickup time, so time range scans can be pruned.

    Spark can skip row groups on a date but not on a TIMESTAMP_NTZ column. The files therefore also
    store the pickup date, which narrows a scan from whole months to days.
    """

    SCHEMA = StructType([*TRIPS, StructField("pickup_date", DateType())])

    def _part(self) -> Column:
        return coalesce(year("pickup_date") * 100 + month("pickup_date"), lit(0))

    def _order(self) -> list[Column]:
        return [col("pickup_datetime")]

    def _stored(self, trips: DataFrame) -> DataFrame:
        return conform_to_schema(trips, TRIPS).withColumn(
            "pickup_date", truncate_to_day(col("pickup_datetime"))
        )

    def picked_up_in(self, period: int | TimeRange) -> DataFrame:
        period = TimeRange.of(period)
        first_day, last_day = period.days()
        months = range(
            first_day.year * 100 + first_day.month,
            last_day.year * 100 + last_day.month + 1,
        )
        pruned_df = self._read(months).filter(
            col("pickup_date").between(first_day, last_day)
        )
        return listings.picked_up_in(pruned_df.select(TRIPS.names), period)

    def growth_by_month(self, baseline: Manifest) -> DataFrame:
        """Return monthly revenue and trip counts before and after the appends since ``baseline``."""
        manifest = self._current()
        added_paths = manifest.paths_after(baseline.version)
        old_trips = self.table.scan(self.table.without(manifest.paths, added_paths))
        new_trips = self.table.scan(added_paths)
        return (
            old_trips.withColumn("is_old", lit(True))
            .unionByName(new_trips, allowMissingColumns=True)
            .groupBy(truncate_to_month(col("pickup_date")).alias("pickup_month"))
            .agg(
                count("is_old").alias("trips_before"),
                count("*").alias("trips_after"),
                F.sum("total_amount").alias("revenue"),
            )
        )


class TotalAmountCopy(ClusteredCopy):
    """A copy clustered by total amount. Files from one write overlap only at boundary values."""

    def _order(self) -> list[Column]:
        return [col("total_amount")]


LAYOUTS = {
    "by_time": PickupTimeCopy,
    "by_zone_fare": ZoneFareCopy,
    "by_total": TotalAmountCopy,
}
