"""Persistent clustered copies of a trip store, with automatic query routing."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from meterline.functions.clock import TimeRange
from meterline.plans.layouts import LAYOUTS, ClusteredCopy
from meterline.reports import listings
from meterline.sources.scratch import materialize_as_table, temporary_folder
from meterline.sources.table import Manifest
from meterline.trips.store import TripStore


@dataclass(frozen=True)
class PlainTable:
    """Unclustered trips with the same query interface as a clustered copy."""

    rows: DataFrame

    def trips(self) -> DataFrame:
        """Return all trips."""
        return self.rows

    def picked_up_in(self, period: int | TimeRange) -> DataFrame:
        """Return the trips picked up in a calendar year or a half-open time range."""
        return listings.picked_up_in(self.rows, period)

    def picked_up_at(self, zone: str) -> DataFrame:
        """Return the trips picked up in the given zone."""
        return listings.picked_up_at(self.rows, zone)

    def with_total_between(self, min_total: Decimal, max_total: Decimal) -> DataFrame:
        """Return the trips whose total amount is within an inclusive range."""
        return listings.with_total_between(self.rows, min_total, max_total)


@dataclass(frozen=True)
class StoreCopies:
    """Manage at most one copy per layout, kept under the store's path so any session can find it.

    As with indexes, queries do not name a copy. They read the matching copy if it is up to date
    and otherwise fall back to the base table, so a stale copy costs time but never returns stale
    results.
    """

    store: TripStore

    def __getitem__(self, layout: str) -> ClusteredCopy:
        table = self.store.table
        return LAYOUTS[layout](table.spark, f"{self.store.path}/copies/{layout}", table)

    def refresh(self) -> None:
        """Refresh all existing copies, computing the table's changes once per version range."""
        table, change_cache = self.store.table, {}
        with temporary_folder(table.spark, "refresh") as temp_dir:

            def get_changes(
                old_manifest: Manifest, new_manifest: Manifest
            ) -> DataFrame:
                versions = old_manifest.version, new_manifest.version
                if versions not in change_cache:
                    change_cache[versions] = materialize_as_table(
                        table.changes(old_manifest, new_manifest, ["trip_id"]), temp_dir
                    )
                return change_cache[versions]

            for layout in LAYOUTS:
                self[layout].refresh(get_changes)

    def serving(self, layout: str) -> ClusteredCopy | PlainTable:
        """Return the layout's copy if it is up to date, otherwise the base table."""
        copy = self[layout]
        return copy if copy.is_current() else PlainTable(self.store.read())

    def picked_up_in(self, period: int | TimeRange) -> DataFrame:
        """Return the trips picked up in a calendar year or a half-open time range."""
        return self.serving("by_time").picked_up_in(period)

    def picked_up_at(self, zone: str) -> DataFrame:
        """Return the trips picked up in the given zone."""
        return self.serving("by_zone_fare").picked_up_at(zone)

    def with_total_between(self, min_total: Decimal, max_total: Decimal) -> DataFrame:
        """Return the trips whose total amount is within an inclusive range."""
        return self.serving("by_total").with_total_between(min_total, max_total)
