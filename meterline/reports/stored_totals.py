"""Materialized revenue summaries that are updated incrementally instead of fully recomputed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from meterline.functions.clock import truncate_to_day
from meterline.operators.grouping import sum_per_key
from meterline.operators.lookup import LookupTable
from meterline.schemas import MONEY_SUM
from meterline.sources.table import Load, Table
from meterline.trips.keys import newest_versions

# "priced" counts trips with a non-null total, to distinguish zero revenue from null revenue.
_MEASURE_TYPES = {"trip_count": LongType(), "priced": LongType(), "revenue": MONEY_SUM}
# There are far fewer groups than trips and they change often, so they use much smaller files.
_GROUPS_PER_FILE = 4_000


class MaterializedTotals:
    """An incrementally maintained table of ``trip_count`` and ``revenue`` per group."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Mapping[str, DataType]
    ) -> None:
        self.keys = list(keys)
        schema = StructType(
            [StructField(*column) for column in {**keys, **_MEASURE_TYPES}.items()]
        )
        self.table = Table(spark, path, schema, self.keys, file_rows=_GROUPS_PER_FILE)

    def read(self) -> DataFrame:
        """Return one row per group that has at least one trip."""
        revenue = when(col("priced") > 0, col("revenue")).alias("revenue")
        return self.table.read().select(*self.keys, "trip_count", revenue)

    def apply(
        self, load_key: Load, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Update the totals with added and removed trips, at most once per ``load_key``.

        Both inputs must contain the grouping keys and ``total_amount``.
        """
        deltas = self._signed(added, 1)
        if removed is not None:
            deltas = deltas.union(self._signed(removed, -1))
        self.table.merge(
            sum_per_key(deltas, self.keys), self.keys, load_key, combine=self._net
        )

    def _signed(self, trips: DataFrame, sign: int) -> DataFrame:
        total = col("total_amount")
        return trips.select(
            *self.keys,
            lit(sign).alias("trip_count"),
            when(total.isNull(), 0).otherwise(sign).alias("priced"),
            (total if sign > 0 else -total).alias("revenue"),
        )

    def _net(self, df: DataFrame) -> DataFrame:
        return sum_per_key(df, self.keys).filter(col("trip_count") != 0)


class DailyRevenue(MaterializedTotals):
    """Trip counts and revenue per pickup date and zone."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        keys = {"pickup_date": DateType(), "pickup_zone": StringType()}
        super().__init__(spark, path, keys)

    def build(self, trips: DataFrame) -> DailyRevenue:
        """Build the initial summary from the stored trips. This is a no-op if already built."""
        self.apply(Load("stored trips"), self._dated(trips))
        return self

    def refresh(self, trips_before: DataFrame, feed: DataFrame, load_key: Load) -> None:
        """Apply a change feed: add each trip's latest version and subtract the one it replaces.

        Only the affected groups are updated, and groups left with no trips are deleted.
        """
        if not self.table.manifest().has(load_key):
            latest = LookupTable(self._dated(newest_versions(feed)), ["trip_id"])
            self.apply(
                load_key, latest.table, latest.matching(self._dated(trips_before))
            )

    @staticmethod
    def _dated(trips: DataFrame) -> DataFrame:
        pickup_date = truncate_to_day(col("pickup_datetime")).alias("pickup_date")
        return trips.select("trip_id", pickup_date, "pickup_zone", "total_amount")
