"""Evaluate many saved filters in a single scan of the trips.

Cross joining trips with filters would multiply the work by the number of filters. Instead, the
filter bounds bucket pickup time and total amount into grid cells, so all trips in the same zone and
cell match the same filters. Trips are pre-aggregated per cell before being joined to the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from meterline import settings
from meterline.operators.borders import RangeBoundaries
from meterline.operators.grouping import sum_per_key
from meterline.operators.ordering import with_row_number
from meterline.operators.shaping import union_all
from meterline.reports.revenue import revenue_by
from meterline.schemas import MONEY_SUM
from meterline.sources.scratch import materialize

# Cell index for null values. It only matches filters with no predicate on the column.
_NULL_CELL = -1


@dataclass(frozen=True)
class _GridAxis:
    """A trip column bucketed into cells at the bounds of the filters' half-open ranges."""

    cell: str
    value: Column
    start: Column
    end: Column
    borders: RangeBoundaries

    @classmethod
    def cut(
        cls,
        filters: DataFrame,
        cell_col: str,
        value: Column,
        start: Column,
        end: Column,
    ) -> _GridAxis:
        boundaries = RangeBoundaries.collect(filters.select(explode(array(start, end))))
        return cls(cell_col, value, start, end, boundaries)

    def locate(self, trips: DataFrame) -> DataFrame:
        bucketed = self.borders.place(trips, self.value, self.cell)
        cell_index = when(self.value.isNull(), _NULL_CELL).otherwise(col(self.cell))
        return bucketed.withColumn(self.cell, cell_index)

    def covered(self) -> list[Column]:
        """Return the first and last cell of a filter's range; last < first if it is empty."""
        default_first = when(self.end.isNull(), _NULL_CELL).otherwise(0)
        first = coalesce(self.borders.number_of(self.start), default_first)
        last = coalesce(self.borders.number_of(self.end) - 1, lit(len(self.borders)))
        return [first.alias(f"first_{self.cell}"), last.alias(f"last_{self.cell}")]


class FilterGrid:
    """A bounded batch of filters and the grid of cells defined by their range bounds."""

    def __init__(self, filters: DataFrame) -> None:
        time_cols = col("pickup_datetime"), col("pickup_from"), col("pickup_before")
        # Amounts are whole cents, so "<= x" is equivalent to "< x + 0.01".
        total_cols = (
            col("total_amount"),
            col("total_min"),
            col("total_max") + Decimal("0.01"),
        )
        self._axes = [
            _GridAxis.cut(filters, "time_cell", *time_cols),
            _GridAxis.cut(
                filters, "total_cell", *[column.cast("double") for column in total_cols]
            ),
        ]
        self.filters = filters.select(
            "filter_id",
            col("pickup_zone").alias("wanted_zone"),
            *[bound for axis in self._axes for bound in axis.covered()],
        )

    @classmethod
    def covering(cls, filters: DataFrame) -> Iterator[FilterGrid]:
        """Yield one grid per batch of filters. Each grid costs one scan of the trips."""
        count = filters.count()
        batch_size = settings.FILTERS_PER_SCAN.of(filters.sparkSession)
        if count <= batch_size:
            yield cls(filters)
            return
        numbered = materialize(with_row_number(filters, "place", ["filter_id"]))
        for start in range(1, count + 1, batch_size):
            yield cls(
                numbered.filter(col("place").between(start, start + batch_size - 1))
            )

    def locate(self, trips: DataFrame) -> DataFrame:
        """Add the ``time_cell`` and ``total_cell`` columns to the trips."""
        for axis in self._axes:
            trips = axis.locate(trips)
        return trips

    def covers(self, cell_col: str) -> DataFrame:
        """Explode each filter into one row per ``time_cell`` or ``total_cell`` in its range.

        ``n`` filters split a column into at most ``2n + 2`` cells, so the result can be broadcast.
        """
        first = col(f"first_{cell_col}")
        last = col(f"last_{cell_col}")
        cells = when(first <= last, sequence(first, last))
        return self.filters.withColumn(cell_col, explode(cells))

    def matching_totals(self, trips: DataFrame, by_zone: bool) -> DataFrame:
        """Join each cell's trip count and revenue to every filter that it matches."""
        keys = ["time_cell", "total_cell"]
        # A zone's totals match both filters on that zone and filters with no zone predicate.
        zone_keys = array_distinct(array("pickup_zone", lit(None)))
        cell_totals = revenue_by(self.locate(trips), ["pickup_zone", *keys])
        cell_totals = cell_totals.withColumn("offered_zone", explode(zone_keys))
        if not by_zone:
            cell_totals = sum_per_key(
                cell_totals.drop("pickup_zone"), ["offered_zone", *keys]
            )
        return (
            cell_totals.join(broadcast(self.covers("time_cell")), "time_cell")
            .filter(col("offered_zone").eqNullSafe(col("wanted_zone")))
            .filter(
                col("total_cell").between(
                    col("first_total_cell"), col("last_total_cell")
                )
            )
        )


def revenue_per_filter(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the trip count and revenue for each filter and zone with a matching trip."""
    return (
        _matching_totals(trips, filters, by_zone=True)
        .groupBy("filter_id", "pickup_zone")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )


def selectivity(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the matched and removed trip counts and the matched fraction for every filter."""
    total_count = lit(trips.count())
    matches = _matching_totals(trips, filters, by_zone=False).select(
        "filter_id", "trip_count"
    )
    matched_count = F.sum("trip_count")
    return (
        matches.union(filters.select("filter_id", lit(0)))
        .groupBy("filter_id")
        .agg(
            matched_count.alias("matched"),
            (total_count - matched_count).alias("removed"),
            try_divide(matched_count, total_count).alias("matched_fraction"),
        )
    )


def _matching_totals(trips: DataFrame, filters: DataFrame, by_zone: bool) -> DataFrame:
    return union_all(
        grid.matching_totals(trips, by_zone) for grid in FilterGrid.covering(filters)
    )
