"""Tuning reports that benchmark common queries with and without clustered copies."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from meterline.functions.clock import TimeRange
from meterline.operators.figures import ObservedMetrics
from meterline.operators.shaping import create_literal_table
from meterline.plans.copies import PlainTable, StoreCopies
from meterline.plans.layouts import LAYOUTS, ClusteredCopy
from meterline.reports import listings, revenue
from meterline.sources.scratch import temporary_folder

logger = logging.getLogger(__name__)

PLAIN_LAYOUT = "plain"

_COMPARISON_SCHEMA = "layout string, query_name string, row_count long, amount_sum decimal(20,2), seconds double"
_LIFECYCLE_SCHEMA = (
    "step_no int, changed boolean, served_from string, row_count long, order_sum decimal(38,0), "
    "step_seconds double, listing_seconds double"
)


class LayoutResultMismatchError(RuntimeError):
    """Raised when a query returns different rows on a clustered copy than on the plain table."""


@dataclass(frozen=True)
class QueryMeasurement:
    """Metrics for one query run. The checksum covers all values and is independent of row order."""

    layout: str
    query_name: str
    row_count: int
    amount_sum: Decimal | None
    checksum: int | None
    seconds: float

    @property
    def result(self) -> tuple[int, Decimal | None, int | None]:
        """The metrics that must be identical across layouts."""
        return self.row_count, self.amount_sum, self.checksum


def compare_layouts(trips: DataFrame, year: int, zone: str) -> DataFrame:
    """Benchmark every query on the plain table and on a temporary copy in each of the three layouts.

    Returns ``layout``, ``query_name``, ``row_count``, ``amount_sum`` and ``seconds``, or raises
    ``LayoutResultMismatchError``. Each query runs once, so timings on small tables are noisy.
    """
    spark = trips.sparkSession
    runs: list[QueryMeasurement] = []
    for layout, copy_cls in LAYOUTS.items():
        with temporary_folder(spark, layout) as temp_dir:
            copy = copy_cls(spark, temp_dir.path)
            copy.create(trips)
            runs += _benchmark_queries(layout, copy, year, zone)
    # Run the plain table last so that session warm-up does not inflate only the baseline timings.
    baseline_runs = list(
        _benchmark_queries(PLAIN_LAYOUT, PlainTable(trips), year, zone)
    )
    expected = {run.query_name: run.result for run in baseline_runs}
    for run in runs:
        if run.result != expected[run.query_name]:
            raise LayoutResultMismatchError(
                f"{run} differs from {expected[run.query_name]}"
            )
    rows = [
        (r.layout, r.query_name, r.row_count, r.amount_sum, r.seconds)
        for r in baseline_runs + runs
    ]
    return create_literal_table(spark, rows, _COMPARISON_SCHEMA)


def benchmark_zone_copy(manager: StoreCopies, zone: str) -> DataFrame:
    """Time a zone's sorted listing at each step of the zone/fare copy's lifecycle.

    The steps are a no-op, two creates and two drops. Each row reports whether the step ``changed``
    anything, where the listing was ``served_from``, its ``row_count``, the sum of each ID times
    its sort position as ``order_sum``, and the durations of the step and the listing.
    """
    copy, rows = manager["by_zone_fare"], []
    weighted_id = col("trip_id").cast("decimal(19,0)") * col("sort_position")
    for step_no, step in enumerate(
        [None, copy.create, copy.create, copy.drop, copy.drop], 1
    ):
        start_time = time.perf_counter()
        changed = step is not None and step()
        step_seconds = _seconds_since(start_time)
        start_time = time.perf_counter()
        listing = listings.numbered_by_fare(manager.picked_up_at(zone))
        metrics = force_evaluation(
            listing, rows=count("*"), order_sum=F.sum(weighted_id)
        )
        durations = step_seconds, _seconds_since(start_time)
        served_from = "copy" if copy.is_current() else "table"
        totals = metrics["rows"] or 0, metrics["order_sum"] or 0
        rows.append((step_no, changed, served_from, *totals, *durations))
    return create_literal_table(manager.store.table.spark, rows, _LIFECYCLE_SCHEMA)


def force_evaluation(df: DataFrame, **aggregates: Column) -> ObservedMetrics:
    """Write ``df`` to the noop sink and observe metrics; a plain aggregate would skip the sort."""
    metrics = ObservedMetrics(**aggregates)
    metrics.of(df).write.format("noop").mode("append").save()
    return metrics


def _benchmark_queries(
    layout: str, source: ClusteredCopy | PlainTable, year: int, zone: str
) -> Iterator[QueryMeasurement]:
    # "year" is the naive form of the query: wrapping the column in a function prevents predicate
    # pushdown, so no layout can speed it up. Comparing its timing with "range" shows this.
    zone_revenue = revenue.revenue_by(source.trips()).drop("trip_count")
    queries = {
        "year": (
            source.trips().filter(F.year("pickup_datetime") == year),
            "total_amount",
        ),
        "range": (source.picked_up_in(TimeRange.of(year)), "total_amount"),
        "zone": (listings.sorted_by_fare(source.picked_up_at(zone)), "total_amount"),
        "revenue": (revenue.sorted_by_revenue(zone_revenue), "revenue"),
    }
    for name, (df, amount_col) in queries.items():
        start_time = time.perf_counter()
        checksum = bit_xor(xxhash64(*df.columns))
        metrics = force_evaluation(
            df, rows=count("*"), amount=F.sum(amount_col), checksum=checksum
        )
        seconds = _seconds_since(start_time)
        logger.info("Query %s on layout %s took %.3f s", name, layout, seconds)
        yield QueryMeasurement(
            layout,
            name,
            metrics["rows"] or 0,
            metrics["amount"],
            metrics["checksum"],
            seconds,
        )


def _seconds_since(start_time: float) -> float:
    return round(time.perf_counter() - start_time, 3)
