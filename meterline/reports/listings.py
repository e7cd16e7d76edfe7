"""Row-level trip listings: filtering, sorting and ranking."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first

from meterline.functions.clock import TimeRange
from meterline.operators.grouping import top_n_per_group
from meterline.operators.ordering import SortOrder, descending, with_report_row_number


def fare_order() -> SortOrder:
    """Return the fare sort order: descending, nulls first, ties broken by ascending trip id."""
    return [descending("fare_amount"), "trip_id"]


def picked_up_in(trips: DataFrame, period: int | TimeRange) -> DataFrame:
    """Return the trips picked up in a calendar year or a half-open time range."""
    return trips.filter(TimeRange.of(period).contains(col("pickup_datetime")))


def picked_up_at(trips: DataFrame, zone: str) -> DataFrame:
    """Return the trips picked up in ``zone``. The match is case- and whitespace-sensitive."""
    return trips.filter(col("pickup_zone") == zone)


def with_total_between(
    trips: DataFrame, min_total: Decimal, max_total: Decimal
) -> DataFrame:
    """Return the trips whose total amount is within an inclusive range."""
    return trips.filter(col("total_amount").between(min_total, max_total))


def sorted_by_fare(trips: DataFrame) -> DataFrame:
    """Sort trips by descending fare, nulls first, then by trip id."""
    return trips.orderBy(desc_nulls_first("fare_amount"), "trip_id")


def numbered_by_fare(trips: DataFrame) -> DataFrame:
    """Sort trips by ``fare_order`` and prepend a 1-based ``sort_position`` column."""
    numbered = with_report_row_number(trips, "sort_position", fare_order())
    return numbered.select("sort_position", *trips.columns)


def top_fares(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` trips by fare per pickup zone. Ties never add extra rows."""
    with_fare = trips.filter(col("fare_amount").isNotNull())
    return top_n_per_group(
        with_fare, n, "fare_rank", fare_order(), ["pickup_zone"]
    ).select(
        "pickup_zone",
        "fare_rank",
        "trip_id",
        "pickup_datetime",
        "dropoff_zone",
        "fare_amount",
    )
