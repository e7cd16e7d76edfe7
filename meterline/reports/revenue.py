"""Revenue reports.

Revenue is the exact sum of ``total_amount``: negatives are included, nulls are ignored, and an
all-null group has null revenue. Zones are matched exactly, and null zones form their own group.
Every report scans the trips once and shuffles only partial aggregates, so zone skew adds no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
    year,
)

from meterline.functions.clock import truncate_to_month, seconds_between
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import (
    descending,
    nulls_last,
    with_report_row_number,
    with_running_totals,
)
from meterline.schemas import MONEY_SUM
from meterline.sources.scratch import materialize

_ROUTE_KEYS = ["pickup_zone", "dropoff_zone"]
# Aggregation levels of the subtotal report, indexed by Spark's grouping id.
_GROUPING_LEVELS = ("zone_payment", "zone", "payment", "all")


def revenue_by(
    trips: DataFrame, keys: Sequence[Column | str] = ("pickup_zone",)
) -> DataFrame:
    """Return ``trip_count`` and ``revenue`` per group."""
    return trips.groupBy(*keys).agg(
        count("*").alias("trip_count"), F.sum("total_amount").alias("revenue")
    )


def sorted_by_revenue(zones: DataFrame) -> DataFrame:
    """Sort zone totals by descending revenue (nulls first), then by zone (nulls last)."""
    return zones.orderBy(desc_nulls_first("revenue"), asc_nulls_last("pickup_zone"))


def numbered_by_revenue(zones: DataFrame) -> DataFrame:
    """Sort zone totals as in ``sorted_by_revenue`` and add a 1-based ``sort_position``."""
    order = [descending("revenue"), *nulls_last("pickup_zone")]
    return with_report_row_number(zones, "sort_position", order)


def monthly_by_zone(trips: DataFrame) -> DataFrame:
    """Return monthly revenue per zone, with prior-month revenue, year-to-date total and rank."""
    month = col("pickup_month")
    revenue = col("revenue")
    dated_trips = trips.filter(col("pickup_datetime").isNotNull())
    keys = [
        "pickup_zone",
        truncate_to_month(col("pickup_datetime")).alias("pickup_month"),
    ]
    monthly = materialize(revenue_by(dated_trips, keys))

    tie_counts = monthly.filter(revenue.isNotNull()).groupBy(month, revenue).count()
    ranks = with_running_totals(
        tie_counts, ["count"], [descending("revenue")], ["pickup_month"]
    )
    rank = (col("count_through") - col("count") + 1).cast("int").alias("month_rank")

    # These window partitions hold only one row per calendar month.
    month_index = year(month) * 12 + F.month(month)
    prev_month_window = (
        Window.partitionBy("pickup_zone").orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("pickup_zone", year(month)).orderBy(month)
    history = monthly.withColumns(
        {
            "previous_revenue": F.max(revenue).over(prev_month_window),
            "year_to_date": F.sum(revenue).over(ytd_window).cast(MONEY_SUM),
        }
    )
    rank_lookup = LookupTable(
        ranks.select(month, revenue, rank), ["pickup_month", "revenue"]
    )
    return rank_lookup.attach(history, keep_unmatched=True)


def subtotals(trips: DataFrame) -> DataFrame:
    """Return counts and sums by zone and payment type, with subtotals and a grand total."""
    keys = ["pickup_zone", "payment_type"]
    measures = {"revenue": "total_amount", "fares": "fare_amount", "tips": "tip_amount"}
    pre_aggregated = trips.groupBy(*keys).agg(
        count("*").alias("trip_count"),
        *[F.sum(column).alias(name) for name, column in measures.items()],
    )
    # The cube expands the pre-aggregated rows rather than every trip. A zero-count placeholder row
    # guarantees a grand total even when the input is empty.
    placeholder = trips.sparkSession.range(0, 1, 1, 1).toDF("trip_count")
    cube_totals = (
        pre_aggregated.unionByName(placeholder, allowMissingColumns=True)
        .cube(*keys)
        .agg(
            get(lit(list(_GROUPING_LEVELS)), grouping_id().cast("int")).alias(
                "breakdown"
            ),
            F.sum("trip_count").alias("trip_count"),
            *[F.sum(name).cast(MONEY_SUM).alias(name) for name in measures],
        )
    )
    is_reported = (col("trip_count") > 0) | (col("breakdown") == "all")
    return cube_totals.filter(is_reported).select(
        "breakdown", *keys, "trip_count", *measures
    )


def by_route(trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue, exact lower median fare and mean duration per route.

    The median uses a running count over each route's distinct fares, so no task has to hold all of
    a route's trips. The mean duration only includes trips that end after they start.
    """
    fare = col("fare_amount")
    start = col("pickup_datetime")
    end = col("dropoff_datetime")
    fare_histogram = trips.groupBy(*_ROUTE_KEYS, fare).agg(
        count("*").alias("trips"),
        count(fare).alias("fares"),
        F.sum("total_amount").alias("revenue"),
        count_if(end > start).alias("timed"),
        F.sum(when(end > start, seconds_between(start, end).cast("double"))).alias(
            "seconds"
        ),
    )
    in_upper_half = fare.isNotNull() & (col("fares_through") * 2 >= col("fares_total"))
    return (
        with_running_totals(materialize(fare_histogram), ["fares"], [fare], _ROUTE_KEYS)
        .groupBy(*_ROUTE_KEYS)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.min(when(in_upper_half, fare)).alias("median_fare"),
            try_divide(F.sum("seconds") / 60, F.sum("timed")).alias("mean_minutes"),
        )
    )
