"""Forecast daily revenue per zone for the first weeks after a year of trip history.

Daily data for a single zone is too noisy to estimate weekly or yearly seasonality, so both are
estimated citywide. A forecast is the zone's mean daily revenue multiplied by a citywide weekday
factor and a citywide seasonal factor. The seasonal factor uses the most recent weeks and the
forecast weeks of the previous year.

Training revenue is the trip count times a median of mean trip totals. A data entry error skews the
mean for its day or week but not the median, regardless of currency or price level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
    unix_date,
)

from meterline.functions.clock import TimeRange, truncate_to_day
from meterline.reports.listings import picked_up_in
from meterline.schemas import MONEY_SUM
from meterline.sources.scratch import materialize

_SEASON_DAYS = 28
# A day's baseline trip total is the median over the same weekday this many weeks before and after.
_NEARBY_WEEKS = 4


def forecast_zones(trips: DataFrame, year: int, days: int = 28) -> DataFrame:
    """Train on ``year`` only and return forecast and actual revenue for the next ``days`` days."""
    history = _date_range(date(year, 1, 1), date(year + 1, 1, 1))
    horizon = _date_range(date(year + 1, 1, 1), date(year + 1, 1, 1) + timedelta(days))
    day = col("forecast_date")
    is_history = col("forecast_date") <= history[-1]
    trips_in_range = picked_up_in(
        trips, TimeRange(history[0], horizon[-1] + timedelta(1))
    )
    daily_df = materialize(_daily_revenue(trips_in_range))

    sums = [
        F.sum("priced").alias("priced"),
        F.sum("revenue").cast("double").alias("revenue"),
    ]
    # Collects at most one row per day of the year.
    city_totals = (
        daily_df.filter(is_history & (col("priced") > 0))
        .groupBy(day)
        .agg(*sums)
        .collect()
    )
    factors = _city_seasonal_factors(
        _estimate_baseline_revenue(city_totals), history, horizon
    )
    week = floor(unix_date(day) / 7).alias("week")
    median_total = F.median(try_divide("revenue", "priced"))
    mean_daily_revenue = greatest(
        F.sum("priced") / len(history) * median_total, lit(0.0)
    )
    forecast_df = (
        daily_df.filter(is_history)
        .groupBy("pickup_zone", week)
        .agg(*sums)
        .groupBy("pickup_zone")
        .agg(mean_daily_revenue.alias("mean_day"))
        .select(
            "pickup_zone", "mean_day", posexplode(lit(factors)).alias("ahead", "factor")
        )
        .select(
            "pickup_zone",
            date_add(lit(horizon[0]), "ahead").alias("forecast_date"),
            (col("mean_day") * col("factor")).alias("forecast_revenue"),
        )
    )
    return (
        forecast_df.unionByName(daily_df.filter(~is_history), allowMissingColumns=True)
        .groupBy("pickup_zone", day)
        .agg(
            coalesce(F.max("revenue"), lit(0)).cast(MONEY_SUM).alias("actual_revenue"),
            F.max("forecast_revenue").alias("forecast_revenue"),
        )
        .filter(col("forecast_revenue").isNotNull())
    )


def _daily_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate the exact ``revenue`` and the count of ``priced`` trips per zone and day."""
    day = truncate_to_day(col("pickup_datetime")).alias("forecast_date")
    return trips.groupBy("pickup_zone", day).agg(
        F.sum("total_amount").alias("revenue"), count("total_amount").alias("priced")
    )


def _estimate_baseline_revenue(
    city_totals: Sequence[tuple[date, int, float]],
) -> dict[date, float]:
    """Estimate each day's revenue as its trip count times its baseline trip total."""
    mean_total = {day: revenue / trip_count for day, trip_count, revenue in city_totals}

    def get_median_total(day: date) -> float:
        nearby_days = (
            day + timedelta(weeks=n) for n in range(-_NEARBY_WEEKS, _NEARBY_WEEKS + 1)
        )
        return median(mean_total[other] for other in nearby_days if other in mean_total)

    return {
        day: trip_count * get_median_total(day) for day, trip_count, _ in city_totals
    }


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days)]


def _city_seasonal_factors(
    revenue: Mapping[date, float], history: Sequence[date], horizon: Sequence[date]
) -> list[float]:
    """Return each forecast day's expected revenue as a ratio of the historical daily mean."""
    mean = fmean(revenue.get(day, 0.0) for day in history)

    def compute_factor(days: Sequence[date]) -> float:
        return (
            max(0.0, fmean(revenue.get(day, 0.0) for day in days) / mean)
            if mean > 0
            else 1.0
        )

    seasonal_factor = compute_factor(
        [*history[:_SEASON_DAYS], *history[-_SEASON_DAYS:]]
    )
    weekday_factors = [
        compute_factor([day for day in history if day.weekday() == n]) for n in range(7)
    ]
    return [seasonal_factor * weekday_factors[day.weekday()] for day in horizon]
