"""Estimate the effective tariff: a base fare, a price per mile and a price per minute.

With two features, least squares has a closed-form solution in terms of means and covariances. Spark
computes these for all zones in a single scan using mergeable, numerically stable updates.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from meterline.models.features import filter_usable_trips, variance
from meterline.operators.lookup import LookupTable
from meterline.sources.scratch import materialize

PRICE_COLUMNS = ("base_fare", "per_mile", "per_minute")
# Distance and duration are treated as collinear when 1 - r^2 is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12
# Below this fraction of unexplained variance, subtracting moments loses too much precision.
_EXACT_FIT_TOLERANCE = 1e-6
# A flat rate must be this many times as frequent as any nearby fare and meet a minimum trip count.
_FLAT_RATE_PEAK_RATIO = 3
_FLAT_RATE_MIN_TRIPS = 30
_PEAK_WINDOW_FRACTION = 0.1


def fit_zone_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return the fitted prices and ``rmse`` for each zone with at least ``min_trips`` usable trips.

    Both are null if the zone has no unique solution.
    """
    usable_df = filter_usable_trips(trips)
    zone_keys = ["pickup_zone"]
    fits_df = materialize(
        _fit_least_squares(usable_df, zone_keys).filter(col("trip_count") >= min_trips)
    )
    fit_columns = [*zone_keys, "trip_count", *PRICE_COLUMNS]
    is_near_exact = coalesce(
        col("error") <= col("variance") * _EXACT_FIT_TOLERANCE, lit(False)
    )
    tariffs_df = fits_df.filter(~is_near_exact).select(
        *fit_columns, sqrt("error").alias("rmse")
    )

    near_exact_fits = LookupTable(fits_df.filter(is_near_exact), zone_keys)
    if not near_exact_fits.row_count:
        return tariffs_df
    residual = col("fare") - _metered_fare(*map(col, PRICE_COLUMNS))
    recomputed_df = (
        near_exact_fits.attach(usable_df)
        .groupBy(*fit_columns)
        .agg(sqrt(avg(residual * residual)))
    )
    return tariffs_df.union(recomputed_df)


@dataclass(frozen=True)
class Tariff:
    """A citywide metered tariff and the flat rates charged in its place."""

    base_fare: float
    per_mile: float
    per_minute: float
    flat_rates: tuple[float, ...]

    @classmethod
    def fit(cls, usable_df: DataFrame) -> Tariff:
        """Fit on usable trips, falling back to the mean fare if there is no unique solution."""
        fit = _fit_least_squares(usable_df, []).first()
        prices = [fit[name] for name in PRICE_COLUMNS]
        if None in prices:
            prices = [fit["mean_fare"] or 0.0, 0.0, 0.0]
        # Usable fares are whole cents in a fixed range, so this collects at most about 8,000 rows.
        trips_by_fare = dict(usable_df.groupBy("fare").count().collect())
        return cls(*prices, tuple(_find_fare_peaks(trips_by_fare)))

    def overcharge(self) -> Column:
        """Return the log ratio of actual to metered fare, or null if any input is null."""
        metered = _metered_fare(
            lit(self.base_fare), lit(self.per_mile), lit(self.per_minute)
        )
        return log(col("fare") / when(metered < 1, 1.0).otherwise(metered))

    def is_flat_rate(self) -> Column:
        """Return whether the fare is a flat rate, which can deviate more from the metered fare."""
        return coalesce(col("fare").isin(list(self.flat_rates)), lit(False))


def _find_fare_peaks(trips_by_fare: Mapping[float, int]) -> Iterator[float]:
    """Yield fares far more frequent than both adjacent fares and all others within 10%."""
    fares = sorted(trips_by_fare)
    counts = [trips_by_fare[fare] for fare in fares]
    for i, fare in enumerate(fares):
        start = min(
            bisect_left(fares, fare * (1 - _PEAK_WINDOW_FRACTION)), max(i - 1, 0)
        )
        end = max(bisect_right(fares, fare * (1 + _PEAK_WINDOW_FRACTION)), i + 2)
        max_nearby_count = max(counts[start:i] + counts[i + 1 : end], default=0)
        if counts[i] >= max(
            _FLAT_RATE_PEAK_RATIO * max_nearby_count, _FLAT_RATE_MIN_TRIPS
        ):
            yield fare


def _metered_fare(base_fare: Column, per_mile: Column, per_minute: Column) -> Column:
    return base_fare + per_mile * col("trip_distance") + per_minute * col("minutes")


def _fit_least_squares(usable_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the fitted prices, fare ``variance`` and mean squared ``error`` for each group."""
    miles = col("trip_distance")
    minutes = col("minutes")
    fare = col("fare")
    miles_var = variance(miles)
    minutes_var = variance(minutes)
    feature_cov = covar_pop(miles, minutes)
    miles_fare_cov = covar_pop(miles, fare)
    minutes_fare_cov = covar_pop(minutes, fare)
    determinant = miles_var * minutes_var - feature_cov * feature_cov
    determinant = when(
        determinant > miles_var * minutes_var * _COLLINEARITY_TOLERANCE, determinant
    )
    per_mile = (
        miles_fare_cov * minutes_var - minutes_fare_cov * feature_cov
    ) / determinant
    per_minute = (
        minutes_fare_cov * miles_var - miles_fare_cov * feature_cov
    ) / determinant
    return usable_df.groupBy(*group_keys).agg(
        count("*").alias("trip_count"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        avg(fare).alias("mean_fare"),
        var_pop(fare).alias("variance"),
        (
            var_pop(fare) - per_mile * miles_fare_cov - per_minute * minutes_fare_cov
        ).alias("error"),
    )
