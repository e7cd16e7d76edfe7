"""Multivariate anomaly detection for trips whose individual values are all in range.

Each signal compares one value with its expected value given the trip's other values. Signals are
standardised over all scored trips, and the anomaly score is their Euclidean norm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from meterline.functions.clock import minutes_between
from meterline.models.duration import DurationModel
from meterline.models.features import PLAUSIBLE_MINUTES
from meterline.models.tariff import Tariff
from meterline.operators.lookup import LookupTable
from meterline.sources.scratch import materialize_as_table
from meterline.trips.audit import passes_rules

_ROUTE_KEYS = ["pickup_zone", "dropoff_zone"]
_VALUE_RULES = (
    "dropoff_before_pickup",
    "distance_range",
    "fare_range",
    "tip_range",
    "total_range",
)
_ROUTE_METRICS = ("log_miles", "extras")
# Floor on the standard deviation, so that standardising does not amplify noise in clean data.
_MIN_STDDEV = 0.01
# Treat zero-duration trips as one second long so that the logarithm is defined.
_MIN_DURATION_MINUTES = 1 / 60


def score_trips(trips: DataFrame) -> DataFrame:
    """Compute ``anomaly_score``, ``main_signal`` and each signal for trips with in-range values.

    The signals are ``distance_for_route``, ``minutes_for_distance``, ``fare_for_meter``,
    ``tip_for_payment``, ``total_for_parts`` and ``route_rarity``. A signal that cannot be computed
    is 0. The tariff and duration models are fitted on plausible durations only, but trips of any
    duration are scored.
    """
    residuals = _compute_residuals(
        materialize_as_table(
            _extract_features(trips.filter(passes_rules(*_VALUE_RULES)))
        )
    )
    signals = residuals.drop("trip_id", "flat_rate").columns
    # Flat rates deviate more from the metered fare than others, so standardise them separately.
    fare_signal = col("fare_for_meter")
    is_flat = col("flat_rate")
    by_fare_type = {
        "fare_for_meter": when(~is_flat, fare_signal),
        "flat_rate": when(is_flat, fare_signal),
    }
    standardised = (
        _standardise(residuals.withColumns(by_fare_type), [*signals, "flat_rate"])
        .withColumn("fare_for_meter", coalesce(fare_signal, "flat_rate"))
        .withColumn("route_rarity", greatest("route_rarity", lit(0.0)))
        .fillna(0.0, signals)
    )
    max_abs_signal = greatest(*map(F.abs, signals))
    return standardised.select(
        "trip_id",
        sqrt(sum(col(signal) * col(signal) for signal in signals)).alias(
            "anomaly_score"
        ),
        coalesce(*[when(F.abs(s) == max_abs_signal, s) for s in signals]).alias(
            "main_signal"
        ),
        *signals,
    )


def _extract_features(trips: DataFrame) -> DataFrame:
    fare, tip, total = (col(f"{name}_amount") for name in ("fare", "tip", "total"))
    return trips.select(
        "trip_id",
        *_ROUTE_KEYS,
        "pickup_datetime",
        "trip_distance",
        "payment_type",
        minutes_between(col("pickup_datetime"), col("dropoff_datetime")).alias(
            "minutes"
        ),
        fare.cast("double").alias("fare"),
        log1p("trip_distance").alias("log_miles"),
        (tip.cast("double") / fare).alias("tip_share"),
        (total - fare - tip).cast("double").alias("extras"),
    )


def _compute_residuals(features: DataFrame) -> DataFrame:
    minutes = col("minutes")
    miles = col("trip_distance")
    complete_trips = features.dropna(subset=["trip_distance", "fare"])
    train_df = complete_trips.filter(minutes.between(*PLAUSIBLE_MINUTES))
    tariff = Tariff.fit(train_df)
    by_route = features.dropna(subset=_ROUTE_KEYS).groupBy(*_ROUTE_KEYS)
    route_sums = [column for metric in _ROUTE_METRICS for column in _route_sums(metric)]
    route_stats = LookupTable(
        by_route.agg(F.count("*").alias("route_trips"), *route_sums), _ROUTE_KEYS
    )
    payment_stats = features.groupBy("payment_type").agg(
        avg("tip_share").alias("usual_tip_share")
    )

    enriched = route_stats.attach(
        DurationModel.fit(train_df).predict(features), keep_unmatched=True
    )
    duration_ratio = greatest(minutes, lit(_MIN_DURATION_MINUTES)) / col(
        "predicted_minutes"
    )
    signals = {
        "distance_for_route": _route_residual("log_miles", route_stats.table),
        "minutes_for_distance": when(
            minutes.isNotNull() & miles.isNotNull(), log(duration_ratio)
        ),
        "fare_for_meter": tariff.overcharge(),
        "tip_for_payment": col("tip_share") - col("usual_tip_share"),
        "total_for_parts": _route_residual("extras", route_stats.table),
        "route_rarity": -log("route_trips"),
        "flat_rate": tariff.is_flat_rate(),
    }
    enriched = LookupTable(payment_stats, ["payment_type"]).attach(enriched)
    return enriched.withColumns(signals).select("trip_id", *signals)


def _route_sums(metric: str) -> list[Column]:
    aggs = {
        "count": F.count(metric),
        "sum": F.sum(metric),
        "squares": F.sum(col(metric) ** 2),
    }
    return [expr.alias(f"{metric}_{stat}") for stat, expr in aggs.items()]


def _route_residual(metric: str, route_stats: DataFrame) -> Column:
    """Return the residual from the route's leave-one-out mean, scaled by predictive uncertainty.

    Routes with fewer trips are shrunk more towards the global mean and have higher uncertainty.
    Even a route's only trip can therefore be scored, using the between-route variance.
    """
    count, total, sum_sq = (
        col(f"{metric}_{stat}") for stat in ("count", "sum", "squares")
    )
    aggs = (
        F.sum(count),
        F.sum(total),
        F.sum(sum_sq),
        F.sum(total * total / count),
        F.count("*"),
    )
    num_trips, global_sum, global_sum_sq, explained_sum_sq, num_routes = (
        route_stats.filter(count > 0).agg(*aggs).first()
    )
    if not num_trips:
        return lit(None).cast("double")
    global_mean = global_sum / num_trips
    within_var = max(
        (global_sum_sq - explained_sum_sq) / max(num_trips - num_routes, 1),
        _MIN_STDDEV**2,
    )
    between_var = max(
        global_sum_sq / num_trips - global_mean**2 - within_var, _MIN_STDDEV**2
    )
    prior_weight = within_var / between_var
    weight = greatest(count - 1, lit(0)) + prior_weight
    leave_one_out_sum = coalesce(total - col(metric), lit(0.0))
    return (
        col(metric) - (leave_one_out_sum + prior_weight * global_mean) / weight
    ) / sqrt(1 + 1 / weight)


def _standardise(df: DataFrame, columns: list[str]) -> DataFrame:
    moments = df.agg(*[struct(avg(name), stddev_pop(name)) for name in columns]).first()
    return df.withColumns(
        {
            name: (col(name) - (mean or 0.0)) / max(stddev or 0.0, _MIN_STDDEV)
            for name, (mean, stddev) in zip(columns, moments)
        }
    )
