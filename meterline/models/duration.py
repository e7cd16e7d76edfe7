"""Predict trip duration from features that do not depend on the dropoff time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    exp,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    log1p,
    sin,
    sqrt,
    weekday,
    when,
)

from meterline.models.features import (
    PLAUSIBLE_MINUTES,
    is_held_out,
    with_duration_minutes,
)
from meterline.models.linear import LinearModel, fit_binned_model
from meterline.trips.audit import in_range

_DAILY_HARMONICS = 4
_FALLBACK_MINUTES = 15


def _input_columns() -> dict[str, Column]:
    return {
        "tenths": ceil(col("trip_distance") * 10),
        "hour": hour("pickup_datetime"),
        "weekend": weekday(col("pickup_datetime").cast("date")) >= 5,
    }


def _feature_columns() -> dict[str, Column]:
    miles = col("tenths") / 10
    features = {
        "miles": miles,
        "root_miles": sqrt(miles),
        "log_miles": log1p(miles),
        # A distance of zero means that the meter failed, not that the trip was short.
        "unmeasured": miles == 0,
        "weekend": col("weekend"),
    }
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        angle = col("hour") * (harmonic * math.tau / 24)
        features |= {f"sin_{harmonic}": sin(angle), f"cos_{harmonic}": cos(angle)}
    return features


@dataclass(frozen=True)
class DurationModel:
    """Regression of log duration on nonlinear distance features and time-of-day Fourier terms."""

    log_minutes: LinearModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> DurationModel:
        """Fit the model on trips with an in-range distance and non-null ``minutes``."""
        fitted = fit_binned_model(
            train_df, _input_columns(), log("minutes"), _feature_columns(), "gaussian"
        )
        return cls(fitted or LinearModel(math.log(_FALLBACK_MINUTES)))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to trips that have a pickup time and an in-range distance."""
        min_minutes, max_minutes = (lit(float(bound)) for bound in PLAUSIBLE_MINUTES)
        minutes = least(
            greatest(exp(self.log_minutes.score(_feature_columns())), min_minutes),
            max_minutes,
        )
        with_inputs = trips.withColumns(_input_columns())
        return with_inputs.select(*trips.columns, minutes.alias("predicted_minutes"))


def estimate_durations(trips: DataFrame) -> DataFrame:
    """Fit the model and predict ``held_out`` trips and those whose duration must be ``imputed``."""
    valid_trips = with_duration_minutes(trips).filter(
        in_range("trip_distance") & ~isnull("pickup_datetime")
    )
    has_duration = col("minutes").isNotNull()
    is_training = has_duration & ~is_held_out()
    model = DurationModel.fit(valid_trips.filter(is_training))
    return model.predict(valid_trips.filter(~is_training)).select(
        "trip_id",
        when(has_duration, "held_out").otherwise("imputed").alias("row_kind"),
        col("minutes").alias("actual_minutes"),
        "predicted_minutes",
    )
