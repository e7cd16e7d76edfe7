"""Predict the probability of a fare dispute, so high-risk fares can be reviewed first.

Passengers dispute fares that are high for the distance and duration. The model first fits the
tariff, then a logistic regression on the overcharge relative to that tariff.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, hour, least, lit, when

from meterline.models.features import is_held_out, filter_usable_trips
from meterline.models.linear import LinearModel, fit_binned_model
from meterline.models.tariff import Tariff

_STEPS_PER_UNIT = 50
# Knots in log(fare / metered fare). The log-odds are linear between knots and constant outside.
_KNOTS = (-0.2, 0.05, 0.2, 0.35, 0.6, 1.0)


def _input_columns(tariff: Tariff) -> dict[str, Column]:
    return {
        "overcharge_step": floor(tariff.overcharge() * _STEPS_PER_UNIT),
        "at_night": ~hour("pickup_datetime").between(6, 21),
        "unmeasured": col("trip_distance") == 0,
        "flat_rate": tariff.is_flat_rate(),
    }


def _feature_columns() -> dict[str, Column]:
    # Without a measured distance every fare looks too high, so the overcharge is uninformative.
    overcharge_bin = when(col("unmeasured"), 0).otherwise(col("overcharge_step"))
    overcharge = overcharge_bin / _STEPS_PER_UNIT
    is_flat = col("flat_rate")

    def clamp_overcharge(condition: Column, low: float, high: float) -> Column:
        value = when(condition, overcharge).otherwise(0.0)
        return least(greatest(value, lit(low)), lit(high))

    return {
        **{
            f"overcharge_from_{low}": clamp_overcharge(~is_flat, low, high)
            for low, high in pairwise(_KNOTS)
        },
        # A separate feature lets the model learn whether flat-rate overcharges drive disputes too.
        "flat_rate_overcharge": clamp_overcharge(is_flat, _KNOTS[0], _KNOTS[-1]),
        **{name: col(name) for name in ("at_night", "unmeasured", "flat_rate")},
    }


@dataclass(frozen=True)
class DisputeModel:
    """Logistic model of dispute risk from a trip's timestamps, distance and fare.

    Tip and total are excluded to avoid target leakage, as they depend on the payment outcome.
    """

    tariff: Tariff
    log_odds: LinearModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> DisputeModel:
        """Fit the model on usable trips with a ``disputed`` label."""
        tariff = Tariff.fit(train_df)
        label = col("disputed").cast("double")
        fitted = fit_binned_model(
            train_df, _input_columns(tariff), label, _feature_columns(), "binomial"
        )
        return cls(tariff, fitted or LinearModel(0.0))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the dispute probability to usable trips as ``risk``, from 0 to 1."""
        risk = 1 / (1 + exp(-self.log_odds.score(_feature_columns())))
        return trips.withColumns(_input_columns(self.tariff)).select(
            *trips.columns, risk.alias("risk")
        )


def held_out_risks(trips: DataFrame) -> DataFrame:
    """Fit the model and return the predicted risk and actual label for each held-out trip."""
    with_payment_type = filter_usable_trips(trips).filter(
        col("payment_type").isNotNull()
    )
    labelled = with_payment_type.withColumn(
        "disputed", col("payment_type") == "dispute"
    )
    model = DisputeModel.fit(labelled.filter(~is_held_out()))
    return model.predict(labelled.filter(is_held_out())).select(
        "trip_id", "disputed", "risk"
    )
