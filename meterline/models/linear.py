"""Generalised linear models fitted on weighted bins instead of individual trips.

Trips with identical features are aggregated into a bin with a row count and a mean label. This
gives the same fit with a single scan of the trips, regardless of the number of solver iterations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit

from meterline.sources.scratch import materialize

# A small ridge penalty keeps the solution unique when a feature is constant or collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named feature, stored as JSON-serialisable numbers."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor as a native expression that needs no Python worker."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))


def fit_binned_model(
    df: DataFrame,
    inputs: Mapping[str, Column],
    label: Column,
    features: Mapping[str, Column],
    family: str,
) -> LinearModel | None:
    """Fit ``label`` on ``features`` derived from the binned, non-null ``inputs``.

    Returns None if ``df`` is empty.
    """
    binned_df = materialize(
        df.groupBy(*[value.alias(name) for name, value in inputs.items()]).agg(
            count("*").cast("double").alias("weight"), avg(label).alias("label")
        )
    )
    if binned_df.isEmpty():
        return None
    vector = array_to_vector(
        array(*[value.cast("double") for value in features.values()])
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(binned_df.withColumn("features", vector))
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))
