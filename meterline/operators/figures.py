"""Aggregate metrics collected while a job runs, without an extra scan."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Named aggregate metrics observed at one point in a single job."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = [column.alias(name) for name, column in aggregates.items()]
        self._observation = Observation()

    def of(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. The first action collects the metrics."""
        return df.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        """Return a metric of the completed job, or None if Spark skipped the step as empty."""
        # For a skipped step, Spark reports a row with no fields, which PySpark fails to convert.
        has_metrics = self._observation._jo.getRow().length() > 0
        return self._observation.get[name] if has_metrics else None
