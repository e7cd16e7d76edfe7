"""Select and prepare trips for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, var_pop, when

from meterline.functions.clock import minutes_between
from meterline.operators.shaping import with_columns_once
from meterline.trips.audit import in_range

PLAUSIBLE_MINUTES = (1, 180)
HOLDOUT_MODULUS = 5


def with_duration_minutes(trips: DataFrame) -> DataFrame:
    """Add the duration as ``minutes``, which is null if it is unknown or implausible."""
    elapsed = minutes_between(col("pickup_datetime"), col("dropoff_datetime"))
    plausible_minutes = when(col("minutes").between(*PLAUSIBLE_MINUTES), col("minutes"))
    return with_columns_once(trips, {"minutes": elapsed}).withColumn(
        "minutes", plausible_minutes
    )


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with in-range distance, fare and duration, adding ``minutes`` and ``fare``."""
    in_range_trips = with_duration_minutes(trips).filter(
        in_range("trip_distance") & in_range("fare_amount")
    )
    usable_trips = in_range_trips.filter(col("minutes").isNotNull())
    return usable_trips.withColumn("fare", col("fare_amount").cast("double"))


def variance(column: Column | str) -> Column:
    """Return the population variance, or exactly 0 for a constant column.

    Merging partial aggregates can otherwise leave floating-point error of around 1e-34.
    """
    return when(F.max(column) > F.min(column), var_pop(column)).otherwise(0.0)


def is_held_out() -> Column:
    """Return whether a trip is in the holdout set, which is used only for model evaluation."""
    return col("trip_id") % HOLDOUT_MODULUS == 0
