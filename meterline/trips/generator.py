"""Generate synthetic trips at any scale for query tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, get, lit, timestamp_add

from meterline import settings
from meterline.functions.clock import timestamp_ntz_literal
from meterline.functions.draws import uniform
from meterline.schemas import (
    PAYMENT_TYPES,
    TRIPS,
    VALUE_RANGES,
    ZONES,
    conform_to_schema,
)

# Start and length of the pickup time range. The dropoff range is offset by 15 minutes.
FIRST_PICKUP = datetime(2023, 1, 1)
TIME_SPAN = timedelta(days=364)
DROPOFF_SHIFT = timedelta(minutes=15)


def generate_series(
    spark: SparkSession, start: int, end: int, col_name: str = "id"
) -> DataFrame:
    """Return one row per integer from ``start`` to ``end``, inclusive."""
    num_partitions = settings.get_task_count(spark, max(0, end - start + 1))
    return spark.range(start, end + 1, numPartitions=num_partitions).toDF(col_name)


def generate_random_trips(
    spark: SparkSession, num_trips: int, seed: int = 0
) -> DataFrame:
    """Generate random trips with IDs 1 to ``num_trips``, without a shuffle.

    The same seed gives the same rows on any cluster. Columns are sampled uniformly and
    independently, so about half the trips end before they start and totals are unrelated to fares
    and tips.
    """
    if num_trips < 0:
        raise ValueError(f"cannot make {num_trips} trips")
    samples = {name: uniform("trip_id", seed, name) for name in TRIPS.names[1:]}
    min_passengers, max_passengers = VALUE_RANGES["passenger_count"]
    columns = {
        "pickup_datetime": _uniform_timestamp(samples["pickup_datetime"], FIRST_PICKUP),
        "dropoff_datetime": _uniform_timestamp(
            samples["dropoff_datetime"], FIRST_PICKUP + DROPOFF_SHIFT
        ),
        "pickup_zone": _uniform_choice(samples["pickup_zone"], ZONES),
        "dropoff_zone": _uniform_choice(samples["dropoff_zone"], ZONES),
        "passenger_count": _uniform_choice(
            samples["passenger_count"], range(min_passengers, max_passengers + 1)
        ),
        "payment_type": _uniform_choice(samples["payment_type"], PAYMENT_TYPES),
    }
    for name in ("trip_distance", "fare_amount", "tip_amount", "total_amount"):
        columns[name] = _uniform_decimal(samples[name], *VALUE_RANGES[name])
    return conform_to_schema(
        generate_series(spark, 1, num_trips, "trip_id").withColumns(columns), TRIPS
    )


def _uniform_timestamp(sample: Column, start: datetime) -> Column:
    microseconds = floor(sample * (TIME_SPAN // timedelta(microseconds=1)))
    return timestamp_add("MICROSECOND", microseconds, timestamp_ntz_literal(start))


def _uniform_choice(sample: Column, choices: Sequence[object]) -> Column:
    return get(lit(list(choices)), (sample * len(choices)).cast("int"))


def _uniform_decimal(sample: Column, low: int, high: int) -> Column:
    hundredths = floor(sample * (100 * (high - low)) + 0.5) + 100 * low
    return hundredths.cast("decimal(10,0)") * Decimal("0.01")
