"""Streaming revenue reports.

Each micro-batch is aggregated and added to a materialized table, so no state accumulates in
memory. This avoids a watermark, which would make the totals depend on arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterline.functions.clock import truncate_to_hour
from meterline.reports.revenue import numbered_by_revenue
from meterline.reports.stored_totals import MaterializedTotals
from meterline.schemas import MONEY_SUM, NEW_TRIPS
from meterline.sources.table import Load, Table
from meterline.streaming.runner import start_stream

_NOT_ON_TIME_SCHEMA = StructType([*NEW_TRIPS, StructField("reason", StringType())])
_ARRIVAL_ORDER = ["received_at", "pickup_datetime"]


class LiveZoneRevenue:
    """Maintains the revenue-by-zone report across existing and newly streamed trips."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        group_keys = {"pickup_zone": StringType(), "is_new": BooleanType()}
        self._totals = MaterializedTotals(spark, f"{path}/totals", group_keys)

    def start(
        self,
        existing_df: DataFrame,
        new_trips_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Backfill totals from the existing trips if not already done, then start the stream."""
        self._totals.apply(
            Load("stored trips"), existing_df.withColumn("is_new", lit(False))
        )
        return start_stream(new_trips_df, self.path, "new_trips", self._add, interval)

    def read(self) -> DataFrame:
        """Return the report as of the last batch, sorted and numbered by descending revenue."""
        trip_count = col("trip_count")
        zone_totals_df = (
            self._totals.read()
            .groupBy("pickup_zone")
            .agg(
                F.sum(trip_count).alias("trip_count"),
                F.sum(when(col("is_new"), trip_count).otherwise(0)).alias(
                    "new_trip_count"
                ),
                F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            )
        )
        return numbered_by_revenue(zone_totals_df)

    def _add(self, batch_df: DataFrame, idempotency_key: Load) -> None:
        self._totals.apply(idempotency_key, batch_df.withColumn("is_new", lit(True)))


class HourlyRevenue:
    """Maintains trip counts and revenue by pickup hour and zone for on-time trips.

    A trip is on time if it is received between 0 and ``allowed_delay`` after pickup. Other trips
    go to ``not_on_time`` with the reason ``no_pickup_time``, ``future_pickup`` or ``too_late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_delay: timedelta = timedelta(hours=24),
    ) -> None:
        self.path = path
        self.allowed_delay = allowed_delay
        group_keys = {"hour_start": TimestampNTZType(), "pickup_zone": StringType()}
        self._totals = MaterializedTotals(spark, f"{path}/totals", group_keys)
        self.not_on_time = Table(
            spark, f"{path}/not_on_time", _NOT_ON_TIME_SCHEMA, _ARRIVAL_ORDER
        )

    def start(
        self, new_trips_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream of new trips."""
        pickup_at = col("pickup_datetime")
        received_at = col("received_at")
        reject_reason = (
            when(pickup_at.isNull(), "no_pickup_time")
            .when(pickup_at > received_at, "future_pickup")
            .when(pickup_at < received_at - lit(self.allowed_delay), "too_late")
        )
        classified_df = new_trips_df.withColumns(
            {"reason": reject_reason, "hour_start": truncate_to_hour(pickup_at)}
        )
        return start_stream(classified_df, self.path, "new_trips", self._add, interval)

    def read(self) -> DataFrame:
        """Return the totals as of the last batch."""
        return self._totals.read()

    def _add(self, batch_df: DataFrame, idempotency_key: Load) -> None:
        self.not_on_time.append(
            batch_df.filter(col("reason").isNotNull()), idempotency_key
        )
        self._totals.apply(idempotency_key, batch_df.filter(isnull("reason")))
