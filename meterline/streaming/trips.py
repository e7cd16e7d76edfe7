"""Streaming appends and upserts into trip tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterline.schemas import TRIP_FEED, TRIP_VALUES
from meterline.sources.table import Load, Table
from meterline.streaming.runner import start_stream
from meterline.trips.keys import newest_versions
from meterline.trips.store import REJECTED_MESSAGES, TripStore, get_missing_id_rejects

_TRIP_VERSION_SCHEMA = StructType(
    [
        *(TRIP_FEED[name] for name in ("trip_id", "message_id", "changed_at")),
        *TRIP_VALUES,
    ]
)


def start_append_stream(
    store: TripStore,
    new_trips_df: DataFrame,
    name: str = "new_trips",
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of trips, assigning ids that stay consecutive across batches and restarts."""
    append_batch = partial(store.append, order=["received_at"])
    return start_stream(
        new_trips_df, store.table.root.path, name, append_batch, interval
    )


class LatestTrips:
    """Maintains the latest version of each trip, tolerating duplicate and out-of-order messages.

    Each row stores its ``changed_at`` and ``message_id``, so late messages are resolved against
    the table itself. No state accumulates in memory and no message is dropped for being late.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = Table(spark, f"{path}/trips", _TRIP_VERSION_SCHEMA, ["trip_id"])
        self.set_aside = Table(
            spark, f"{path}/set_aside", REJECTED_MESSAGES, ["message_id"]
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start upserting feed messages, quarantining those without a trip id in ``set_aside``."""
        return start_stream(feed_df, self.path, "feed", self._merge, interval)

    def read(self) -> DataFrame:
        """Return the current table, with one row per trip."""
        return self.table.read()

    def _merge(self, batch_df: DataFrame, idempotency_key: Load) -> None:
        self.set_aside.append(get_missing_id_rejects(batch_df), idempotency_key)
        self.table.merge(
            newest_versions(batch_df),
            ["trip_id"],
            idempotency_key,
            combine=newest_versions,
        )
