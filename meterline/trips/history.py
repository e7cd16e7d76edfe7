"""Trip version history with validity intervals (SCD Type 2), for auditing corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import with_adjacent_value, with_row_number
from meterline.schemas import TRIP_VALUES
from meterline.sources.datasets import read_parquet
from meterline.sources.folders import Folder, VersionedFolder
from meterline.sources.scratch import materialize
from meterline.trips.store import get_missing_id_rejects

# Both columns are null for a stored trip, so it sorts before all of its feed messages.
_VERSION_ORDER = ["changed_at", "message_id"]
_TRIP_KEY = ["trip_id"]


def build_version_history(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each trip's history from its stored row and then its messages, oldest first.

    No-op updates are dropped. Each version has a 1-based ``version_no``, ``message_id``,
    ``valid_from``, ``valid_to`` (the next version's ``valid_from``) and ``is_current``. Only trips
    present in the feed are shuffled, and the versions of a skewed key are spread across tasks.
    """
    messages = feed.filter(isnotnull("trip_id")).drop("batch_id")
    feed_ids = LookupTable(messages.select(_TRIP_KEY).distinct(), _TRIP_KEY)
    versions = messages.dropDuplicates(["message_id"])
    versions = materialize(
        versions.unionByName(feed_ids.matching(trips), allowMissingColumns=True)
    )

    values = struct(*TRIP_VALUES.names)
    with_previous = with_adjacent_value(
        versions, "before", values, _VERSION_ORDER, _TRIP_KEY
    )
    changes = materialize(
        with_previous.filter(~values.eqNullSafe(col("before"))).drop("before")
    )
    numbered = materialize(
        with_row_number(changes, "version_no", _VERSION_ORDER, _TRIP_KEY)
    )
    with_next = with_adjacent_value(
        numbered,
        "next",
        struct("changed_at"),
        _VERSION_ORDER,
        _TRIP_KEY,
        following=True,
    )

    unchanged = feed_ids.not_matching(trips).withColumn("version_no", lit(1))
    return with_next.unionByName(unchanged, allowMissingColumns=True).select(
        "trip_id",
        "version_no",
        "message_id",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        isnull("next").alias("is_current"),
        *TRIP_VALUES.names,
    )


def write_history(trips: DataFrame, feed: DataFrame, output_path: str) -> DataFrame:
    """Publish and return ``history``, quarantining messages with no trip ID in ``set_aside``."""
    spark = trips.sparkSession
    history = build_version_history(trips, feed)
    with VersionedFolder(Folder(spark, output_path)).publishing() as (
        staging_dir,
        published_dir,
    ):
        history.write.parquet((staging_dir / "history").path)
        get_missing_id_rejects(feed).distinct().write.parquet(
            (staging_dir / "set_aside").path
        )
    return read_parquet(spark, [(published_dir / "history").path], history.schema)
