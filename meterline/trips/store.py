"""Storage for the trips table, with a serial primary key enforced on every write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import StringType, StructField, StructType

from meterline.operators.figures import ObservedMetrics
from meterline.operators.lookup import LookupTable
from meterline.schemas import NEW_TRIPS, TRIP_FEED, TRIPS, conform_to_schema
from meterline.sources.table import Load, Manifest, Table
from meterline.trips.admission import ACCEPTED, batch_outcomes
from meterline.trips.keys import newest_versions, with_serial_ids

REJECTED_MESSAGES = StructType([*TRIP_FEED, StructField("outcome", StringType())])

_LAST_ID = "last_id"


def get_missing_id_rejects(feed: DataFrame) -> DataFrame:
    """Return messages with a null ``trip_id`` as rows for the quarantine table."""
    return feed.filter(isnull("trip_id")).withColumn("outcome", lit("null_key"))


class TripStore:
    """A schema-enforced trips table and a quarantine table for rejected feed messages.

    Every write is atomic. Pass an ``idempotency_key`` to retry an interrupted write without
    applying it twice. The maximum ID is committed together with the rows, so the ID sequence
    survives restarts and never requires a table scan.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = Table(spark, f"{path}/trips", TRIPS, ["trip_id"])
        self.set_aside = Table(
            spark, f"{path}/set_aside", REJECTED_MESSAGES, ["message_id"]
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.table.manifest().version > 0

    def read(self) -> DataFrame:
        """Return all stored trips."""
        return self.table.read()

    def create(self, trips: DataFrame, ids_are_unique: bool = False) -> TripStore:
        """Create the table from ``trips``, failing on null or duplicate IDs.

        Set ``ids_are_unique`` to skip the uniqueness check and its shuffle when the source table
        already enforces the primary key.
        """
        manifest = self.table.manifest()
        if manifest.version:
            raise FileExistsError(f"{self.table.root.path} already holds a table")
        if not ids_are_unique:
            id_counts = (
                conform_to_schema(trips, TRIPS).groupBy("trip_id").count().dropna()
            )
            if duplicate := id_counts.filter(col("count") > 1).first():
                raise ValueError(
                    f"trip_id {duplicate['trip_id']} occurs more than once"
                )
        self._insert(manifest, trips, None)
        return self

    def append(
        self,
        trips: DataFrame,
        idempotency_key: Load | None = None,
        order: Sequence[str] | None = None,
    ) -> DataFrame:
        """Assign IDs to new trips, append them and return the inserted rows.

        IDs continue from the current maximum, sorted by ``order``. The default is ``received_at``
        (if present) followed by the trip columns, which makes ID assignment deterministic.
        """
        manifest = self.table.manifest()
        if not manifest.has(idempotency_key):
            last_id = manifest.notes.get(_LAST_ID, 0)
            columns = [name for name in NEW_TRIPS.names if name in trips.columns]
            order = columns if order is None else order
            numbered, last_id = with_serial_ids(
                trips.select(columns), order, last_id + 1
            )
            self.table.append(
                numbered,
                idempotency_key,
                clustered=True,
                notes={_LAST_ID: last_id},
                base=manifest,
            )
        return self.table.read(since=manifest)

    def insert_batches(
        self, feed: DataFrame, idempotency_key: Load | None = None
    ) -> DataFrame:
        """Insert batches that satisfy the primary key constraint and quarantine the rest.

        Returns each batch's outcome, or no rows if ``idempotency_key`` was already committed.
        """
        manifest = self.table.manifest()
        if manifest.has(idempotency_key):
            feed = feed.limit(0)
        outcomes = LookupTable(batch_outcomes(self.read(), feed), ["batch_id"])
        validated = outcomes.attach(feed)
        accepted = validated.filter(col("outcome") == ACCEPTED)
        self.set_aside.append(
            validated.filter(col("outcome") != ACCEPTED), idempotency_key
        )
        self._insert(manifest, accepted, idempotency_key)
        return outcomes.table

    def upsert(self, feed: DataFrame, idempotency_key: Load | None = None) -> None:
        """Upsert the latest version of each trip in the feed, fully replacing matched rows.

        Messages without a trip ID are quarantined once each, even if they are redelivered.
        """
        manifest = self.table.manifest()
        self.set_aside.merge(
            get_missing_id_rejects(feed).distinct(), ["message_id"], idempotency_key
        )
        id_metrics = ObservedMetrics(greatest=F.max("trip_id"))
        self.table.merge(
            id_metrics.of(newest_versions(feed)),
            ["trip_id"],
            idempotency_key,
            notes=lambda: _build_last_id_metadata(manifest, id_metrics["greatest"]),
            base=manifest,
        )

    def _insert(
        self, manifest: Manifest, trips: DataFrame, idempotency_key: Load | None
    ) -> None:
        """Append trips, checking for null IDs during staging so the input is read only once."""
        id_metrics = ObservedMetrics(
            greatest=F.max("trip_id"), missing=count_if(isnull("trip_id"))
        )

        def validate_and_build_metadata() -> dict[str, int]:
            if id_metrics["missing"]:
                raise ValueError(f"{id_metrics['missing']} trips have no trip_id")
            return _build_last_id_metadata(manifest, id_metrics["greatest"])

        observed = id_metrics.of(conform_to_schema(trips, TRIPS))
        self.table.append(
            observed,
            idempotency_key,
            clustered=True,
            notes=validate_and_build_metadata,
            base=manifest,
        )


def _build_last_id_metadata(
    manifest: Manifest, max_new_id: int | None
) -> dict[str, int]:
    """Return manifest metadata with the maximum ID after a write; empty if there are no trips."""
    candidate_ids = [
        value
        for value in (max_new_id, manifest.notes.get(_LAST_ID))
        if value is not None
    ]
    return {_LAST_ID: max(candidate_ids)} if candidate_ids else {}
