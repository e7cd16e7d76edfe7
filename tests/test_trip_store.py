import random
from collections import defaultdict
from datetime import timedelta

import pytest

from meterline import settings
from meterline.schemas import NEW_TRIPS, TRIP_FEED, TRIP_VALUES, TRIPS
from meterline.sources.table import Load
from meterline.trips import queries
from meterline.trips.admission import batch_outcomes
from meterline.trips.keys import find_id_gaps
from meterline.trips.store import TripStore
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    with_failing_column,
    make_df,
    make_message,
    read_input_rows,
    trip,
)


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path)).create(
        make_df(spark, TRIPS, [trip(3), trip(10)])
    )


def simulate_sequential_inserts(existing_ids, batch_keys):
    """Return the expected outcome of each batch when inserted in batch ID order."""
    batches = defaultdict(list)
    used_ids = set(existing_ids)
    outcomes = []
    for batch_id, trip_id in batch_keys:
        batches[batch_id].append(trip_id)
    for batch_id, ids in sorted(batches.items()):
        violations = {
            "null_key": None in ids,
            "repeated_key": len(set(ids)) < len(ids),
            "existing_key": not used_ids.isdisjoint(ids),
        }
        outcome = next(
            (name for name, applies in violations.items() if applies), "accepted"
        )
        if outcome == "accepted":
            used_ids.update(ids)
        outcomes.append(
            (batch_id, len(ids), outcome, len(ids) * (outcome == "accepted"))
        )
    return outcomes


def test_find_id_gaps_handles_int64_bounds(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    ids = make_df(
        spark, "trip_id long", [(min_id,), (-1,), (0,), (max_id - 1,), (max_id,)]
    )
    assert_same_rows(
        find_id_gaps(ids), [(min_id + 1, -2, max_id - 1), (1, max_id - 2, max_id - 2)]
    )


def test_create_rejects_existing_table_and_null_or_duplicate_ids(
    spark, store, tmp_path
):
    with pytest.raises(FileExistsError):
        store.create(make_df(spark, TRIPS, [trip(1)]))
    other_store = TripStore(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="no trip_id"):
        other_store.create(make_df(spark, TRIPS, [trip()]))
    with pytest.raises(ValueError, match="trip_id 7 occurs more than once"):
        other_store.create(make_df(spark, TRIPS, [trip(7), trip(7)]))
    assert not other_store.exists()


def test_append_continues_id_sequence_after_reopening(spark, store, tmp_path):
    rows = [
        trip(received_at=NOON + timedelta(days), passenger_count=days)
        for days in (2, 1, 1)
    ]
    appended = store.append(make_df(spark, NEW_TRIPS, rows), Load("monday"))
    assert_same_rows(
        appended.select("trip_id", "passenger_count"), [(11, 1), (12, 1), (13, 2)]
    )

    reopened = TripStore(spark, str(tmp_path))
    assert reopened.append(make_df(spark, NEW_TRIPS, rows), Load("monday")).isEmpty()
    reopened.append(make_df(spark, TRIP_VALUES, [trip()]))
    assert sorted(collect_column(reopened.read(), "trip_id")) == [3, 10, 11, 12, 13, 14]


def test_failed_append_commits_no_rows_and_consumes_no_ids(spark, store):
    new_trips = make_df(spark, TRIP_VALUES, [trip()])
    overflow_trips = new_trips.withColumn(
        "fare_amount", new_trips["fare_amount"] * 10**9
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        store.append(new_trips.union(overflow_trips))
    assert store.read().count() == 2
    assert collect_column(store.append(new_trips), "trip_id") == [11]


def test_batches_are_inserted_atomically_or_rejected(spark, store):
    batch_keys = [
        (1, 20),
        (1, None),
        (2, 21),
        (2, 21),
        (3, 20),
        (3, 10),
        (4, 20),
        (5, 20),
        (5, 22),
    ]
    feed = [
        make_message(n, trip_id, batch_id)
        for n, (batch_id, trip_id) in enumerate([*batch_keys, (6, 22)])
    ]
    store.insert_batches(make_df(spark, TRIP_FEED, feed))

    assert sorted(collect_column(store.read(), "trip_id")) == [3, 10, 20, 22]
    assert_same_rows(
        store.set_aside.read().select("batch_id", "outcome"),
        [(1, "null_key"), (2, "repeated_key"), (3, "existing_key"), (5, "existing_key")]
        * 2,
    )
    assert collect_column(
        store.append(make_df(spark, TRIP_VALUES, [trip()])), "trip_id"
    ) == [23]


def test_batch_outcomes_match_sequential_inserts(spark, any_dir):
    existing_ids = [row["trip_id"] for row in read_input_rows(any_dir, "trips")]
    batch_keys = [
        (row["batch_id"], row["trip_id"])
        for row in read_input_rows(any_dir, "trip_feed")
    ]
    outcomes = queries.append_keyed_batches(spark, any_dir)
    assert_same_rows(outcomes, simulate_sequential_inserts(existing_ids, batch_keys))


def chain():
    return [
        (batch_id, trip_id)
        for batch_id in range(600)
        for trip_id in (batch_id, batch_id + 1)
    ]


def tangle():
    rng = random.Random(4)
    sizes = [rng.choice([1, 2, 3, 60]) for _ in range(80)]
    return [
        (batch_id, i)
        for batch_id, size in enumerate(sizes)
        for i in rng.sample(range(400), size)
    ]


def refused_giant():
    """Build a multi-slice batch that is rejected in the first slice and must not block later batches."""
    large_batch = [(2, trip_id) for trip_id in range(600)]
    return [(1, 0), *large_batch, *[(3 + trip_id, trip_id) for trip_id in range(600)]]


@pytest.mark.parametrize("make_claims", [chain, tangle, refused_giant])
def test_key_conflicts_are_resolved_across_slices(spark, configure, make_claims):
    batch_keys = make_claims()
    configure(settings.TASK_MAX_ROWS, len(batch_keys) // 3 + 1)
    feed = make_df(spark, "batch_id long, trip_id long", batch_keys)
    outcomes = batch_outcomes(make_df(spark, "trip_id long", [(-1,)]), feed)
    assert_same_rows(outcomes, simulate_sequential_inserts([-1], batch_keys))


def test_upsert_is_idempotent_and_recovers_from_failure(spark, store):
    messages = [
        make_message(1, 3, changed_at=NOON + timedelta(1), pickup_zone=None),
        make_message(2, 3, pickup_zone="older"),
        make_message(3, 50, changed_at=None, pickup_zone="new"),
        make_message(4, None),
    ]
    feed = make_df(spark, TRIP_FEED, messages * 2)
    with pytest.raises(Exception, match="stopped for the test"):
        store.upsert(
            with_failing_column(
                feed.filter("trip_id > 0").repartition(2), "pickup_zone"
            )
        )
    assert_same_rows(
        store.read().select("trip_id", "pickup_zone"), [(3, "JFK"), (10, "JFK")]
    )

    for _ in range(2):
        store.upsert(feed)
        zones = store.read().select("trip_id", "pickup_zone")
        assert_same_rows(zones, [(3, None), (10, "JFK"), (50, "new")])
        assert collect_column(store.set_aside.read(), "message_id") == [4]
    assert collect_column(
        store.append(make_df(spark, TRIP_VALUES, [trip()])), "trip_id"
    ) == [51]
