"""Tests for trip version history and zone name normalization."""

import re
import unicodedata
from collections import Counter
from datetime import timedelta

import pytest

from meterline.schemas import TRIP_FEED, TRIPS
from meterline.trips import queries
from meterline.trips.history import write_history
from meterline.trips.spellings import write_cleaned_trips
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    make_df,
    make_message,
    read_input_rows,
    trip,
)

ZONE_COLUMNS = ("pickup_zone", "dropoff_zone")


@pytest.mark.usefixtures("any_limits")
def test_history_skips_unchanged_versions_and_orders_late_arrivals(spark, tmp_path):
    timestamps = [NOON + timedelta(days) for days in range(5)]
    existing_trips = make_df(spark, TRIPS, [trip(1, trip_distance=0.0), trip(2)])
    feed = [
        make_message(1, 1, changed_at=None, trip_distance=-0.0),
        make_message(2, 1, changed_at=timestamps[4], trip_distance=0.0),
        make_message(3, 1, changed_at=timestamps[1], trip_distance=float("nan")),
        make_message(4, 1, changed_at=timestamps[2], trip_distance=float("nan")),
        make_message(5, None),
    ]
    history = write_history(
        existing_trips, make_df(spark, TRIP_FEED, feed * 2), str(tmp_path)
    )
    assert_same_rows(
        history.select(history.columns[:6]),
        [
            (1, 1, None, None, timestamps[1], False),
            (1, 2, 3, timestamps[1], timestamps[4], False),
            (1, 3, 2, timestamps[4], None, True),
            (2, 1, None, None, None, True),
        ],
    )
    assert collect_column(
        spark.read.parquet(str(tmp_path / "v00000001/set_aside")), "message_id"
    ) == [5]


def test_zones_are_normalized_to_most_frequent_spelling(spark, any_dir):
    def normalize_zone(zone):
        normalized = unicodedata.normalize("NFKC", zone or "").lower()
        return re.sub(r"[^\S\x1c-\x1f]+", " ", normalized).strip(" ")

    rows = read_input_rows(any_dir, "trips")
    canonical_spellings = {"": None}
    counts = Counter(
        row[name] for row in rows for name in ZONE_COLUMNS if row[name] is not None
    )
    for spelling in sorted(counts, key=lambda spelling: (-counts[spelling], spelling)):
        canonical_spellings.setdefault(normalize_zone(spelling), spelling)
    expected = []
    for row in rows:
        zones = [
            canonical_spellings[normalize_zone(row[name])] for name in ZONE_COLUMNS
        ]
        expected.append(
            (row["trip_id"], *zones, zones != [row[name] for name in ZONE_COLUMNS])
        )
    assert_same_rows(queries.zone_spelling_cleanup(spark, any_dir), expected)


@pytest.mark.usefixtures("tight_limits")
def test_cleanup_preserves_other_columns_and_is_idempotent(spark, tmp_path):
    fullwidth_zone = "\N{FULLWIDTH LATIN CAPITAL LETTER J}FK\N{NO-BREAK SPACE}"
    spellings = ["JFK", "jfk", fullwidth_zone, "\t", None]
    trips = make_df(
        spark, TRIPS, [trip(n, pickup_zone=zone) for n, zone in enumerate(spellings)]
    )
    cleaned_trips = write_cleaned_trips(trips, str(tmp_path))
    assert_same_rows(
        cleaned_trips.drop("pickup_zone", "changed"), trips.drop("pickup_zone")
    )
    assert Counter(collect_column(cleaned_trips, "pickup_zone")) == {"JFK": 3, None: 2}
    assert not any(
        collect_column(write_cleaned_trips(cleaned_trips, str(tmp_path)), "changed")
    )
