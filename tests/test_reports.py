from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from meterline.functions.clock import TimeRange
from meterline.reports import listings, revenue
from meterline.reports.stored_totals import DailyRevenue
from meterline.schemas import TRIP_FEED, TRIPS
from meterline.sources.table import Load
from tests.odd_tables import MICROSECOND
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    get_file_mtimes,
    make_df,
    make_message,
    trip,
    collect_tuples,
)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_year_filter_is_half_open_in_any_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    start = datetime(2023, 1, 1)
    end = datetime(2024, 1, 1)
    timestamps = [start - MICROSECOND, start, end - MICROSECOND, end, None]
    trips = make_df(
        spark, TRIPS, [trip(n, pickup_datetime=ts) for n, ts in enumerate(timestamps)]
    )
    for period in (2023, TimeRange(start, end), TimeRange(start.date(), end.date())):
        assert collect_column(listings.picked_up_in(trips, period), "trip_id") == [1, 2]


def test_time_zone_aware_range_is_rejected(spark):
    aware_ts = NOON.replace(tzinfo=timezone.utc)
    with pytest.raises(ValueError, match="time zone"):
        listings.picked_up_in(make_df(spark, TRIPS, []), TimeRange(aware_ts, aware_ts))


def test_fare_order_puts_nulls_first_and_breaks_ties_by_id(spark):
    fares = {5: "9", 4: None, 3: "52", 2: "-1", 1: "52", 6: None}
    rows = [trip(trip_id, fare_amount=fare) for trip_id, fare in fares.items()]
    trips = listings.picked_up_at(
        make_df(spark, TRIPS, [*rows, trip(7, pickup_zone="jfk")]), "JFK"
    )
    for listing in (listings.sorted_by_fare, listings.numbered_by_fare):
        assert [row["trip_id"] for row in listing(trips).collect()] == [
            4,
            6,
            1,
            3,
            5,
            2,
        ]


def test_revenue_order_puts_null_revenue_first_and_null_zone_last(spark):
    totals = [
        (None, "5"),
        ("b", "5"),
        ("", "7"),
        ("", "-2"),
        ("top", "9"),
        ("unpriced", None),
    ]
    trips = make_df(
        spark, TRIPS, [trip(pickup_zone=z, total_amount=total) for z, total in totals]
    )
    for report in (revenue.sorted_by_revenue, revenue.numbered_by_revenue):
        zones = [row[0] for row in collect_tuples(report(revenue.revenue_by(trips)))]
        assert zones == ["unpriced", "top", "", "b", None]


def test_refresh_moves_trips_between_groups_idempotently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("meterline.reports.stored_totals._GROUPS_PER_FILE", 2)
    unaffected_day = datetime(2023, 5, 20)
    trips = make_df(
        spark,
        TRIPS,
        [
            trip(1, pickup_zone="emptied"),
            trip(2, pickup_zone="unpriced"),
            trip(3, pickup_zone="unpriced", total_amount=None),
            trip(4, pickup_datetime=unaffected_day),
        ],
    )
    updates = [
        make_message(1, 1, total_amount="1.00"),
        make_message(2, 2, total_amount="-1.00"),
    ]
    feed = make_df(spark, TRIP_FEED, [*updates, make_message(3, None)])
    summary = DailyRevenue(spark, str(tmp_path)).build(trips)
    summary.refresh(trips, feed, Load("monday"))
    mtimes_after_refresh = get_file_mtimes(tmp_path)
    summary.build(trips).refresh(trips, feed, Load("monday"))

    assert get_file_mtimes(tmp_path) == mtimes_after_refresh
    assert any("v00000001" in path for path in summary.read().inputFiles())
    assert_same_rows(
        summary.read(),
        [
            (date(2023, 5, 1), "JFK", 2, Decimal("0.00")),
            (date(2023, 5, 1), "unpriced", 1, None),
            (unaffected_day.date(), "JFK", 1, Decimal("22.00")),
        ],
    )
