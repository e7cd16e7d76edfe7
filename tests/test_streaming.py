"""Streaming tests that split rows randomly into three batches, with a failure and restart midway."""

import random

import pytest

from meterline.sources.datasets import SCHEMAS, read_table, stream_parquet
from meterline.sources.folders import Folder
from meterline.streaming import queries, sql
from meterline.streaming.records import RecordLoader, RejectRateMonitor
from meterline.streaming.revenue import HourlyRevenue, LiveZoneRevenue
from meterline.streaming.trips import LatestTrips, start_append_stream
from meterline.trips.store import TripStore
from tests.support import (
    assert_same_rows,
    collect_column,
    with_failing_column,
    run_sql,
    read_input_rows,
    write_parquet,
)


@pytest.fixture(params=["before a commit", "after a commit"])
def run_with_a_stop(request, spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that processes one batch, fails at a commit in the second, then restarts."""
    original_publish = Folder.publish_as

    def failing_publish(staged, target):
        if request.param == "after a commit":
            original_publish(staged, target)
        raise RuntimeError("stopped for the test")

    def run(table_name, start_query):
        rows = read_input_rows(odd_dir, table_name)
        random.Random(9).shuffle(rows)

        def write_and_process_batch(batch_index):
            write_parquet(
                tmp_path / "inbox" / f"{batch_index}.parquet",
                SCHEMAS[table_name],
                rows[batch_index::3],
            )
            stream = stream_parquet(
                spark, str(tmp_path / "inbox"), SCHEMAS[table_name], 1
            )
            start_query(stream).awaitTermination()

        write_and_process_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "publish_as", failing_publish)
            write_and_process_batch(1)
        write_and_process_batch(2)

    return run


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def assert_appended(data_dir, appended):
    max_id = max(
        (row["trip_id"] for row in read_input_rows(data_dir, "trips")), default=0
    )
    new_trips = run_sql(data_dir, "SELECT * EXCLUDE (received_at) FROM new_trips")
    assert_same_rows(appended.drop("trip_id"), new_trips)
    expected_ids = range(max_id + 1, max_id + 1 + new_trips.num_rows)
    assert sorted(collect_column(appended, "trip_id")) == list(expected_ids)


def test_files_are_loaded_exactly_once(spark, odd_dir, target, run_with_a_stop):
    run_with_a_stop(
        "record_files", lambda stream: RecordLoader(spark, target).start(stream)
    )
    tables = RecordLoader(spark, target).tables()
    assert_same_rows(tables.outcomes(), run_sql(odd_dir, sql.RECORD_OUTCOMES))
    assert tables.files().count() == len(read_input_rows(odd_dir, "record_files"))
    assert not tables.failed_files().isEmpty()


def test_watch_loads_only_new_files(spark, tmp_path, target):
    inbox = tmp_path / "inbox"
    loader = RecordLoader(spark, target)
    inbox.mkdir()
    for name, text in (
        ("a.csv", "name,amount\nAda,1\n"),
        ("b [1], 50%.csv", "amount,name\n2,Bo"),
    ):
        (inbox / name).write_text(text)
        loader.watch(str(inbox)).awaitTermination()
    assert_same_rows(
        loader.tables().clean().select("name", "amount"), [("Ada", 1.0), ("Bo", 2.0)]
    )


def test_reject_rates_include_late_records(spark, odd_dir, target, run_with_a_stop):
    run_with_a_stop(
        "raw_records", lambda stream: RejectRateMonitor(spark, target).start(stream)
    )
    assert_same_rows(
        RejectRateMonitor(spark, target).read(),
        run_sql(odd_dir, sql.HOURLY_REJECT_RATES),
    )


def test_serial_ids_stay_consecutive(spark, odd_dir, target, run_with_a_stop):
    existing_trips = read_table(spark, odd_dir, "trips")
    store = TripStore(spark, target).create(existing_trips)
    base_manifest = store.table.manifest()
    run_with_a_stop(
        "new_trips", lambda trips: start_append_stream(TripStore(spark, target), trips)
    )
    appended = store.table.read(since=base_manifest)
    assert_appended(odd_dir, appended)
    assert_same_rows(store.read(), existing_trips.union(appended))


def test_all_new_trips_are_appended(spark, any_dir):
    assert_appended(any_dir, queries.stream_append_trips(spark, any_dir))


def test_older_versions_do_not_overwrite_newer_versions(
    spark, odd_dir, target, run_with_a_stop
):
    run_with_a_stop(
        "trip_feed", lambda stream: LatestTrips(spark, target).start(stream)
    )
    latest_trips = LatestTrips(spark, target)
    assert_same_rows(latest_trips.read(), run_sql(odd_dir, sql.LATEST_TRIP_VERSIONS))
    expected_rejects = run_sql(
        odd_dir, "SELECT *, 'null_key' FROM trip_feed WHERE trip_id IS NULL"
    )
    assert_same_rows(latest_trips.set_aside.read(), expected_rejects)


def test_existing_trips_are_aggregated_only_once(
    spark, odd_dir, target, run_with_a_stop
):
    existing_trips = read_table(spark, odd_dir, "trips")
    snapshots = iter(
        [existing_trips, *[with_failing_column(existing_trips, "total_amount")] * 2]
    )
    run_with_a_stop(
        "new_trips",
        lambda stream: LiveZoneRevenue(spark, target).start(next(snapshots), stream),
    )
    assert_same_rows(
        LiveZoneRevenue(spark, target).read(), run_sql(odd_dir, sql.LIVE_ZONE_REVENUE)
    )


def test_hourly_totals_and_side_output_account_for_all_trips(
    spark, odd_dir, target, run_with_a_stop
):
    run_with_a_stop(
        "new_trips", lambda stream: HourlyRevenue(spark, target).start(stream)
    )
    hourly_revenue = HourlyRevenue(spark, target)
    assert_same_rows(hourly_revenue.read(), run_sql(odd_dir, sql.HOURLY_REVENUE))
    reasons = collect_column(hourly_revenue.not_on_time.read(), "reason")
    assert set(reasons) == {"no_pickup_time", "future_pickup", "too_late"}
    on_time_count = sum(collect_column(hourly_revenue.read(), "trip_count"))
    assert on_time_count + len(reasons) == len(read_input_rows(odd_dir, "new_trips"))
