import os
import re
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_add, unhex

from meterline import settings
from meterline.functions.clock import TimeRange, timestamp_ntz_literal
from meterline.operators import blocks
from meterline.operators.ordering import with_row_number
from meterline.plans.copies import PlainTable, StoreCopies
from meterline.plans.layouts import (
    LAYOUTS,
    PickupTimeCopy,
    TotalAmountCopy,
    StaleCopyError,
)
from meterline.plans.tuning import LayoutResultMismatchError, compare_layouts
from meterline.reports import listings
from meterline.schemas import TRIP_FEED, TRIP_VALUES, TRIPS
from meterline.sources.datasets import read_table
from meterline.sources.scratch import get_shared_folder
from meterline.sources.table import Load
from meterline.trips.generator import generate_random_trips
from meterline.trips.store import TripStore
from tests.odd_tables import TIMES
from tests.support import (
    assert_same_rows,
    collect_column,
    with_failing_column,
    get_file_mtimes,
    make_df,
    make_message,
    get_physical_plan,
    count_scanned_rows,
    trip,
)

LARGE_ROW_COUNT = 400_000


def create(spark, layout, trips, folder):
    copy = LAYOUTS[layout](spark, str(folder))
    copy.create(trips)
    return copy


def read_columns_per_file(copy, *columns):
    tables = [
        pq.ParquetFile(path).read(list(columns))
        for path in get_file_mtimes(copy.table.root.path)
    ]
    return [list(zip(*table.to_pydict().values())) for table in tables]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("layout", LAYOUTS)
def test_copy_results_match_plain_table(spark, odd_dir, tmp_path, layout):
    trips = read_table(spark, odd_dir, "trips")
    copy = create(spark, layout, trips, tmp_path)
    assert_same_rows(copy.trips(), trips)
    for zone in ("", "a/b=c", "x" * 2000):
        assert_same_rows(copy.picked_up_at(zone), listings.picked_up_at(trips, zone))
    for period in (1969, TimeRange(TIMES[3], TIMES[7]), TimeRange(TIMES[7], TIMES[3])):
        assert_same_rows(
            copy.picked_up_in(period), listings.picked_up_in(trips, period)
        )


def test_zone_layout_skips_most_rows_and_is_sorted_by_fare(spark, tmp_path):
    copy = create(
        spark, "by_zone_fare", generate_random_trips(spark, LARGE_ROW_COUNT), tmp_path
    )
    assert count_scanned_rows(copy.picked_up_at("JFK")) < LARGE_ROW_COUNT * 0.2
    for rows in read_columns_per_file(copy, "pickup_zone", "fare_amount"):
        assert rows == sorted(rows, key=lambda row: (row[0], -row[1]))


def test_time_range_filter_prunes_partitions(spark, tmp_path):
    copy = create(
        spark, "by_time", generate_random_trips(spark, LARGE_ROW_COUNT), tmp_path
    )
    june_trips = copy.picked_up_in(
        TimeRange(datetime(2023, 6, 1), datetime(2023, 7, 1))
    )
    assert count_scanned_rows(june_trips) == june_trips.count()
    assert all(
        rows == sorted(rows) for rows in read_columns_per_file(copy, "pickup_datetime")
    )


def test_single_day_filter_skips_most_rows_in_month(spark, tmp_path):
    june_pickup = timestamp_add(
        "SECOND", col("trip_id") * 6, timestamp_ntz_literal(datetime(2023, 6, 1))
    )
    trips = generate_random_trips(spark, LARGE_ROW_COUNT).withColumn(
        "pickup_datetime", june_pickup
    )
    one_day = TimeRange(datetime(2023, 6, 10), datetime(2023, 6, 11))
    assert (
        count_scanned_rows(
            create(spark, "by_time", trips, tmp_path).picked_up_in(one_day)
        )
        < LARGE_ROW_COUNT / 3
    )


def test_total_layout_has_disjoint_file_ranges_for_data_skipping(spark, tmp_path):
    copy = create(
        spark, "by_total", generate_random_trips(spark, LARGE_ROW_COUNT), tmp_path
    )
    ranges = sorted(
        (min(rows), max(rows)) for rows in read_columns_per_file(copy, "total_amount")
    )
    assert len(ranges) > 1
    assert all(lower[1] <= upper[0] for lower, upper in pairwise(ranges))
    assert (
        count_scanned_rows(copy.with_total_between(Decimal(100), Decimal("105.00")))
        < LARGE_ROW_COUNT * 0.15
    )


def test_skewed_key_is_split_across_write_tasks(spark, tmp_path):
    trips = generate_random_trips(spark, LARGE_ROW_COUNT).withColumn(
        "pickup_zone", lit("JFK")
    )
    copy = create(
        spark, "by_zone_fare", trips.withColumn("fare_amount", lit(52)), tmp_path
    )
    assert max(map(len, read_columns_per_file(copy, "trip_id"))) < LARGE_ROW_COUNT * 0.2


def test_create_and_drop_are_idempotent(spark, tmp_path):
    copy = create(spark, "by_total", make_df(spark, TRIPS, [trip(1)]), tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not copy.create(make_df(spark, TRIPS, [trip(2)]))
    assert collect_column(copy.trips(), "trip_id") == [1]
    assert [copy.drop(), copy.drop(), copy.exists()] == [True, False, False]
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert copy.create(make_df(spark, TRIPS, [trip(2)]))
    assert collect_column(copy.trips(), "trip_id") == [2]


def test_late_trips_are_appended_exactly_once_without_rewriting_files(spark, tmp_path):
    initial_rows = [trip(1), trip(2, pickup_datetime=datetime(2023, 1, 5))]
    copy = create(
        spark, "by_time", make_df(spark, TRIPS, initial_rows), tmp_path / "with space"
    )
    mtimes_before = get_file_mtimes(tmp_path)
    late_trips = make_df(spark, TRIPS, [trip(3), trip(4, pickup_datetime=None)])
    with pytest.raises(Exception, match="stopped for the test"):
        copy.add(
            with_failing_column(late_trips.repartition(2), "payment_type"),
            Load("monday"),
        )
    assert copy.trips().count() == 2

    for _ in range(2):
        PickupTimeCopy(spark, copy.table.root.path).add(late_trips, Load("monday"))
    assert sorted(collect_column(copy.trips(), "trip_id")) == [1, 2, 3, 4]
    assert sorted(collect_column(copy.picked_up_in(2023), "trip_id")) == [1, 2, 3]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_zone_positions_need_no_shuffle_until_copy_changes(spark, tmp_path):
    trips = make_df(spark, TRIPS, [trip(1, fare_amount="9"), trip(2, fare_amount="5")])
    copy = create(spark, "by_zone_fare", trips, tmp_path)
    assert not re.search(r"\bExchange", get_physical_plan(copy.with_zone_positions()))
    copy.add(make_df(spark, TRIPS, [trip(3, fare_amount="7")]), Load("monday"))
    positions = copy.with_zone_positions().select("trip_id", "zone_position")
    assert_same_rows(positions, [(1, 1), (3, 2), (2, 3)])


def test_refresh_applies_upserts_and_stale_copies_are_never_served(spark, tmp_path):
    def make_month_range(month):
        return TimeRange(datetime(2023, month, 1), datetime(2023, month + 1, 1))

    rows = [trip(n, pickup_datetime=datetime(2023, 1 + n % 3, 9)) for n in range(9)]
    store = TripStore(spark, str(tmp_path)).create(
        make_df(spark, TRIPS, rows).coalesce(1)
    )
    assert all(StoreCopies(store)[layout].create() for layout in LAYOUTS)
    manager = StoreCopies(TripStore(spark, str(tmp_path)))
    february_files = manager.picked_up_in(make_month_range(2)).inputFiles()

    update = make_message(
        1, 0, pickup_datetime=datetime(2023, 7, 1), pickup_zone="", total_amount="1"
    )
    store.upsert(make_df(spark, TRIP_FEED, [update]))
    store.append(make_df(spark, TRIP_VALUES, [trip()]))
    with pytest.raises(StaleCopyError):
        manager["by_time"].trips()
    assert isinstance(manager.serving("by_time"), PlainTable)
    assert collect_column(manager.picked_up_in(make_month_range(7)), "trip_id") == [0]

    for _ in range(2):
        manager.refresh()
    for layout in LAYOUTS:
        assert_same_rows(manager[layout].trips(), store.read())
    assert manager.picked_up_in(make_month_range(2)).inputFiles() == february_files
    assert sorted(
        collect_column(manager.picked_up_in(make_month_range(1)), "trip_id")
    ) == [3, 6]
    assert count_scanned_rows(manager.picked_up_in(make_month_range(7))) == 1
    assert count_scanned_rows(manager.picked_up_at("")) == 1


def test_upsert_into_large_store_shuffles_only_changed_rows(
    spark, tmp_path, configure, monkeypatch
):
    configure(settings.SMALL_TABLE_MAX_BYTES, 1)
    configure(settings.TABLE_FILE_MAX_ROWS, 400)
    store = TripStore(spark, str(tmp_path)).create(
        generate_random_trips(spark, 4_000), ids_are_unique=True
    )
    manager = StoreCopies(store)
    assert all(manager[layout].create() for layout in LAYOUTS)
    original_parquet = DataFrameWriter.parquet
    shuffled_counts = []

    def spy_parquet(writer, path):
        if re.search(r"\bExchange", get_physical_plan(writer._df)):
            shuffled_counts.append(writer._df.count())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    store.upsert(
        make_df(spark, TRIP_FEED, [make_message(n, n) for n in range(1, 4_000, 100)])
    )
    manager.refresh()
    assert max(shuffled_counts) == 40
    for layout in LAYOUTS:
        assert_same_rows(manager[layout].trips(), store.read())
    assert (
        count_scanned_rows(manager.with_total_between(Decimal(100), Decimal(105))) < 900
    )


@pytest.mark.parametrize("broadcast_bytes", [settings.BROADCAST_MAX_BYTES.default, 48])
def test_large_copy_applies_multiple_upserts_in_one_refresh(
    spark, tmp_path, configure, broadcast_bytes
):
    def upsert_fares(fares):
        feed = [make_message(n, n, fare_amount=str(fare)) for n, fare in fares.items()]
        store.upsert(make_df(spark, TRIP_FEED, feed))

    configure(settings.SMALL_TABLE_MAX_BYTES, 1)
    configure(settings.BROADCAST_MAX_BYTES, broadcast_bytes)
    trips = make_df(spark, TRIPS, [trip(n, fare_amount=str(n)) for n in range(200)])
    store = TripStore(spark, str(tmp_path)).create(
        trips.coalesce(1), ids_are_unique=True
    )
    copy = StoreCopies(store)["by_zone_fare"]
    initial_manifest = store.table.manifest()
    copy.create()
    upsert_fares({n: 150 - n for n in range(30)})
    upsert_fares({0: 0, 1: 7, 50: 50, 200: 9})

    changes = store.table.changes(initial_manifest, store.table.manifest(), ["trip_id"])
    assert sorted(collect_column(changes, "trip_id")) == [*range(1, 30), 200]
    copy.refresh()
    fares = {n: 150 - n if 0 < n < 30 else n for n in range(200)} | {1: 7, 200: 9}
    expected = make_df(
        spark, TRIPS, [trip(n, fare_amount=str(fare)) for n, fare in fares.items()]
    )
    expected_positions = with_row_number(
        expected, "zone_position", listings.fare_order(), ["pickup_zone"]
    )
    assert_same_rows(copy.with_zone_positions(), expected_positions)


@pytest.mark.usefixtures("tight_limits")
def test_block_shuffle_preserves_rows(spark, odd_dir, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(blocks, "_HELD_BYTES", 1)
    # These synthetic bytes are deliberately invalid UTF-8.
    invalid_utf8 = concat("payment_type", unhex(lit("FF00C3")).cast("string"))
    trips = read_table(spark, odd_dir, "trips").withColumn("garbled", invalid_utf8)
    shuffled_df = blocks.partition_by_range(trips, ["total_amount", "trip_id"])
    assert "MapInArrow" in get_physical_plan(shuffled_df)
    assert_same_rows(
        *[df.withColumn("garbled", F.hex("garbled")) for df in (shuffled_df, trips)]
    )


def test_tuning_report_benchmarks_sorts_on_every_layout(spark, monkeypatch):
    original_save, plans = DataFrameWriter.save, []

    def spy_save(writer):
        plans.append(get_physical_plan(writer._df))
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    compare_layouts(generate_random_trips(spark, 100), 2023, "JFK")
    assert ["Sort [" in plan for plan in plans] == [False, False, True, True] * 4


def test_tuning_report_raises_on_result_mismatch_and_cleans_up(spark, monkeypatch):
    def list_scratch_copies():
        return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("by_*"))

    original_trips = TotalAmountCopy.trips
    copies_before = list_scratch_copies()
    monkeypatch.setattr(
        TotalAmountCopy,
        "trips",
        lambda copy: original_trips(copy).replace("cash", "card"),
    )
    with pytest.raises(LayoutResultMismatchError, match="by_total"):
        compare_layouts(make_df(spark, TRIPS, [trip(1)]), 2023, "JFK")
    assert list_scratch_copies() == copies_before


def test_create_and_drop_reject_non_copy_table(spark, tmp_path):
    store = TripStore(spark, str(tmp_path)).create(make_df(spark, TRIPS, [trip(1)]))
    invalid_copy = TotalAmountCopy(spark, store.table.root.path)
    for operation in (
        invalid_copy.drop,
        lambda: invalid_copy.create(make_df(spark, TRIPS, [])),
    ):
        with pytest.raises(ValueError, match="is no copy"):
            operation()
    assert store.read().count() == 1


def test_copy_supports_relative_path(spark, tmp_path):
    copy = create(
        spark, "by_time", make_df(spark, TRIPS, [trip(1)]), os.path.relpath(tmp_path)
    )
    assert collect_column(copy.trips(), "trip_id") == [1]
