"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from meterline.catalog import QUERIES
from meterline.operators.lookup import LookupTable
from meterline.sources.csv_sources import DeliveryTableSource
from meterline.sources.datasets import read_table
from tests.support import get_final_plan, get_physical_plan


@pytest.fixture
def plan(spark, odd_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)
    return lambda name: get_physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    ["trips_in_year", "clean_records", "csv_scan", "csv_ragged_rows", "trips_csv_scan"],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Pandas|Arrow", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "trip_quality_audit",
        "revenue_subtotals",
        "approx_column_profile",
        "csv_field_profile",
    ],
)
def test_multi_aggregate_reports_scan_input_once(plan, name):
    assert plan(name).count("FileScan") == 1


def test_year_filter_is_pushed_down_as_range_predicates(plan):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan("trips_in_year"))[1]
    assert "GreaterThanOrEqual(pickup_datetime,2023-01-01T00:00)" in pushed_filters
    assert "LessThan(pickup_datetime,2024-01-01T00:00)" in pushed_filters


def test_validation_counts_prunes_unused_columns(plan):
    read_schema = "struct<run_id:bigint,name:string,amount:string>"
    assert f"ReadSchema: {read_schema}" in plan("validation_counts")


def test_top_fares_applies_group_limit_before_shuffle(plan):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan("top_fares_per_zone")
    )


@pytest.mark.parametrize("name", ["saved_filter_revenue", "layout_choice_for_filters"])
def test_saved_filter_queries_use_only_equi_joins(plan, name):
    assert not re.search("NestedLoop|Cartesian", plan(name))


def test_trip_csv_line_is_split_once(plan):
    assert plan("trips_csv_scan").count("regexp_extract_all") == 1


def test_processed_files_are_filtered_out_before_parsing(spark, odd_dir):
    source = DeliveryTableSource(read_table(spark, odd_dir, "record_files"))
    physical_plan = get_physical_plan(
        source.records(only=LookupTable(source.files().limit(5), ["file_id"]))
    )
    assert physical_plan.rindex("regexp_extract_all") < physical_plan.index("LeftSemi")


@pytest.mark.usefixtures("tight_limits")
def test_row_numbering_reuses_exchange_for_offsets(spark, sample_dir):
    final_plan = get_final_plan(QUERIES["zone_trips_by_fare"](spark, sample_dir))
    assert "ReusedExchange" in final_plan
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("name", ["zone_trips_by_fare", "revenue_by_zone"])
def test_building_report_on_small_table_triggers_no_spark_jobs(spark, sample_dir, name):
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    QUERIES[name](spark, sample_dir)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
