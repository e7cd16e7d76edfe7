"""Compare every query expressible in SQL against its reference SQL, run in DuckDB."""

import pytest

from meterline.catalog import QUERIES
from meterline.plans import sql as plans
from meterline.profiling import sql as profiling
from meterline.records import sql as records
from meterline.reports import sql as reports
from meterline.streaming import sql as streaming
from meterline.trips import sql as trips
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    "records_etl": records.RECORDS_ETL,
    "records_etl_run_report": records.RECORDS_ETL_RUN_REPORT,
    "records_etl_resume": records.RECORDS_ETL_RESUME,
    "records_reload_latest": records.RECORDS_RELOAD_LATEST,
    "resent_file_changes": records.RESENT_FILE_CHANGES,
    "csv_scan": records.CSV_SCAN,
    "csv_ragged_rows": records.CSV_RAGGED_ROWS,
    "csv_field_profile": records.CSV_FIELD_PROFILE,
    "require_non_empty": records.REQUIRE_NON_EMPTY,
    "coerce_numeric": records.COERCE_NUMERIC,
    "clean_records": records.CLEAN_RECORDS,
    "rejected_records": records.REJECTED_RECORDS,
    "validation_counts": records.VALIDATION_COUNTS,
    "invalid_amount_shapes": records.INVALID_AMOUNT_SHAPES,
    "amount_repair_suggestions": records.AMOUNT_REPAIR_SUGGESTIONS,
    "amount_totals_by_name": records.AMOUNT_TOTALS_BY_NAME,
    "approx_frequent_names": records.FREQUENT_NAMES,
    "create_typed_table": trips.ALL_TRIPS,
    "assign_ids": trips.NUMBERED_NEW_TRIPS,
    "append_new_trips": trips.APPEND_NEW_TRIPS,
    "trips_upsert": trips.TRIPS_UPSERT,
    "trip_version_history": trips.TRIP_VERSION_HISTORY,
    "key_violations": trips.KEY_VIOLATIONS,
    "trip_id_gaps": trips.TRIP_ID_GAPS,
    "duplicate_trips": trips.DUPLICATE_TRIPS,
    "trip_quality_audit": trips.TRIP_QUALITY_AUDIT,
    "trips_csv_scan": trips.TRIPS_CSV_SCAN,
    "trips_csv_load": trips.TRIPS_CSV_LOAD,
    "trips_csv_rejects": trips.TRIPS_CSV_REJECTS,
    "trips_csv_reconcile": trips.TRIPS_CSV_RECONCILE,
    "trips_csv_export": trips.TRIPS_CSV_EXPORT,
    "trips_csv_round_trip": trips.TRIPS_CSV_ROUND_TRIP,
    "trips_in_year": reports.TRIPS_IN_YEAR,
    "filter_time_range": reports.TRIPS_IN_TIME_RANGE,
    "zone_trips_by_fare": reports.ZONE_TRIPS_BY_FARE,
    "top_fares_per_zone": reports.TOP_FARES_PER_ZONE,
    "revenue_by_zone": reports.REVENUE_BY_ZONE,
    "revenue_by_zone_in_range": reports.REVENUE_BY_ZONE_IN_RANGE,
    "monthly_zone_revenue": reports.MONTHLY_ZONE_REVENUE,
    "revenue_subtotals": reports.REVENUE_SUBTOTALS,
    "route_revenue": reports.ROUTE_REVENUE,
    "saved_filter_revenue": reports.SAVED_FILTER_REVENUE,
    "filter_selectivity": reports.FILTER_SELECTIVITY,
    "revenue_summary_refresh": reports.REVENUE_SUMMARY_REFRESH,
    "layout_zone_fare": plans.LAYOUT_ZONE_FARE,
    "layout_by_time": plans.LAYOUT_BY_TIME,
    "layout_by_total": plans.LAYOUT_BY_TOTAL,
    "layout_refresh_after_append": plans.LAYOUT_REFRESH_AFTER_APPEND,
    "layouts_follow_corrections": plans.LAYOUTS_FOLLOW_CORRECTIONS,
    "layout_lifecycle": plans.LAYOUT_LIFECYCLE,
    "report_before_after_layouts": plans.REPORT_BEFORE_AFTER_LAYOUTS,
    "layout_choice_for_filters": plans.LAYOUT_CHOICE_FOR_FILTERS,
    "column_profile": profiling.COLUMN_PROFILE,
    "column_common_values": profiling.COLUMN_COMMON_VALUES,
    "column_histogram_bounds": profiling.COLUMN_HISTOGRAM_BOUNDS,
    "column_order_correlation": profiling.COLUMN_ORDER_CORRELATION,
    "filter_estimate_errors": profiling.FILTER_ESTIMATE_ERRORS,
    "new_trips_drift": profiling.NEW_TRIPS_DRIFT,
    "stream_records_etl": streaming.RECORD_OUTCOMES,
    "stream_reject_rates": streaming.HOURLY_REJECT_RATES,
    "stream_trips_upsert": streaming.LATEST_TRIP_VERSIONS,
    "stream_revenue_by_zone": streaming.LIVE_ZONE_REVENUE,
    "stream_hourly_revenue": streaming.HOURLY_REVENUE,
}


def assert_query_matches_sql(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    if "sort_position" in actual.column_names:
        assert actual["sort_position"].to_pylist() == list(
            range(1, actual.num_rows + 1)
        )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_with_large_data_code_paths(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
