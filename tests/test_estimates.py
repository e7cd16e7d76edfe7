"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from meterline.profiling import queries
from meterline.profiling.sampling import (
    SelectivityEstimator,
    estimate_zone_revenue,
    stratified_sample,
)
from meterline.reports.sql import FILTER_SELECTIVITY
from meterline.schemas import TRIPS
from meterline.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    collect_column,
    run_sql,
    read_input_rows,
    collect_tuples,
)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_trips_by_zone(data_dir):
    return group_rows(
        read_input_rows(data_dir, "trips"), lambda row: row["pickup_zone"]
    )


def test_column_profile_has_exact_counts_and_bounded_distinct_error(spark, any_dir):
    def get_period(row):
        return (
            f"{row['pickup_datetime']:%Y-%m}" if row["pickup_datetime"] else "unknown"
        )

    trips = read_input_rows(any_dir, "trips")
    trips_by_period = {**group_rows(trips, get_period), "all": trips}
    report = collect_tuples(queries.approx_column_profile(spark, any_dir))
    assert (
        len({row[:2] for row in report})
        == len(report)
        == len(trips_by_period) * len(TRIPS)
    )
    for column_name, period, row_count, null_count, approx_distinct in report:
        values = [
            row[column_name]
            for row in trips_by_period[period]
            if row[column_name] is not None
        ]
        exact_distinct = len({value if value == value else "NaN" for value in values})
        assert (row_count, row_count - null_count) == (
            len(trips_by_period[period]),
            len(values),
        )
        assert abs(approx_distinct - exact_distinct) <= max(2, exact_distinct * 0.1)
        assert bool(approx_distinct) == bool(values) and approx_distinct <= len(values)


def test_fare_quantiles_are_within_rank_error(spark, any_dir):
    fares_by_zone = {
        zone: sorted(
            row["fare_amount"] for row in rows if row["fare_amount"] is not None
        )
        for zone, rows in group_trips_by_zone(any_dir).items()
    }
    report = collect_tuples(queries.approx_fare_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in report} == {
        z: len(f) for z, f in fares_by_zone.items() if f
    }
    for zone, count, *estimates in report:
        assert estimates == sorted(estimates)
        for quantile, fare in zip((0.5, 0.9, 0.99), estimates):
            assert fare in fares_by_zone[zone]
            assert (
                bisect_left(fares_by_zone[zone], fare) <= (quantile + 0.002) * count + 1
            )
            assert (
                bisect_right(fares_by_zone[zone], fare)
                >= (quantile - 0.002) * count - 1
            )


def test_revenue_estimate_is_within_four_standard_errors(spark, any_dir):
    trips_by_zone = group_trips_by_zone(any_dir)
    report = collect_tuples(queries.approx_revenue_by_zone(spark, any_dir))
    estimates = {zone: float(estimate) for zone, _, estimate in report}
    num_within_bounds = 0
    for zone, rows in trips_by_zone.items():
        totals = [float(row["total_amount"] or 0) for row in rows]
        num_within_bounds += abs(
            estimates.get(zone, 0) - sum(totals)
        ) <= 4 * 3 * math.hypot(*totals)
    assert num_within_bounds >= int(len(trips_by_zone) * 0.97)
    trip_count = sum(map(len, trips_by_zone.values()))
    assert abs(sum(row[1] for row in report) - trip_count / 10) <= 1.5 * math.sqrt(
        trip_count
    )


@pytest.mark.usefixtures("any_limits")
def test_stratified_sample_has_exact_sizes_and_no_bias(spark, any_dir):
    ids_by_zone = {
        zone: sorted(row["trip_id"] for row in rows)
        for zone, rows in group_trips_by_zone(any_dir).items()
    }
    sample_df = queries.zone_stratified_sample(spark, any_dir)
    sampled_rows = collect_tuples(sample_df.select("pickup_zone", "trip_id"))
    expected_sizes = {
        zone: math.ceil(len(trip_ids) / 100) for zone, trip_ids in ids_by_zone.items()
    }
    assert Counter(zone for zone, _ in sampled_rows) == expected_sizes
    assert sample_df.exceptAll(read_table(spark, any_dir, "trips")).isEmpty()
    relative_ranks = [
        (ids_by_zone[zone].index(trip_id) + 0.5) / len(ids_by_zone[zone])
        for zone, trip_id in sampled_rows
    ]
    assert not relative_ranks or abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_samples_depend_on_seed_not_row_order(spark, sample_dir):
    trips_df = read_table(spark, sample_dir, "trips")
    sampled_ids = set(collect_column(stratified_sample(trips_df, seed=1), "trip_id"))
    assert (
        set(
            collect_column(
                stratified_sample(trips_df.repartition(5), seed=1), "trip_id"
            )
        )
        == sampled_ids
    )
    assert (
        set(collect_column(stratified_sample(trips_df, seed=2), "trip_id"))
        != sampled_ids
    )
    assert_same_rows(
        estimate_zone_revenue(trips_df), estimate_zone_revenue(trips_df.repartition(5))
    )


def test_selectivity_is_exact_when_sample_contains_all_trips(spark, any_dir):
    exact = run_sql(
        any_dir, f"SELECT filter_id, matched_fraction FROM ({FILTER_SELECTIVITY})"
    )
    assert_same_rows(queries.approx_filter_selectivity(spark, any_dir), exact)


def test_bounded_sample_estimates_selectivity_of_larger_table(
    spark, large_sample_dir, tmp_path
):
    SelectivityEstimator(spark, str(tmp_path)).build(
        read_table(spark, large_sample_dir, "trips")
    )
    assert spark.read.parquet(str(tmp_path / "v00000001")).count() <= 100_000

    filters_df = read_table(spark, large_sample_dir, "trip_filters")
    estimates = dict(
        collect_tuples(SelectivityEstimator(spark, str(tmp_path)).estimate(filters_df))
    )
    exact = {
        row[0]: row[3]
        for row in collect_tuples(run_sql(large_sample_dir, FILTER_SELECTIVITY))
    }
    assert estimates == pytest.approx(exact, abs=0.01)
    assert all(
        estimates[filter_id] == selectivity
        for filter_id, selectivity in exact.items()
        if selectivity in (0, 1)
    )
