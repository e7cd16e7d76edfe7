"""Test models against brute-force solutions or by their accuracy on held-out trips."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import year

from meterline import settings
from meterline.models import queries, segments
from meterline.models.clipping import sigma_clip_fares
from meterline.models.disputes import held_out_risks
from meterline.models.duration import estimate_durations
from meterline.models.flow import compute_flow_ranks
from meterline.models.forecast import forecast_zones
from meterline.models.tariff import fit_zone_tariffs
from meterline.schemas import TRIPS
from meterline.sources.datasets import read_table
from meterline.sources.scratch import get_shared_folder
from meterline.trips import audit
from tests.odd_tables import ZONES, random_trip
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    make_df,
    run_sql,
    read_input_rows,
    trip,
    collect_tuples,
    write_tables,
)

TRIPS_WITH_DURATION_SQL = """
SELECT *, fare_amount::DOUBLE AS fare,
       date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS minutes
FROM trips WHERE trip_distance BETWEEN 0 AND 30 AND pickup_datetime IS NOT NULL"""
USABLE_TRIPS_SQL = (
    f"{TRIPS_WITH_DURATION_SQL} AND fare BETWEEN 5 AND 85 AND minutes BETWEEN 1 AND 180"
)


def index_by_trip_id(data):
    table = data.toArrow() if hasattr(data, "toArrow") else data
    return table.to_pandas().set_index("trip_id", verify_integrity=True).sort_index()


def make_metered_trip(trip_id, miles, minutes, fare, **overrides):
    dropoff = NOON + timedelta(minutes=minutes)
    return trip(
        trip_id,
        trip_distance=miles,
        dropoff_datetime=dropoff,
        fare_amount=fare,
        **overrides,
    )


def make_synthetic_trip(rng, trip_id):
    """Generate a trip. Evening trips are slower and inflated fares are disputed more often."""
    pickup = datetime(2023, 1, 1) + timedelta(rng.uniform(0, 393))
    miles = round(rng.lognormvariate(1.3, 0.7), 2)
    minutes = (2 + miles * (4.5 if pickup.hour >= 16 else 3)) * rng.lognormvariate(
        0, 0.1
    )
    is_inflated = rng.random() < 0.1
    fare = (4 + 1.8 * miles + 0.3 * minutes) * (1.7 if is_inflated else 1)
    return trip(
        trip_id,
        pickup_datetime=pickup,
        dropoff_datetime=pickup + timedelta(minutes=minutes),
        pickup_zone=rng.choice(ZONES),
        trip_distance=miles,
        fare_amount=f"{fare:.2f}",
        total_amount=f"{fare + 2:.2f}",
        payment_type=(
            "dispute" if rng.random() < (0.5 if is_inflated else 0.01) else "cash"
        ),
    )


@pytest.fixture(scope="module", params=["sample", "made-up city with odd rows"])
def learnable_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    rng = random.Random(2)
    rows = [make_synthetic_trip(rng, trip_id) for trip_id in range(12_000)]
    edge_cases = [random_trip(rng, -trip_id) for trip_id in range(1, 60)]
    # Keep extreme totals in the training data but out of the forecast evaluation window, where
    # one refund of a hundred million would make any positive forecast score worse than zero.
    rows += [
        row
        for row in edge_cases
        if not str(row["pickup_datetime"]).startswith("2024-01")
    ]
    return write_tables(tmp_path_factory.mktemp("city"), trips=rows)


def test_tariffs_match_least_squares_fit(spark, any_dir):
    expected = []
    for _, zone_trips in index_by_trip_id(run_sql(any_dir, USABLE_TRIPS_SQL)).groupby(
        "pickup_zone", dropna=False
    ):
        if len(zone_trips) >= 30:
            features = np.c_[
                np.ones(len(zone_trips)),
                zone_trips["trip_distance"],
                zone_trips["minutes"],
            ]
            coefficients, (sse,), *_ = np.linalg.lstsq(features, zone_trips["fare"])
            rmse = float(np.sqrt(sse / len(zone_trips)))
            expected.append(
                (
                    zone_trips["pickup_zone"].iat[0],
                    len(zone_trips),
                    *coefficients.tolist(),
                    rmse,
                )
            )
    assert_same_rows(queries.fare_model(spark, any_dir), expected, tolerance=1e-8)


def test_tariffs_handle_exact_fit_collinear_and_small_zones(spark):
    samples_by_zone = {
        None: [
            (n % 7, n, Decimal(5 + 2 * (n % 7)) + Decimal(n) / 2) for n in range(1, 31)
        ],
        "collinear": [(n / 10, 3 * n + 1, 10 + n % 3) for n in range(1, 31)],
        "one distance": [(0.1, n, 10 + n) for n in range(1, 31)],
        "too few": [(n % 7, n, 10 + n) for n in range(1, 30)],
    }
    rows = [
        make_metered_trip(0, *sample, pickup_zone=zone)
        for zone, samples in samples_by_zone.items()
        for sample in samples
    ]
    rank_deficient = [
        (zone, 30, None, None, None, None) for zone in ("collinear", "one distance")
    ]
    expected = [(None, 30, 5.0, 2.0, 0.5, 0.0), *rank_deficient]
    assert_same_rows(
        fit_zone_tariffs(make_df(spark, TRIPS, rows)), expected, tolerance=1e-10
    )


def test_constant_distance_is_detected_regardless_of_partitioning(spark):
    rows = [
        make_metered_trip(
            0, tenths / 10, minutes, 10 + minutes % 7, pickup_zone=str(tenths)
        )
        for tenths in range(1, 40)
        for minutes in range(1, 40 + tenths)
    ]
    tariffs = fit_zone_tariffs(make_df(spark, TRIPS, rows).repartition(7))
    assert collect_column(tariffs, "per_mile") == [None] * 39


def test_duration_model_beats_median_baseline_on_held_out_trips(spark, learnable_dir):
    trips = index_by_trip_id(run_sql(learnable_dir, TRIPS_WITH_DURATION_SQL))
    is_training = trips["minutes"].between(1, 180) & (trips.index % 5 != 0)
    result = index_by_trip_id(queries.trip_duration_model(spark, learnable_dir))
    assert result.index.equals(trips.index[~is_training])

    held_out = result[result["row_kind"] == "held_out"]
    actual = trips.loc[held_out.index, "minutes"]
    assert np.allclose(held_out["actual_minutes"], actual, rtol=1e-12)
    assert result.drop(held_out.index)["actual_minutes"].isna().all()
    baseline_mae = (actual - trips.loc[is_training, "minutes"].median()).abs().mean()
    assert (actual - held_out["predicted_minutes"]).abs().mean() <= 0.6 * baseline_mae


def write_modified_amounts(data_dir, output_dir, column, transform):
    """Write the trips with one amount column transformed and return the new data directory."""
    rows = read_input_rows(data_dir, "trips")
    modified_rows = [
        {**row, column: row[column] and round(transform(row[column]), 2)}
        for row in rows
    ]
    return write_tables(output_dir, trips=modified_rows)


def test_dispute_model_ranking_and_calibration_on_held_out_trips(spark, learnable_dir):
    assert_risks_beat_baseline(spark, learnable_dir)


@pytest.mark.parametrize("step", [Decimal("0.5"), Decimal(1)])
def test_dispute_model_is_robust_to_rounded_fares(spark, sample_dir, tmp_path, step):
    rounded_dir = write_modified_amounts(
        sample_dir, tmp_path, "fare_amount", lambda x: round(x / step) * step
    )
    assert_risks_beat_baseline(spark, rounded_dir)


def assert_risks_beat_baseline(spark, data_dir):
    labeled = index_by_trip_id(
        run_sql(data_dir, f"{USABLE_TRIPS_SQL} AND payment_type IS NOT NULL")
    )
    disputed = labeled["payment_type"] == "dispute"
    is_held_out = labeled.index % 5 == 0
    result = index_by_trip_id(queries.dispute_risk_model(spark, data_dir))
    assert result["disputed"].equals(disputed[is_held_out])

    actual, risk = result["disputed"], result["risk"]
    roc_auc = (risk.rank()[actual].mean() - (actual.sum() + 1) / 2) / (~actual).sum()
    assert roc_auc >= 0.78
    assert ((risk - actual) ** 2).mean() < (
        (disputed[~is_held_out].mean() - actual) ** 2
    ).mean()


def test_held_out_trips_do_not_leak_into_training(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trips")
    held_out_outliers = [
        make_metered_trip(-5 * n, 1.0, 170, 80, payment_type="dispute")
        for n in range(1, 3_000)
    ]
    augmented_trips = trips.union(make_df(spark, TRIPS, held_out_outliers))
    for predict in (estimate_durations, held_out_risks):
        assert_same_rows(
            predict(augmented_trips).where("trip_id > 0"),
            predict(trips),
            tolerance=1e-7,
        )


@pytest.mark.parametrize("rows", ["odd", [], [trip(5)], [trip(1), trip(2), trip(5)]])
def test_predictions_stay_in_range_on_edge_case_and_tiny_tables(
    spark, odd_dir, tmp_path, rows
):
    data_dir = odd_dir if rows == "odd" else write_tables(tmp_path, trips=rows)
    usable_trips = index_by_trip_id(run_sql(data_dir, USABLE_TRIPS_SQL))
    minutes = index_by_trip_id(queries.trip_duration_model(spark, data_dir))[
        "predicted_minutes"
    ]
    assert minutes.between(1, 180).all()
    assert (
        index_by_trip_id(queries.dispute_risk_model(spark, data_dir))["risk"]
        .between(0, 1)
        .all()
    )
    labels = index_by_trip_id(queries.trip_segments(spark, data_dir))["segment_no"]
    assert labels.index.equals(usable_trips.index) and labels.between(1, 8).all()
    scores = index_by_trip_id(queries.trip_anomaly_scores(spark, data_dir))[
        "anomaly_score"
    ]
    assert np.isfinite(scores).all()
    forecasts = collect_column(
        queries.zone_revenue_forecast(spark, data_dir), "forecast_revenue"
    )
    assert all(0 <= forecast < np.inf for forecast in forecasts)


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, learnable_dir):
    assert_forecast_quality(spark, learnable_dir)


@pytest.mark.parametrize("factor", [Decimal(100), Decimal("0.01")])
def test_forecast_is_robust_to_price_scale(spark, sample_dir, tmp_path, factor):
    rescaled_dir = write_modified_amounts(
        sample_dir, tmp_path, "total_amount", lambda total: total * factor
    )
    assert_forecast_quality(spark, rescaled_dir)


def assert_forecast_quality(spark, data_dir):
    daily_revenue = defaultdict(Decimal)
    for row in read_input_rows(data_dir, "trips"):
        if row["pickup_datetime"]:
            daily_revenue[row["pickup_zone"], row["pickup_datetime"].date()] += (
                row["total_amount"] or 0
            )
    zones = {zone for zone, day in daily_revenue if day.year == 2023}
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(28)]
    report = collect_tuples(queries.zone_revenue_forecast(spark, data_dir))
    expected = [(zone, day, daily_revenue[zone, day]) for zone in zones for day in days]
    assert Counter(row[:3] for row in report) == Counter(expected)

    actual, forecast = np.array([row[2:] for row in report], float).T
    last_week = [
        daily_revenue[zone, date(2023, 12, 25 + day.weekday())]
        for zone, day, *_ in report
    ]
    for baseline in (0, np.array(last_week, float)):
        assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()

    trips_2023 = read_table(spark, data_dir, "trips").where(
        year("pickup_datetime") == 2023
    )
    train_only_forecast = forecast_zones(trips_2023, 2023).drop("actual_revenue")
    assert_same_rows(
        train_only_forecast, [(zone, day, value) for zone, day, _, value in report]
    )


def assert_segment_quality(data_dir, result):
    usable_trips = index_by_trip_id(run_sql(data_dir, USABLE_TRIPS_SQL))
    labels = index_by_trip_id(result)["segment_no"]
    points = usable_trips[["trip_distance", "minutes", "fare"]]
    points = (points / points.std(ddof=0).replace(0, np.inf)).to_numpy()
    assert labels.index.equals(usable_trips.index) and set(labels) == set(range(1, 9))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 9)]
    )
    assert (np.diff(centroids[:, 2]) >= -1e-9).all()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segments_are_compact_converged_and_deterministic(spark, learnable_dir):
    result = queries.trip_segments(spark, learnable_dir)
    assert_segment_quality(learnable_dir, result)
    repartitioned_df = read_table(spark, learnable_dir, "trips").repartition(3)
    assert_same_rows(segments.segment_trips(repartitioned_df), result)


def test_all_segments_are_used_even_if_seeded_from_one_point(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("meterline.models.segments._CELLS_PER_AXIS", 1)
    outliers = [make_metered_trip(-n, 3.0 * n, 20, 20) for n in range(1, 10)]
    data_dir = write_tables(tmp_path, trips=[*outliers, *map(trip, range(3_000))])
    assert_segment_quality(data_dir, queries.trip_segments(spark, data_dir))


def test_segment_initialization_weights_include_all_usable_trips(
    spark, sample_dir, monkeypatch
):
    original_fit_cells = segments._fit_cells
    weight_sums = []

    def spy_fit_cells(cells, weights, *args):
        weight_sums.append(weights.sum())
        return original_fit_cells(cells, weights, *args)

    monkeypatch.setattr(segments, "_fit_cells", spy_fit_cells)
    queries.trip_segments(spark, sample_dir)
    assert weight_sums == [run_sql(sample_dir, USABLE_TRIPS_SQL).num_rows]


def test_every_trip_that_passes_the_audit_is_scored(spark, sample_dir, tmp_path):
    def make_trip(trip_id, miles, minutes, fare, **overrides):
        return make_metered_trip(
            trip_id, miles, minutes, fare, tip_amount=0, total_amount=fare, **overrides
        )

    implausible_trips = [
        make_trip(-1, 25.0, 0.5, 60),
        make_trip(-2, 0.5, 600, 7),
        make_trip(-3, 3.0, 0, 14),
    ]
    rare_route_trip = make_trip(-4, 3.0, 13, 14, dropoff_zone="nowhere else")
    normal_trips = [make_trip(-n, 3.0, 13, 14) for n in range(10, 410)]
    null_trip = {**dict.fromkeys(TRIPS.names), "trip_id": -5}
    rows = [
        *read_input_rows(sample_dir, "trips"),
        *implausible_trips,
        rare_route_trip,
        *normal_trips,
        null_trip,
    ]
    data_dir = write_tables(tmp_path, trips=rows)
    scores = index_by_trip_id(queries.trip_anomaly_scores(spark, data_dir))[
        "anomaly_score"
    ]

    valid_trips = read_table(spark, data_dir, "trips").where(audit.passes_rules())
    assert set(collect_column(valid_trips, "trip_id")) <= set(scores.index)
    assert (scores.rank(pct=True)[[-1, -2, -3]] > 0.99).all()
    assert scores[-4] > scores[-10] and scores[-5] == 0


def test_injected_anomalies_score_highest_with_expected_signal(
    spark, sample_dir, tmp_path
):
    def make_trip(trip_id, miles=3.0, minutes=13, fare=14, tip=0, extras=0):
        return make_metered_trip(
            trip_id,
            miles,
            minutes,
            fare,
            tip_amount=tip,
            total_amount=fare + tip + extras,
        )

    anomalies = {
        "distance_for_route": make_trip(-1, miles=20.0, minutes=48, fare=62),
        "minutes_for_distance": make_trip(-2, minutes=150, fare=63),
        "fare_for_meter": make_trip(-3, fare=80),
        "tip_for_payment": make_trip(-4, tip=20),
        "total_for_parts": make_trip(-5, extras=60),
    }
    normal_trips = [make_trip(-n) for n in range(10, 110)]
    rows = [*read_input_rows(sample_dir, "trips"), *anomalies.values(), *normal_trips]
    scores = index_by_trip_id(
        queries.trip_anomaly_scores(spark, write_tables(tmp_path, trips=rows))
    )
    rank = scores["anomaly_score"].rank(pct=True)
    for signal, row in anomalies.items():
        assert scores.at[row["trip_id"], "main_signal"] == signal
        assert rank[row["trip_id"]] > 0.98
    assert rank[-10] < 0.9


def compute_expected_clipped_stats(rows):
    fares_by_zone = defaultdict(list)
    for row in rows:
        if row["fare_amount"] is not None:
            fares_by_zone[row["pickup_zone"]].append(
                row["fare_amount"].quantize(Decimal("0.01"))
            )
    for zone, fares in fares_by_zone.items():
        inliers, iterations = fares, 0
        while True:
            mean = sum(map(Fraction, inliers)) / len(inliers)
            sq_deviations = [(Fraction(fare) - mean) ** 2 for fare in inliers]
            threshold = 9 * sum(sq_deviations) / len(inliers)
            if max(sq_deviations) <= threshold:
                break
            inliers, iterations = [
                f for f, sq_dev in zip(inliers, sq_deviations) if sq_dev <= threshold
            ], iterations + 1
        yield zone, len(fares), len(inliers), min(inliers), max(inliers), float(
            mean
        ), iterations


def test_clipping_matches_reference_implementation(spark, any_dir):
    expected = compute_expected_clipped_stats(read_input_rows(any_dir, "trips"))
    assert_same_rows(queries.fare_outlier_clipping(spark, any_dir), expected)


@pytest.mark.parametrize("task_rows", [1, 3, 1_000])
def test_clipping_is_exact_at_threshold_within_and_across_tasks(
    spark, configure, task_rows
):
    configure(settings.TASK_MAX_ROWS, task_rows)
    fares_by_zone = {
        "exactly three sigmas": ["0.10"] * 9 + ["99999999.99"],
        "just beyond": ["0.10"] * 10 + ["0.11"],
        "all equal": ["52"] * 5,
        None: ["10", "11"] * 20 + ["-99999999.99", "9000", "70"],
    }
    rows = [
        trip(pickup_zone=zone, fare_amount=f)
        for zone, fares in fares_by_zone.items()
        for f in fares
    ]
    assert_same_rows(
        sigma_clip_fares(make_df(spark, TRIPS, rows)),
        compute_expected_clipped_stats(rows),
    )


def compute_expected_pagerank(rows, follow=0.85):
    routes = [(row["pickup_zone"], row["dropoff_zone"]) for row in rows]
    counts = Counter(route for route in routes if None not in route)
    zones = sorted({zone for route in counts for zone in route})
    if not zones:
        return []
    adjacency = np.array([[counts[src, dst] for dst in zones] for src in zones])
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    system = (
        np.eye(len(zones)) - follow * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    ranks = np.linalg.solve(system, np.full(len(zones), (1 - follow) / len(zones)))
    return zip(
        zones,
        adjacency.sum(axis=1).tolist(),
        adjacency.sum(axis=0).tolist(),
        ranks.tolist(),
    )


def test_flow_ranks_match_exact_pagerank(spark, any_dir):
    expected = compute_expected_pagerank(read_input_rows(any_dir, "trips"))
    assert_same_rows(queries.zone_flow_rank(spark, any_dir), expected)


def test_flow_ranks_handle_graph_exceeding_task_row_limit(spark, configure):
    configure(settings.TASK_MAX_ROWS, 2)
    rng = random.Random(8)
    origins = ["a", "b", "", None]
    destinations = ["a", "", "dead end"]
    rows = [
        trip(pickup_zone=rng.choice(origins), dropoff_zone=rng.choice(destinations))
        for _ in range(60)
    ]
    scratch_dir = get_shared_folder(spark).removeprefix("file:")
    files_before = set(Path(scratch_dir).rglob("*.parquet"))
    ranks = compute_flow_ranks(make_df(spark, TRIPS, rows), follow=0.5, tolerance=1e-10)
    assert_same_rows(ranks, compute_expected_pagerank(rows, follow=0.5), tolerance=1e-9)
    assert set(Path(scratch_dir).rglob("*.parquet")) == files_before
