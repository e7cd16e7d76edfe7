from datetime import datetime, timedelta

import numpy as np
import pytest

from meterline import settings
from meterline.schemas import PAYMENT_TYPES, TRIPS, VALUE_RANGES, ZONES
from meterline.trips import queries
from meterline.trips.generator import generate_random_trips, generate_series
from tests.support import collect_column, get_physical_plan, collect_tuples


def test_generate_series_bounds_are_inclusive(spark):
    assert collect_column(generate_series(spark, -1, 2), "id") == [-1, 0, 1, 2]
    assert generate_series(spark, 1, 0).isEmpty()


def test_generated_trip_columns_are_uniform_and_uncorrelated(spark, odd_dir):
    trips_df = queries.generate_trips(spark, odd_dir)
    assert trips_df.schema == TRIPS
    trips_pdf = trips_df.toArrow().to_pandas()
    assert sorted(trips_pdf["trip_id"]) == list(range(1, 500_001))
    assert not trips_pdf.isna().any(axis=None)

    categories = {
        "pickup_zone": ZONES,
        "dropoff_zone": ZONES,
        "payment_type": PAYMENT_TYPES,
    }
    for column_name, values in {**categories, "passenger_count": range(1, 5)}.items():
        frequencies = trips_pdf[column_name].value_counts(normalize=True).to_dict()
        assert frequencies == pytest.approx(
            dict.fromkeys(values, 1 / len(values)), abs=0.005
        )

    normalized_columns = [
        (trips_pdf["pickup_datetime"] - datetime(2023, 1, 1)) / timedelta(364),
        (trips_pdf["dropoff_datetime"] - datetime(2023, 1, 1, 0, 15)) / timedelta(364),
    ]
    for column_name in ("trip_distance", "fare_amount", "tip_amount", "total_amount"):
        (low, high), values = VALUE_RANGES[column_name], trips_pdf[column_name].astype(
            float
        )
        assert (values.round(2) == values).all()
        normalized_columns.append((values - low) / (high - low))
    for column in normalized_columns:
        assert column.between(0, 1).all()
        assert np.histogram(column, 10, (0, 1))[0] / len(column) == pytest.approx(
            0.1, abs=0.005
        )
    correlations = np.corrcoef(
        [*normalized_columns, trips_pdf["passenger_count"], trips_pdf["trip_id"]]
    )
    assert correlations == pytest.approx(np.eye(8), abs=0.01)


def test_generated_rows_depend_on_seed_not_partitioning(spark, configure):
    single_partition_rows = collect_tuples(generate_random_trips(spark, 1_000, seed=5))
    configure(settings.TASK_MAX_ROWS, 77)
    assert (
        collect_tuples(generate_random_trips(spark, 1_000, seed=5))
        == single_partition_rows
    )
    assert not set(collect_tuples(generate_random_trips(spark, 1_000, seed=6))) & set(
        single_partition_rows
    )
    assert "Exchange" not in get_physical_plan(generate_random_trips(spark, 1_000))
