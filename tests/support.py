"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, raise_error, rand, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.sources.datasets import SCHEMAS, table_path

NOON = datetime(2023, 5, 1, 12)


def trip(trip_id=None, **values):
    """Build a default trip row, overriding or adding `values`. Amounts may be passed as strings."""
    row = {
        "trip_id": trip_id,
        "pickup_datetime": NOON,
        "dropoff_datetime": NOON + timedelta(minutes=20),
        "pickup_zone": "JFK",
        "dropoff_zone": "Harlem",
        "passenger_count": 1,
        "trip_distance": 4.5,
        "fare_amount": "20.00",
        "tip_amount": "2.00",
        "total_amount": "22.00",
        "payment_type": "cash",
        **values,
    }
    amount_columns = [
        name for name in row if name.endswith("_amount") and row[name] is not None
    ]
    return {**row, **{name: Decimal(row[name]) for name in amount_columns}}


def make_message(message_id, trip_id, batch_id=1, changed_at=NOON, **values):
    """Build a `trip_feed` row."""
    return trip(
        trip_id,
        message_id=message_id,
        batch_id=batch_id,
        changed_at=changed_at,
        **values,
    )


def make_delivery(file_id, csv_text, file_path=None, landed_at=NOON):
    """Build a `record_files` row for a delivered CSV file."""
    path = file_path or f"inbox/{file_id}.csv"
    return {
        "file_id": file_id,
        "file_path": path,
        "landed_at": landed_at,
        "csv_text": csv_text,
    }


def _make_arrow_table(schema, rows):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(schema, rows), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write the given input tables to a data directory as Parquet and return its path."""
    for table_name, rows in tables.items():
        write_parquet(table_path(data_dir, table_name), SCHEMAS[table_name], rows)
    return str(data_dir)


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                source = f"read_parquet('{table_path(data_dir, table_name)}')"
                connection.execute(f"CREATE TABLE {table_name} AS FROM {source}")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(rows):
    """Return the rows of a DataFrame, Arrow table or list as tuples, preserving order."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def collect_column(df, column):
    return [value for (value,) in collect_tuples(df.select(column))]


def _sort_key(row):
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-12):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def with_failing_column(df, column_name):
    """Make a column raise an error when evaluated, to simulate a mid-job failure."""
    error = raise_error(lit("stopped for the test"))
    return df.withColumn(
        column_name, when(rand() < 0, col(column_name)).otherwise(error)
    )


def get_file_mtimes(directory):
    """Return the modification time of each non-hidden Parquet file, for detecting rewrites."""
    paths = [
        path for path in Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    ]
    return {path: path.stat().st_mtime_ns for path in paths if "/_" not in str(path)}


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run a query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_scanned_rows(df):
    """Run a query and return its file scan's output row count. The query must not shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
