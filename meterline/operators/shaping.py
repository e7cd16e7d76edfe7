"""Helpers for reshaping DataFrames and controlling their query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import StructType

from meterline import settings

# By default, Spark truncates timestamps to milliseconds when writing JSON.
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    return spark.tvf.inline(
        array(*[struct(*map(lit, row)).cast(row_type) for row in rows])
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` are small in storage, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return input_bytes <= settings.SMALL_TABLE_MAX_BYTES.of(df.sparkSession)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash that matches for two rows exactly when ``columns`` are identical."""
    return unhex(sha2(to_json(struct(*columns), LOSSLESS_JSON_OPTIONS), 256))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns and ensure they are evaluated only once per row.

    Spark inlines a column's full expression into every downstream filter that references it.
    Emitting the columns from a generator blocks this predicate pushdown.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(computed)))


def fill_missing_keys(
    report_df: DataFrame, key: str, values: Sequence[str], zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Ensure a small report has a row per listed key, defaulting ``zero_fill_cols`` to 0."""
    keys_df = report_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(values))).alias(key)
    )
    return keys_df.join(report_df, key, "left").fillna(0, list(zero_fill_cols))
