"""Per-key aggregations that reduce hot keys on the map side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from meterline.operators.ordering import SortOrder, with_row_number

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``version_cols``, treating null as oldest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def top_n_per_group(
    df: DataFrame, n: int, name: str, order: SortOrder, group_keys: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in int column ``name``.

    Up to the window group limit threshold, Spark applies the limit in each map task, so a hot group
    shuffles only ``n`` rows per task. Above it, rows are numbered using range slices instead.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order)
        )
        ranked_df = df.withColumn(name, row_number)
    else:
        ranked_df = with_row_number(df, name, order, group_keys)
    return ranked_df.filter(col(name) <= n).withColumn(name, col(name).cast("int"))


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns for each key. A sum is null if all its inputs are null."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)
