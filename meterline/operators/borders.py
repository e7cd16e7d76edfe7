"""Bucket values using a bounded list of sorted range boundaries, without a join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    from_json,
    get,
    lit,
    min_by,
    rand,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from meterline.operators.shaping import LOSSLESS_JSON_OPTIONS

_VALUE_COL = "_value"


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted, distinct boundary values of any orderable type.

    Values are stored as JSON that Spark both writes and parses, so they are not altered by Python
    type or time zone conversions.
    """

    texts: Sequence[str]
    schema: StructType

    @classmethod
    def collect(cls, df: DataFrame) -> RangeBoundaries:
        """Collect boundaries from a single-column DataFrame. The caller must bound its size."""
        df = df.toDF(_VALUE_COL).dropna()
        return cls(
            list(dict.fromkeys(text for (text,) in _collect_sorted_json(df))), df.schema
        )

    @classmethod
    def evenly(
        cls,
        df: DataFrame,
        get_bucket_count: Callable[[int], int],
        rate: float,
        max_samples: int,
    ) -> RangeBoundaries:
        """Compute boundaries for ``get_bucket_count(row_count)`` buckets of roughly equal size.

        ``df`` has a single column and can be any size. One scan yields both the boundaries and an
        estimated row count. Rows are sampled at ``rate`` and randomly assigned to ``max_samples``
        slots, each of which keeps one value and a row count.
        """
        df = df.toDF(_VALUE_COL)
        sampled_df = df.sample(rate, seed=0).withColumn("draw", rand(seed=2**32))
        slots_df = sampled_df.groupBy(floor(col("draw") * max_samples)).agg(
            min_by(_VALUE_COL, "draw").alias(_VALUE_COL), F.count("*").alias("drawn")
        )
        sample = _collect_sorted_json(slots_df, "drawn")
        num_buckets = min(
            len(sample),
            get_bucket_count(round(sum(count for _, count in sample) / rate)),
        )
        boundaries = (
            sample[i * len(sample) // num_buckets][0] for i in range(1, num_buckets)
        )
        return cls(list(dict.fromkeys(boundaries)), df.schema)

    def __len__(self) -> int:
        return len(self.texts)

    def number_of(self, boundary: Column) -> Column:
        """Return the 1-based index of a boundary value."""
        return array_position(self._literal(self.texts), boundary).cast("int")

    def place(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add bucket column ``name``: the count of boundaries at or below ``value``, or 0 for null.

        Uses a binary search that resolves one bit of the bucket index per projection, so it stays
        within Spark codegen.
        """
        bucket_index = col(name)
        search_value = col(_VALUE_COL)
        df = df.withColumns({_VALUE_COL: value, name: lit(0)})
        for power in reversed(range(len(self).bit_length())):
            midpoints = self._literal(self.texts[2**power - 1 :: 2 ** (power + 1)])
            in_upper_half = when(
                get(midpoints, bucket_index) <= search_value, 1
            ).otherwise(0)
            df = df.withColumn(name, bucket_index * 2 + in_upper_half)
        return df.drop(_VALUE_COL)

    def _literal(self, json_values: Sequence[str]) -> Column:
        json_array = lit(f"[{','.join(json_values)}]")
        return from_json(json_array, ArrayType(self.schema), LOSSLESS_JSON_OPTIONS)[
            _VALUE_COL
        ]


def _collect_sorted_json(df: DataFrame, *extra_cols: str) -> list[Row]:
    sorted_df = df.repartition(1).sortWithinPartitions(_VALUE_COL)
    return sorted_df.select(
        to_json(struct(_VALUE_COL), LOSSLESS_JSON_OPTIONS), *extra_cols
    ).collect()
