"""Skew-tolerant joins against a lookup table of any size with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from meterline import settings
from meterline.operators.figures import ObservedMetrics
from meterline.sources.scratch import materialize

_SALT_COL = "_salt"
_WORD_BYTES = 8
# A key is hot above this fraction of the rows, so there are at most 2,000 hot keys.
_HOT_KEY_FRACTION = 0.0005
# Each Bloom filter row is a 64-bit block in which each key sets three bits. Above this many keys
# per block, the false positive rate approaches 50%.
_BLOCK_ROW_BYTES = 3 * _WORD_BYTES
_MAX_KEYS_PER_BLOCK = 32


class LookupTable:
    """A materialised lookup table with one or a few rows per join key.

    The table is broadcast if its measured size is within the broadcast limit. Otherwise both sides
    are shuffled and hot keys are salted: their rows are spread across all tasks, and their lookup
    rows are replicated to each task. Joins are null-safe, consistent with ``groupBy``.

    For inner and semi joins, a Bloom filter within the same size limit drops most unmatched rows
    before the shuffle. At the default limit it supports up to about 90 million keys.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        metrics = ObservedMetrics(
            rows=count("*"), size=F.sum(_estimate_row_bytes(lookup_df))
        )
        self.table = materialize(metrics.of(lookup_df))
        self.keys = list(keys)
        self.row_count = metrics["rows"] or 0
        broadcast_limit = settings.BROADCAST_MAX_BYTES.of(lookup_df.sparkSession)
        self.is_broadcast = (metrics["size"] or 0) <= broadcast_limit
        self._blocks = min(broadcast_limit // _BLOCK_ROW_BYTES, self.row_count)
        self._fits_filter = 0 < self.row_count <= self._blocks * _MAX_KEYS_PER_BLOCK

    def attach(self, df: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join the lookup table's non-key columns onto ``df``."""
        return self._join(df, "left" if keep_unmatched else "inner")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self._join(df, "left_semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self._join(df, "left_anti") if self.row_count else df

    def not_matching_in_place(
        self, df: DataFrame
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the ``not_matching`` rows as an (unshuffled, shuffled) pair of DataFrames.

        Unshuffled rows keep their partitioning and order. A part that cannot contain rows is None.
        """
        if self.is_broadcast:
            return self.not_matching(df), None
        if not self._fits_filter:
            return None, self.not_matching(df)
        unmatched_df = df.join(
            broadcast(self._bloom_filter), self._may_match(), "left_anti"
        )
        return unmatched_df, self.not_matching(self._possible_matches(df))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_broadcast:
            lookup_df, join_keys = broadcast(self.table), self.keys
        else:
            if self._fits_filter and how in ("inner", "left_semi"):
                df = self._possible_matches(df)
            df, lookup_df = self._salted(df)
            join_keys = [*self.keys, _SALT_COL]
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        joined_df = df.join(
            lookup_df.withColumnsRenamed(key_aliases), join_condition, how
        )
        return joined_df.drop(_SALT_COL, *key_aliases.values())

    def _key_hash(self) -> Column:
        types = {field.name: field.dataType for field in self.table.schema}
        return xxhash64(*[col(key).cast(types[key]) for key in self.keys])

    def _block_and_bits(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter block index and bitmask. Each shift uses six hash bits."""
        key_hash = self._key_hash()
        one = lit(1).cast("long")
        bit_positions = [
            shiftright(key_hash, offset).cast("int") for offset in (46, 52, 58)
        ]
        masks = [
            call_function("shiftleft", one, position) for position in bit_positions
        ]
        return pmod(key_hash, self._blocks), reduce(lambda a, b: a.bitwiseOR(b), masks)

    @cached_property
    def _bloom_filter(self) -> DataFrame:
        block, mask = self._block_and_bits()
        return materialize(
            self.table.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))
        )

    def _may_match(self) -> list[Column]:
        block, mask = self._block_and_bits()
        return [block == col("_block"), mask.bitwiseAND(bitwise_not("_bits")) == 0]

    def _possible_matches(self, df: DataFrame) -> DataFrame:
        # Avoid a semi join: Spark would push it below the projection that computes the key and
        # re-evaluate the key for each bit.
        return df.join(broadcast(self._bloom_filter), self._may_match()).drop(
            "_block", "_bits"
        )

    def _salted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        key_hash = self._key_hash()
        hot_hashes = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()[0]
        )
        num_tasks = settings.parallelism(df.sparkSession)
        num_salts = when(key_hash.isin(hot_hashes), num_tasks).otherwise(1)
        # Salting by input partition ID spreads even identical rows and is stable on task retry.
        return (
            df.withColumn(_SALT_COL, spark_partition_id() % num_salts),
            self.table.withColumn(_SALT_COL, explode(sequence(lit(0), num_salts - 1))),
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size in Spark's binary row format, using an upper bound for nested values."""
    size = lit(_WORD_BYTES * (len(df.schema) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += coalesce(octet_length(to_json(field.name)), lit(0)) * _WORD_BYTES
    return size
