"""Primary key utilities for trips: ID assignment, deduplication, and violation and gap checks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    when,
)

from meterline.operators.grouping import latest_per_key, sum_per_key
from meterline.operators.ordering import (
    nulls_last,
    with_adjacent_value,
    with_row_number,
)
from meterline.sources.scratch import materialize

# Keys per bitmap word. The unused high bits of the long prevent overflow on carry.
_WORD_BITS = 32


class NumberedRows(NamedTuple):
    """Rows with their assigned IDs, and the last ID, after which the sequence resumes."""

    rows: DataFrame
    last_id: int


def with_serial_ids(
    df: DataFrame, order: Sequence[str], first_id: int = 1, id_col: str = "trip_id"
) -> NumberedRows:
    """Assign consecutive IDs from ``first_id``, sorting by ``order`` ascending with nulls last.

    Tied rows get adjacent IDs. Input position is the tiebreaker, so even a very large group of
    duplicates is spread across tasks. The position is materialized because it could otherwise
    change when a task is retried.
    """
    with_tiebreaker = materialize(df.withColumn("_copy", monotonically_increasing_id()))
    numbered = with_row_number(with_tiebreaker, id_col, [*nulls_last(*order), "_copy"])
    serial_id = (col(id_col) + (first_id - 1)).alias(id_col)
    return NumberedRows(
        numbered.select(serial_id, *df.columns), first_id - 1 + with_tiebreaker.count()
    )


def newest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest message for each trip, by ``changed_at`` and then ``message_id``."""
    keyed_messages = feed.filter(col("trip_id").isNotNull())
    return latest_per_key(keyed_messages, ["trip_id"], ["changed_at", "message_id"])


def find_key_violations(
    stored: DataFrame, incoming: DataFrame, key: str = "trip_id"
) -> DataFrame:
    """Return the null and duplicate keys that would result from inserting all incoming rows."""

    def tag_source(df: DataFrame, is_stored: int) -> DataFrame:
        indicators = [
            lit(is_stored).alias("stored_rows"),
            lit(1 - is_stored).alias("feed_rows"),
        ]
        return df.select(key, *indicators)

    counts = sum_per_key(tag_source(stored, 1).union(tag_source(incoming, 0)), [key])
    violation = (
        when(isnull(key), "null_key")
        .when(col("stored_rows") > 0, "already_stored")
        .otherwise("repeated_in_feed")
    )
    return counts.filter(
        isnull(key) | (col("stored_rows") + col("feed_rows") > 1)
    ).select(key, violation.alias("violation"), "stored_rows", "feed_rows")


def find_id_gaps(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Return the maximal ranges of missing integers between the minimum and maximum key.

    Keys are aggregated into bitmap words on the map side, which reduces the shuffle 32-fold for a
    serial key. Only the runs of consecutive keys in each word then need to be sorted.
    """
    bits = col("bits")
    base = col("base")
    bit_pos = col("at")
    offset = pmod(key, _WORD_BITS)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
    bitmap_words = (
        df.filter(col(key).isNotNull())
        .groupBy((col(key) - offset).alias("base"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    max_start_pos = when(run_starts == 1, 0).otherwise(_WORD_BITS - 1)
    # Adding one flips the trailing ones and the next zero, so run length = flipped bits - 1.
    shifted_bits = call_function("shiftright", bits, bit_pos)
    run_length = bit_count(shifted_bits.bitwiseXOR(shifted_bits + 1)) - 1
    runs = (
        bitmap_words.withColumn("at", explode(sequence(lit(0), max_start_pos)))
        .filter(bit_get(run_starts, bit_pos) == 1)
        .select(
            (base + bit_pos).alias("first"),
            (base + bit_pos + (run_length - 1)).alias("last"),
        )
    )
    gap_start = col("previous") + 1
    gap_end = col("first") - 1
    return (
        with_adjacent_value(materialize(runs), "previous", col("last"), ["last"])
        .filter(gap_start < col("first"))
        .select(gap_start.alias("gap_start"), gap_end.alias("gap_end"))
        .withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)
    )
