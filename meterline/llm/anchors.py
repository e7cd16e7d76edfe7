"""Find all pairs of 64-bit fingerprints within a Hamming distance, using anchor-point covering.

The anchors are the codewords of the length-63 Hamming code, applied to a fingerprint's low 63 bits.
The code is perfect with covering radius 1, so every fingerprint is within one bit of exactly one
anchor, its home anchor. A fingerprint within ``d`` bits of another is within ``d + 1`` bits of the
other's home anchor, so replicating each to all anchors in that radius gives every matching pair a
common join key (Afrati et al., "Fuzzy joins using MapReduce", 2012).

At most 128 distinct fingerprints share a home anchor, regardless of the data distribution. There
are no hot keys, and the cost is linear in the number of fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    lit,
    shiftleft,
    when,
)

from meterline import settings

CODE_LENGTH = 63
COVERING_RADIUS = 1
# A fingerprint has about 650 candidate anchors at distance 2, 10,000 at 3 and 120,000 at 4.
MAX_DISTANCE = 3

_CHECK_BITS = CODE_LENGTH.bit_length()
_CODE_MASK = (1 << CODE_LENGTH) - 1


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair ``(a, b)`` of distinct fingerprints within ``max_distance`` exactly once.

    The input must be deduplicated on ``fingerprint`` and is scanned three times.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    spark = fingerprints.sparkSession
    fingerprint = col("fingerprint")
    flip_mask = col("flips")
    point = fingerprint.bitwiseAND(_CODE_MASK)
    masks = _bit_masks(COVERING_RADIUS + max_distance)
    estimated_replicas = fingerprints.count() * len(masks) // (CODE_LENGTH + 1) // 2
    num_partitions = settings.get_sort_task_count(spark, estimated_replicas)

    anchored_df = fingerprints.select(fingerprint, _syndrome(point).alias("syndrome"))
    anchored_df = anchored_df.withColumn(
        "home", point.bitwiseXOR(_correction_mask(col("syndrome")))
    )
    # XOR with a mask yields a codeword if and only if the mask has the fingerprint's syndrome.
    masks_df = spark.createDataFrame(pa.table({"flips": masks}))
    masks_df = broadcast(masks_df.withColumn("syndrome", _syndrome(flip_mask)))
    probe_df = (
        anchored_df.repartition(num_partitions, fingerprint)
        .join(masks_df, "syndrome")
        .withColumn("anchor", point.bitwiseXOR(flip_mask))
        # A pair would match at both home anchors, so avoid shuffling replicas to the lower one.
        .filter(col("anchor") >= col("home"))
        # The XOR with the anchor has few bits set, so it compresses much better in the shuffle.
        .select("anchor", fingerprint.bitwiseXOR(col("anchor")).alias("flips"))
    )
    build_df = anchored_df.select(col("home").alias("anchor"), fingerprint.alias("b"))
    candidates_df = probe_df.repartition(num_partitions, "anchor").join(
        build_df.repartition(num_partitions, "anchor").hint("shuffle_hash"), "anchor"
    )
    a = col("anchor").bitwiseXOR(flip_mask)
    b = col("b")
    home_anchors_differ = bit_count(flip_mask.bitwiseAND(_CODE_MASK)) > COVERING_RADIUS
    is_within_distance = bit_count(a.bitwiseXOR(b)) <= max_distance
    return candidates_df.filter(
        is_within_distance & (home_anchors_differ | (a < b))
    ).select(a.alias("a"), b)


def _bit_masks(max_bits: int) -> list[int]:
    bits = [1 << position for position in range(CODE_LENGTH)]
    return [
        sum(subset)
        for count in range(max_bits + 1)
        for subset in combinations(bits, count)
    ]


def _syndrome(point: Column) -> Column:
    """Return the XOR of the 1-based positions of the set bits, which is 0 for codewords."""
    parities = []
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << position
            for position in range(CODE_LENGTH)
            if (position + 1) >> check_bit & 1
        )
        parities.append(
            shiftleft(bit_count(point.bitwiseAND(parity_mask)) % 2, check_bit)
        )
    return reduce(lambda left, right: left + right, parities)


def _correction_mask(syndrome: Column) -> Column:
    """Return the single-bit mask that maps a point to its home anchor, or 0 for a codeword."""
    bit = call_function("shiftleft", lit(1).cast("long"), syndrome - 1)
    return when(syndrome > 0, bit).otherwise(0)
