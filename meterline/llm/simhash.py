"""Near-duplicate detection that links SimHash fingerprints within a small Hamming distance.

Only distinct fingerprints are compared, so any number of exact duplicates counts as one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
    to_json,
    transform,
    xxhash64,
)

from meterline.llm.anchors import find_hamming_pairs
from meterline.llm.batches import configure_arrow_batch_size
from meterline.llm.carrying import (
    ROW_COL,
    TEXT_KEY_COL,
    pack_columns,
    text_key,
    unpack_columns,
)
from meterline.llm.components import connected_components
from meterline.llm.words import lower_ascii, build_shingles, extract_words
from meterline.operators.lookup import LookupTable
from meterline.sources.folders import Folder
from meterline.sources.scratch import materialize_as_table, temporary_folder

_HASHES_PER_BATCH = 65_535


def simhash(words: Column, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Repeated shingles count each time. Input shorter than a shingle is treated as one shingle, and
    empty input gives 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    hashes = transform(
        build_shingles(words, shingle_words), lambda shingle: xxhash64(shingle)
    )
    return arrow_udf(_majority_bits, "long")(hashes)


def with_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum id in the row's connected component.

    Text is ASCII-lowercased and split on ASCII whitespace. Fingerprints within Hamming distance
    ``max_distance`` are linked, and links are transitive. The fingerprints are materialized once,
    together with the columns in ``carry`` (all by default).

    Reads ``doc_id`` and ``text``. Null and empty texts have fingerprint 0 and link like any other.
    Duplicate rows are preserved. Null ids are ignored for the minimum, so a group of only null ids
    has a null ``component_id``. Empty input gives empty output, and the added columns replace any
    input columns with the same names.
    """
    fingerprints = materialize_as_table(
        _compute_fingerprints(docs, shingle_words, carry)
    )
    with temporary_folder(docs.sparkSession, "simhash") as folder:
        labelled = _build_component_lookup(fingerprints, max_distance, folder).attach(
            fingerprints, keep_unmatched=True
        )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    return unpack_columns(labelled, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to one row per ``with_duplicate_groups`` group, preserving the input columns.

    Keeps the row with the lowest ``doc_id`` (nulls last), breaking ties by a hash of the full row.
    """
    texts = docs.select("doc_id", "text", text_key())
    with temporary_folder(docs.sparkSession, "simhash") as folder:
        fingerprints = materialize_as_table(
            _compute_fingerprints(texts, shingle_words, [TEXT_KEY_COL]), folder
        )
        labelled = unpack_columns(
            _build_component_lookup(fingerprints, max_distance, folder).attach(
                fingerprints
            ),
            "component",
        )
        component_lookup = LookupTable(labelled.distinct(), [TEXT_KEY_COL])
    rows = docs.select(pack_columns(docs), "doc_id", text_key())
    rows = component_lookup.attach(rows, keep_unmatched=True)
    sort_key = struct(isnull("doc_id"), "doc_id", xxhash64(to_json(ROW_COL)))
    groups = rows.filter(isnotnull("component")).groupBy("component")
    deduplicated = groups.agg(min_by(ROW_COL, sort_key).alias(ROW_COL))
    return unpack_columns(
        rows.filter(isnull("component"))
        .select(ROW_COL)
        .union(deduplicated.select(ROW_COL))
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, carry: Sequence[str] | None
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    words = extract_words(lower_ascii(col("text"))).alias("words")
    fingerprint = simhash(col("words"), shingle_words).alias("fingerprint")
    return docs.select(pack_columns(docs, carry), "doc_id", words).select(
        ROW_COL, "doc_id", fingerprint
    )


def _build_component_lookup(
    fingerprints: DataFrame, max_distance: int, folder: Folder
) -> LookupTable:
    """Map fingerprints to ``component`` and ``component_id``, omitting single-row groups."""
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize_as_table(fingerprint_stats, folder)
    components = connected_components(find_hamming_pairs(nodes, max_distance))
    members = (
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(isnotnull("component") | (col("copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    members = materialize_as_table(members, folder)
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = LookupTable(min_ids, ["component"]).attach(
        members.select("fingerprint", "component")
    )
    return LookupTable(groups, ["fingerprint"])


def _majority_bits(hashes: pa.Array) -> pa.Array:
    offsets = hashes.offsets.to_numpy()
    hash_bytes = (
        hashes.values.to_numpy().astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
    )
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, (row_start, row_end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        for start in range(row_start, row_end, _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hash_bytes[start : min(start + _HASHES_PER_BATCH, row_end)]
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority = 2 * bit_counts > np.diff(offsets)[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())
