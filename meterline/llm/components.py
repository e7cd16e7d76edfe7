"""Connected components by iterative local graph contraction.

Each iteration range-partitions the edges, co-locating a node's neighbours unless they exceed one
partition. Each partition contracts its local components into roots, chosen by a pseudorandom
priority that is reseeded every iteration. Only roots that share a node are connected in the next
one, so the graph shrinks by a constant factor in expectation and even long chains converge quickly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import RangeSlices
from meterline.sources.scratch import (
    materialize,
    materialize_as_table,
    temporary_folder,
)

# Fibonacci hashing: an odd multiplier near 2 ** 64 / golden ratio spreads out consecutive ids.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint edges ``(a, b)`` with its ``component``'s root node."""
    with temporary_folder(edges_df.sparkSession, "components") as folder:
        levels = []
        edges_df = materialize_as_table(edges_df.select("a", "b"), folder)
        while True:
            slices = RangeSlices.cut(
                edges_df.union(edges_df.select("b", "a")), ["a", "b"]
            )
            find_roots = partial(_find_local_roots, seed=len(levels))
            roots_df = (
                slices.shuffled()
                .select("a", "b")
                .mapInArrow(find_roots, "node long, root long")
            )
            roots_df = materialize_as_table(roots_df, folder)
            if slices.count == 1:
                levels.append(roots_df.toDF("node", "component"))
                break
            parents_df = roots_df.groupBy("node").agg(F.min("root").alias("component"))
            levels.append(parents_df)
            # A node has at most one root per partition, so this join has no hot keys.
            conflicts_df = roots_df.join(parents_df, "node").filter(
                col("root") != col("component")
            )
            edges_df = (
                conflicts_df.select("root", "component").distinct().toDF("a", "b")
            )
            edges_df = materialize_as_table(edges_df, folder)

        labels_df = levels.pop()
        for parents_df in reversed(levels):
            label_lookup = LookupTable(
                labels_df.toDF("component", "merged"), ["component"]
            )
            label = coalesce("merged", "component").alias("component")
            labels_df = label_lookup.attach(parents_df, keep_unmatched=True).select(
                "node", label
            )
        return materialize(labels_df)


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the highest-priority node reachable within its partition."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    hashes = (nodes.view(np.uint64) + np.uint64(seed)) * _HASH_MULTIPLIER
    priority_order = np.argsort((hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER)
    edges = np.argsort(priority_order)[node_indices].reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch(
        {"node": nodes[priority_order], "root": nodes[priority_order[root]]}
    )
