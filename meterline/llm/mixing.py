"""Mix sources by target weight, sampling whole documents to fill each source's token budget.

Each source is first repeated for as many full epochs as its target allows. To fill the remainder,
its documents are stratified by exact length, a subset-sum fit assigns each stratum a quota, and a
seeded hash selects the documents. Only the counts are gathered in one task, never the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    try_divide,
    xxhash64,
)

from meterline.llm.carrying import ROW_COL, pack_columns, unpack_columns
from meterline.llm.subset_sum import fit_budget
from meterline.llm.words import count_matches
from meterline.operators.lookup import LookupTable
from meterline.operators.ordering import (
    nulls_last,
    with_row_number,
    with_running_totals,
)
from meterline.sources.scratch import (
    materialize,
    materialize_as_table,
    temporary_folder,
)

_STRATUM_KEYS = ["source", "size"]


@dataclass(frozen=True)
class Budget:
    """The mix size relative to the corpus (``share``) and the maximum copies per document."""

    share: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.seed < 0:
            raise ValueError(
                f"{self} needs at least one copy, and no negative share or seed"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "place", nulls_last("source")
    )
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(map(float, weight_cycle))), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget = Budget(),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``copies`` to each row.

    ``weights`` holds a ``weight`` per ``source``. The budget is allocated by weight, with each
    source capped at ``max_copies`` times its size; any excess is redistributed to the others.
    ``size`` is the document length in tokens and defaults to the word count. Documents are scanned
    twice, and only their sizes and sampling hashes are shuffled.

    Reads ``doc_id``, ``text`` and ``source``. A null source is treated as its own source, and
    sources without a positive weight get no budget. Null text has size 0 and is included only in
    its source's full epochs. Sampling depends on the seed, ID and text, not on partitioning;
    duplicate rows count separately. Empty input returns no rows, and output columns overwrite
    input columns of the same name.
    """
    mix_plan = _build_mix_plan(docs, weights, budget, size)
    return unpack_columns(mix_plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget = Budget(),
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row by its ``copies`` count from ``plan_mix``, keeping the original columns."""
    mix_plan = _build_mix_plan(docs, weights, budget, size)
    return unpack_columns(
        mix_plan.select(ROW_COL, explode(array_repeat(lit(0), col("copies"))))
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: Budget
) -> DataFrame:
    """Add ``target`` to a DataFrame with one ``source_size`` per ``source``.

    Uses water-filling: each target is the minimum of the source's cap and its weight times a shared
    scale factor. Sources saturate in order of cap / weight. Assuming that only the sources before a
    given one are capped gives a lower bound on the factor, so the true factor is the largest bound.
    """
    grouped_weights = weights.filter(col("weight") > 0).groupBy("source")
    weight_lookup = LookupTable(
        grouped_weights.agg(F.sum("weight").cast("double").alias("weight")), ["source"]
    )
    cap, weight = col("cap"), col("weight")
    sources = weight_lookup.attach(source_sizes, keep_unmatched=True).fillna(
        0, ["weight"]
    )
    sources = sources.withColumn("cap", col("source_size") * budget.max_copies)

    total_budget = budget.share * (
        source_sizes.agg(F.sum("source_size")).first()[0] or 0
    )
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        ["cap", "weight"],
        [try_divide(cap, weight), "source"],
    )
    remaining_budget = total_budget - (col("cap_through") - cap)
    remaining_weight = col("weight_total") - col("weight_through") + weight
    scale_factor = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source", "source_size", least(cap, weight * scale_factor).alias("target")
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: Budget, size: Column | None
) -> DataFrame:
    size = (
        count_matches("text") if size is None else greatest(size.cast("long"), lit(0))
    )
    sample_hash = xxhash64(lit(budget.seed), "doc_id", "text")
    sized_docs = docs.select(
        pack_columns(docs), "source", size.alias("size"), sample_hash.alias("draw")
    )
    with temporary_folder(docs.sparkSession, "mix") as temp_dir:
        sample_hashes = materialize_as_table(sized_docs.drop(ROW_COL), temp_dir)
        strata = materialize_as_table(
            sample_hashes.groupBy(*_STRATUM_KEYS).count(), temp_dir
        )
        source_size = F.sum(col("size") * col("count")).alias("source_size")
        source_sizes = materialize_as_table(
            strata.groupBy("source").agg(source_size), temp_dir
        )
        targets = LookupTable(
            compute_source_targets(source_sizes, weights, budget), ["source"]
        )
        quotas = LookupTable(
            _sampling_quotas(targets.attach(strata), budget.seed), _STRATUM_KEYS
        )
        cutoffs = LookupTable(
            _sampling_cutoffs(quotas.attach(sample_hashes)), _STRATUM_KEYS
        )
    flagged_docs = _with_sample_flag(targets.attach(sized_docs), cutoffs)
    return flagged_docs.withColumn(
        "copies", (_full_epochs() + col("is_drawn").cast("int")).cast("int")
    )


def _sampling_cutoffs(sample_hashes: DataFrame) -> DataFrame:
    """Return the hash cutoff (``last_draw``) that fills the quota for each source and length.

    Duplicate rows share a hash. If only some of the rows at the cutoff fit the quota, ``last_rows``
    holds how many to take. The running total splits up skewed strata, where many documents in a
    source have the same length.
    """
    hash_counts = sample_hashes.groupBy(*_STRATUM_KEYS, "quota", "draw").count()
    running_totals = with_running_totals(
        hash_counts, ["count"], ["draw"], within=_STRATUM_KEYS
    )
    count = col("count")
    remaining_quota = col("quota") - (col("count_through") - count)
    return running_totals.filter(remaining_quota.between(1, count)).select(
        *_STRATUM_KEYS,
        col("draw").alias("last_draw"),
        nullif(remaining_quota, count).alias("last_rows"),
    )


def _with_sample_flag(docs: DataFrame, cutoffs: LookupTable) -> DataFrame:
    docs = cutoffs.attach(docs, keep_unmatched=True)
    flagged_docs = docs.withColumn("is_drawn", expr("(draw <= last_draw) IS TRUE"))
    if cutoffs.table.filter(isnotnull("last_rows")).isEmpty():
        return flagged_docs
    is_tied = isnotnull("last_rows") & (col("draw") == col("last_draw"))
    # Break ties between duplicate rows with a unique ID, materialized so retries cannot change it.
    tied_docs = materialize(
        docs.filter(is_tied).withColumn("serial", monotonically_increasing_id())
    )
    ranked_ties = with_row_number(tied_docs, "rank", ["serial"], within=_STRATUM_KEYS)
    resolved_ties = ranked_ties.withColumn("is_drawn", col("rank") <= col("last_rows"))
    return flagged_docs.filter(~is_tied).unionByName(
        resolved_ties.drop("serial", "rank")
    )


def _full_epochs() -> Column:
    return coalesce(floor(try_divide(F.round("target"), "source_size")), lit(0))


def _sampling_quotas(strata: DataFrame, seed: int) -> DataFrame:
    """Return how many documents per source and length get an extra copy beyond the full epochs.

    A source with ``n`` tokens has fewer than ``sqrt(2 n)`` distinct lengths, so each group is small.
    """

    def compute_quotas(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("size")
        lengths, available = (counts[name].to_numpy() for name in ("size", "count"))
        quota = fit_budget(lengths, available, counts["rest"][0].as_py(), seed)
        return (
            counts.select(_STRATUM_KEYS)
            .append_column("quota", [quota])
            .take(np.flatnonzero(quota))
        )

    remaining_budget = F.round("target").cast("long") - _full_epochs() * col(
        "source_size"
    )
    eligible_strata = strata.withColumn("rest", remaining_budget).filter(
        "size > 0 AND rest > 0"
    )
    schema = strata.select(*_STRATUM_KEYS).schema.toNullable().add("quota", "long")
    return eligible_strata.groupBy("source").applyInArrow(compute_quotas, schema)
