import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest

from meterline.llm import queries
from meterline.llm.mixing import Budget, mix_sources, plan_mix
from meterline.llm.subset_sum import fit_budget
from tests.llm.corpus import make_df_with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, make_df, collect_tuples

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target)
                for source, target in (targets | allocations).items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_fit_budget_finds_closest_subset_sum():
    rng = random.Random(1)
    for seed in range(300):
        lengths = np.array(rng.sample(range(1, 60), rng.randint(1, 4)))
        counts = np.array([rng.randint(1, 6) for _ in lengths])
        budget = rng.randint(0, int(counts @ lengths))
        subset_sums = {
            int(lengths @ selection)
            for selection in product(*(range(n + 1) for n in counts))
        }
        selected_counts = fit_budget(lengths, counts, budget, seed)
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert selected_counts @ lengths == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(50, 20_000, 7)
    counts = 10**12 // lengths**2
    budget = int(counts @ lengths) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert np.allclose(selected_counts / counts, 0.3, atol=0.01)


@pytest.mark.usefixtures("any_limits")
def test_each_source_meets_target_after_budget_redistribution(spark, tmp_path):
    rng = random.Random(2)
    sources = [None, "", "Z", "\N{TAXI}", "\N{FULLWIDTH TILDE}", "a", *["hot"] * 5]
    rows = [
        (n, "w " * rng.randint(0, 40), None, rng.choice(sources)) for n in range(400)
    ]
    rows += [(400, None, None, "only null"), *[(None, "same " * 9, None, "hot")] * 200]
    source_sizes = Counter()
    source_by_doc_id = {row[0]: row[3] for row in rows}
    for _, text, _, source in rows:
        source_sizes[source] += len((text or "").split())
    targets = compute_expected_targets(source_sizes)

    plan = collect_tuples(
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
    )
    expected = [
        (i, len((text or "").split()), source_sizes[s], targets[s])
        for i, text, _, s in rows
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    sampled_words = Counter()
    for doc_id, size, *_, n_words, copies in plan:
        assert n_words == size * copies and 0 <= copies <= 2
        sampled_words[source_by_doc_id[doc_id]] += n_words
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n, "w " * (1 + n % 5), "a") for n in range(200)]
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)])

    def collect_copy_counts(df, seed):
        plan_df = plan_mix(df, weights_df, Budget(0.5, seed=seed))
        return sorted(collect_tuples(plan_df.select("doc_id", "copies")))

    assert (
        collect_copy_counts(docs_df.repartition(5), 1)
        == collect_copy_counts(docs_df, 1)
        != collect_copy_counts(docs_df, 2)
    )


def test_mix_upsamples_rows_and_drops_sources_with_zero_or_missing_weight(spark):
    rows = [(1, "a b", "small"), (2, "c d e f g h", "unlisted"), (3, "i", "unwanted")]
    docs_df = make_df_with_conflicting_columns(
        spark, rows, DOCS_SCHEMA, "size", "copies", "target", "col"
    )
    mixed_df = mix_sources(
        docs_df, make_df(spark, WEIGHTS_SCHEMA, [("small", 1.0), ("unwanted", 0.0)])
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_tuples(mixed_df) == collect_tuples(docs_df)[:1] * 2


def test_empty_table_returns_empty_mix(spark, tmp_path):
    assert queries.source_mix(spark, write_corpus(tmp_path, documents=[])).isEmpty()
