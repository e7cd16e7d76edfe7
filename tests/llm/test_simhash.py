import random
from itertools import combinations

import pytest
import xxhash

from meterline import settings
from meterline.llm import queries
from meterline.llm.anchors import find_hamming_pairs
from meterline.llm.components import connected_components
from meterline.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    prose,
    make_df_with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), seed=42)
        for start in starts
    ]
    is_set = [
        2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if is_set[bit])


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(max_distance, fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.usefixtures("any_limits")
def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    words = prose(1, 1_500).split()
    mutated_texts = []
    for _ in range(40):
        words[rng.randrange(len(words))] = "changed"
        mutated_texts.append(" ".join(words))
    rows = make_doc_rows(
        [*EDGE_CASE_TEXTS, "a b " * 40_000, *map(prose, range(10)), *mutated_texts]
    )
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_pairs_within_distance(2, set(fingerprints))
    )
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(fingerprint):
        ids = {
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        }
        return min(ids - {None})

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        bits = [0, 62, 63, *rng.sample(range(1, 62), 6)]
        for _ in range(60):
            fingerprints.add(
                base_fingerprint
                ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    signed = sorted(value - 2**64 * (value >> 63) for value in fingerprints)
    pairs_df = find_hamming_pairs(
        make_df(spark, "fingerprint long", zip(signed)), distance
    )
    assert sorted(
        tuple(sorted(pair)) for pair in collect_tuples(pairs_df)
    ) == find_pairs_within_distance(distance, signed)


def test_connected_components_of_chain_and_star_across_partitions(spark, configure):
    configure(settings.TASK_MIN_ROWS, 300)
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 3_000)
    chain = nodes[:1_500]
    star = nodes[1_500:2_800]
    pairs = nodes[2_800:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(pairs[::2], pairs[1::2]),
    ]
    labels = collect_tuples(
        connected_components(make_df(spark, "a long, b long", edges))
    )
    expected_components = find_connected_components(nodes, edges)
    assert sorted(node for node, _ in labels) == sorted(nodes)
    assert all(component in expected_components[node] for node, component in labels)
    assert len({component for _, component in labels}) == 102


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = map(prose, range(3))
    rows = [(5, a), (3, a.encode().upper().decode()), (None, a), (7, b), (7, b)]
    rows += [(None, c), (None, c), (9, None), (8, ""), (7, prose(4))]
    docs_df = make_df_with_conflicting_columns(
        spark, rows, DOCS_SCHEMA, "fingerprint", "component", "words"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (7, b), (None, c), *rows[-2:]],
    )


def test_empty_table_returns_no_groups(spark, tmp_path):
    assert queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=[])
    ).isEmpty()
