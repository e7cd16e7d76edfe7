import random

import pytest

from meterline import settings
from meterline.llm import queries, sql
from meterline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    with_contamination,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_doc_rows,
    prose,
    make_df_with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_column, make_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def assert_overlap_matches_reference(spark, data_dir):
    expected = run_corpus_sql(data_dir, sql.BENCHMARK_OVERLAP)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_overlap_matches_reference_on_sample_data(spark, sample_dir):
    assert_overlap_matches_reference(spark, sample_dir)


@pytest.mark.usefixtures("any_limits")
def test_overlap_matches_reference_on_edge_case_items(spark, tmp_path):
    rng = random.Random(1)

    def make_repetitive_text(n_words):
        return "".join(rng.choices(["a ", "A, ", "b-", "B_"], k=n_words))

    item = " ".join(words(rng, 14))
    items = [(size, make_repetitive_text(size)) for size in (4, 6, 9, 10, 11, 40, 100)]
    items += [
        (2, "one"),
        (3, "Two words"),
        (5, None),
        (7, "..."),
        (None, item),
        *[(8, item)] * 2,
    ]
    nine_gram, ten_gram = (" ".join(item.split()[2:end]) for end in (11, 12))
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_repetitive_text, range(40)),
        nine_gram,
        ten_gram,
        item.upper(),
        f"{item}!{item}",
    ]
    data_dir = write_corpus(tmp_path, documents=make_doc_rows(texts), benchmark=items)
    assert_overlap_matches_reference(spark, data_dir)


@pytest.mark.parametrize(
    "documents, benchmark", [([], [(1, "a b")]), ([(1, "a b")], [])]
)
def test_overlap_matches_reference_on_empty_tables(
    spark, tmp_path, documents, benchmark
):
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=benchmark)
    assert_overlap_matches_reference(spark, data_dir)


def test_prefix_filter_has_no_false_negatives_with_partial_containment(spark):
    rng = random.Random(2)
    window_size = 8
    shingle_size = 2
    item = rng.choices("abc", k=30)
    docs = [rng.choices("abc", k=rng.randint(5, 25)) for _ in range(60)]

    def count_matched_words(doc):
        matched_positions = set()
        for doc_start in range(len(doc) - window_size + 1):
            for item_start in range(len(item) - window_size + 1):
                n_shared = sum(
                    doc[doc_start + offset :][:shingle_size]
                    == item[item_start + offset :][:shingle_size]
                    for offset in range(window_size - shingle_size + 1)
                )
                if n_shared >= 0.7 * (window_size - shingle_size + 1):
                    matched_positions.update(range(doc_start, doc_start + window_size))
        return len(matched_positions)

    result_df = with_contamination(
        make_df(spark, DOCS_SCHEMA, enumerate(map(" ".join, docs))),
        make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))]),
        MatchConfig(window_size, shingle_size, containment=0.7),
    )
    expected = list(enumerate(map(count_matched_words, docs)))
    assert 5 < sum(count > 0 for _, count in expected) < 55
    assert_same_rows(result_df.select("doc_id", "n_hit"), expected)


def test_finds_spans_at_end_of_long_text(spark):
    item = prose(1, 15)
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, f"{item} {prose(2, 200_000)} {item}")])
    result_df = with_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(7, item), (8, "two words")])
    )
    spans = [{"start": 0, "end": 15}, {"start": 200_015, "end": 200_030}]
    assert collect_tuples(result_df.select("hit_spans", "items")) == [(spans, ["7"])]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item = prose(1, 15)
    rows = [(1, prose(2)), (1, item), (2, None), (None, prose(3)), (None, f"x {item}")]
    rows.append(rows[0])
    docs_df = make_df_with_conflicting_columns(
        spark, rows, DOCS_SCHEMA, "words", "text_key", "n_hit", "place"
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [(7, item)]))
    assert clean_df.columns == docs_df.columns
    assert collect_column(clean_df, "text") == [prose(2), None, prose(3), prose(2)]


def test_bloom_filter_fallback_has_no_false_negatives(spark, tmp_path, configure):
    configure(settings.BROADCAST_MAX_BYTES, 1_200)
    items = [prose(100 + n, 60) for n in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(10)),
        *[f"{prose(20)} {item}" for item in items[:3]],
    ]
    data_dir = write_corpus(
        tmp_path, documents=make_doc_rows(texts), benchmark=list(enumerate(items))
    )
    assert_overlap_matches_reference(spark, data_dir)
