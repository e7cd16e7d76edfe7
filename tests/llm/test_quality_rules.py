"""The low-quality texts in these tests are synthetic."""

import random
import re
from collections import Counter
from string import whitespace
from unicodedata import category

import pytest

from meterline.llm import queries, sql
from meterline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from meterline.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_doc_rows,
    prose,
    make_df_with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    get_physical_plan,
    read_input_rows,
    collect_tuples,
)


def make_low_quality_texts(seed):
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words) + " |",
        " ".join(words[:3] * 40),
    ]


def test_base_counts_match_reference(spark, tmp_path):
    rng = random.Random(1)
    eight_gram = "a b c d e f g h"
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<b> "], k=200))
        for _ in range(30)
    ]
    borderline = [
        f"{eight_gram} {eight_gram} {prose(2, count)}" for count in (3, 4, 37, 38)
    ]
    borderline += ["a " * 8, "a " * 9, "x\r\nx\n x\nx"]
    texts = [*EDGE_CASE_TEXTS, *repetitive, *borderline, prose(3, 5_000)]
    data_dir = write_corpus(tmp_path, documents=make_doc_rows(texts))
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df.drop("kept", "p_good"),
        run_corpus_sql(data_dir, sql.BASE_QUALITY_COUNTS),
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def compute_expected_metrics(text):
    def to_char_classes(segment):
        """Replace each Unicode letter with L, mark with M and number with N."""
        return "".join(
            category(char)[0] if category(char)[0] in "LMN" else char
            for char in segment
        )

    word_pattern = r"""[("'“‘«¿¡]?L[LM'’-]*[)"”»]?[.,;:!?]?[)"'”’»]?"""
    sentence_end_pattern = r"""(?s).*[LMN)"'”’»][.!?。][)"'”’»]?"""
    words = re.findall(f"[^{whitespace}]+", text)
    lines = filter(None, (line.rstrip(whitespace) for line in text.split("\n")))
    return {
        "n_words": len(words),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": sum(category(char) == "Lu" for char in text),
        "n_non_letters": sum(category(char)[0] not in "LM" for char in "".join(words)),
        "n_odd_words": sum(
            not re.fullmatch(word_pattern, to_char_classes(word)) for word in words
        ),
        "n_echoes": sum(
            word in words[max(i - 2, 0) : i] for i, word in enumerate(words)
        ),
        "n_unfinished_lines": sum(
            not re.fullmatch(sentence_end_pattern, to_char_classes(line))
            for line in lines
        ),
    }


def test_text_metrics_match_reference(spark):
    rng = random.Random(5)
    special_chars = (
        "\x00\x1c\x85\xa0\N{LINE SEPARATOR}\N{COMBINING ACUTE ACCENT}\N{TAXI}"
    )
    fragments = [
        *f"{whitespace}{special_chars}    ..,!。()\"'’«»-#7Éé\N{MATHEMATICAL BOLD CAPITAL A}"
    ]
    fragments += ["ab", "Cd"] * 6
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    texts += [*EDGE_CASE_TEXTS, *make_low_quality_texts(1), prose(2, 30_000)]
    expected = [compute_expected_metrics(text or "") for text in texts]
    metrics_df = compute_text_metrics(
        make_df(spark, DOCS_SCHEMA, enumerate(texts)), carry=["doc_id"]
    )
    assert_same_rows(
        metrics_df.select("row.doc_id", *expected[0]),
        [(doc_id, *counts.values()) for doc_id, counts in enumerate(expected)],
    )


def test_verdicts_agree_with_unseen_ground_truth_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    kept_by_doc_id = dict(collect_tuples(verdicts_df.select("doc_id", "kept")))
    labels = [
        row
        for row in read_input_rows(sample_dir, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    confusion_matrix = Counter(
        (row["quality"], kept_by_doc_id[row["doc_id"]]) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_tolerates_single_rule_failure_but_rejects_low_quality_text(spark):
    without_full_stops = prose(500).replace(".", "")
    texts = [
        *map(prose, range(60)),
        without_full_stops,
        *make_low_quality_texts(100),
        *make_low_quality_texts(101),
    ]
    verdicts_df = evaluate_quality(make_df(spark, DOCS_SCHEMA, enumerate(texts))).rows
    assert BAD in collect_column(verdicts_df.where("doc_id = 60"), "votes")[0]
    assert sorted(collect_column(verdicts_df.where("kept"), "doc_id")) == list(
        range(61)
    )


@pytest.mark.parametrize("clean, bad", [(40, 0), (0, 10), (3, 10), (0, 0)])
def test_filter_is_independent_of_class_balance(spark, clean, bad):
    texts = [
        *map(prose, range(clean)),
        *[text for seed in range(bad) for text in make_low_quality_texts(seed)],
    ]
    docs_df = make_df_with_conflicting_columns(
        spark, enumerate(texts), DOCS_SCHEMA, "kept", "words", "n_words"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.where(f"doc_id < {clean}"))


def test_evaluates_long_text_in_linear_time_and_overwrites_conflicting_columns(spark):
    docs_df = make_df_with_conflicting_columns(
        spark, [(1, "a b c " * 100_000)], DOCS_SCHEMA, "KEPT"
    )
    verdicts_df = evaluate_quality(docs_df).rows
    assert collect_tuples(verdicts_df.select("n_repeat_words", "kept", "row")) == [
        (300_000, False, "row")
    ]


def test_expectation_maximization_recovers_latent_accuracies():
    rng, pattern_counts = random.Random(4), Counter()
    accuracies = {GOOD: [0.99, 0.9, 0.8, 0.95, 0.6], BAD: [0.7, 0.9, 0.8, 0.6, 0.6]}
    for _ in range(60_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies[true_label]
        ]
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)
        ] += 1
    model = LabelModel.fit(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies[GOOD], abs=0.02)
    assert model.on_bad == pytest.approx(accuracies[BAD], abs=0.03)


def test_rule_evidence_is_bounded_regardless_of_corpus_size():
    small_corpus_model, large_corpus_model = (
        LabelModel.fit({(GOOD,) * 4: 9 * n, (BAD,) * 4: n}, 4) for n in (10**4, 10**10)
    )
    assert (
        small_corpus_model.evidence(0, BAD) == large_corpus_model.evidence(0, BAD) > -5
    )


def test_text_metrics_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        compute_text_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
