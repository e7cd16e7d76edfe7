"""All credentials in these tests are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from meterline.llm import queries
from meterline.llm.crf import Crf
from meterline.llm.secret_examples import synthesize_examples
from meterline.llm.secret_scan import SecretTagger, redact_secrets, with_secret_spans
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    prose,
    make_df_with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_column, make_df, collect_tuples

HEX = "0123456789abcdef" * 2
BARE_TOKEN = "ghp_Zq8Lm2Xv7Rt4Kp9Wn3Yb6Hc1Jd5Fs0GaUe7o"


@pytest.fixture(scope="module")
def tagger():
    return SecretTagger.fit(
        synthesize_examples([prose(seed, 50) for seed in range(200)], 1_200)
    )


def find_pattern_spans(text):
    key_names = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 8]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return [
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_pattern_spans_match_reference_and_are_always_reported(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        HEX,
        HEX[1:],
        "AKIA",
        "X" * 11,
        "Token",
        "API_KEY",
        "to\N{KELVIN SIGN}en",
        "1234567",
    ]
    fragments += [*"==: '\"\nx\N{TAXI}"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    rows = make_doc_rows(
        [*EDGE_CASE_TEXTS, *texts, f'{prose(1, 60_000)} secret = "{HEX}"']
    )
    findings = collect_tuples(
        queries.secret_findings(spark, write_corpus(tmp_path, documents=rows))
    )

    expected = []
    for (doc_id, text), finding in zip(rows, findings):
        spans = find_pattern_spans(text or "")
        counts = [
            sum(kind in span for span in spans) for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", finding[-1]) == spans
    assert_same_rows([row[:-1] for row in findings], expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'\N{TAXI} Token = "{HEX}" passwd=1234567 api_key:AKIA{"X" * 12}'
    data_dir = write_corpus(tmp_path, documents=[(1, text)])
    spans = "assign:2:43,hex:11:43,assign:60:84,access:68:84"
    (finding,) = collect_tuples(queries.secret_findings(spark, data_dir))
    assert finding[1:5] == (2, 1, 1, hashlib.sha256(spans.encode()).hexdigest())


def test_held_out_span_precision_and_recall_meet_threshold(tagger):
    examples = synthesize_examples(
        [prose(seed, 50) for seed in range(500, 600)], 800, seed=1
    )
    predicted = set(tagger.find([example.text for example in examples]))
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.secrets
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_tagger_adds_no_false_positives_on_sample_data(spark, sample_dir):
    spans = collect_column(queries.secret_findings(spark, sample_dir), "spans")
    assert any(spans) and not any("tagged" in doc_spans for doc_spans in spans)


def test_detects_and_redacts_secrets_missed_by_patterns(spark, tagger):
    texts = [f"Café \N{TAXI} {BARE_TOKEN} and token = '{HEX}' end.", prose(900), None]
    docs_df = make_df_with_conflicting_columns(
        spark, enumerate(texts), DOCS_SCHEMA, "secrets"
    )
    scanned_df = with_secret_spans(docs_df, tagger)
    assert collect_column(scanned_df, "secrets")[0][0] == {
        "kind": "tagged",
        "start": 7,
        "end": 47,
    }
    redacted = collect_column(
        scanned_df, redact_secrets(scanned_df["text"], scanned_df["secrets"], "#")
    )
    assert redacted == ["Café \N{TAXI} # and token = '#' end.", *texts[1:]]
    assert with_secret_spans(make_df(spark, DOCS_SCHEMA, []), tagger).isEmpty()


def test_batch_tagging_matches_individual_tagging(tagger):
    texts = [
        "",
        "password =",
        *[example.text for example in synthesize_examples([], 60, seed=2)],
        "",
    ]
    expected = [
        (n, *span) for n, text in enumerate(texts) for _, *span in tagger.find([text])
    ]
    assert list(tagger.find(texts)) == expected


@pytest.mark.parametrize("length", range(1, 10))
def test_viterbi_matches_brute_force(length):
    rng = np.random.default_rng(length)
    transitions = rng.normal(size=(3, 3)) * 2
    emissions = rng.normal(size=(length, 3))

    def score_path(tags):
        path = [0, *tags, 0]
        return (
            emissions[range(length), tags].sum()
            + transitions[path[:-1], path[1:]].sum()
        )

    best_path = max(product(range(3), repeat=length), key=score_path)
    assert tuple(Crf(np.zeros((1, 3)), transitions).viterbi(emissions)) == best_path


def test_empty_table_returns_no_findings(spark, tmp_path):
    assert queries.secret_findings(
        spark, write_corpus(tmp_path, documents=[])
    ).isEmpty()
