"""The low-quality texts in these tests are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import queries
from meterline.llm.quality_network import (
    CHUNK_BYTES,
    ByteNetwork,
    Chunks,
    TrainingConfig,
    fit_quality_network,
    train_network,
    with_quality_score,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    prose,
    make_df_with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    read_input_rows,
    collect_tuples,
)

FAST_TRAINING = TrainingConfig(steps=60)
TEXTS = [prose(n) if n % 2 else prose(n).replace(" ", "$$ ") for n in range(40)]


@pytest.fixture(scope="module")
def network():
    return train_network(TEXTS, [n % 2 for n in range(40)], FAST_TRAINING)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    scores = {
        row[0]: row for row in collect_tuples(queries.quality_scores(spark, sample_dir))
    }
    assert len(scores) == len(read_input_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in scores.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    held_out_labels = [
        row for row in read_input_rows(sample_dir, "labels") if scores[row["doc_id"]][1]
    ]
    assert (
        np.mean([scores[row["doc_id"]][3] == row["quality"] for row in held_out_labels])
        >= 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(dir_name, flip_held_out):
        labels = [
            (n, (n + flip_held_out * (zlib.crc32(b"%d" % n) % 5 == 0)) % 2)
            for n in range(40)
        ]
        data_dir = write_corpus(
            tmp_path / dir_name, documents=enumerate(TEXTS), labels=labels
        )
        return queries.quality_scores(spark, data_dir)

    assert_same_rows(compute_scores("true", 0), compute_scores("flipped", 1))


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1_000])
def test_chunks_cover_every_convolution_window(length):
    text = prose(1, 400).encode("ascii", "ignore")[:length]
    chunks = Chunks(pa.array([text.decode()]))[:].T.astype(np.uint8)
    windows = [text[start : start + 16] for start in range(max(len(text) - 15, 1))]
    assert all(any(window in chunk.tobytes() for chunk in chunks) for window in windows)


def test_end_of_long_text_affects_score(network):
    clean_prefix = prose(100, 20_000)
    noisy_suffix = prose(101, 60_000).replace(" ", "$$ ")
    clean_score, noisy_score = network.score(
        pa.array([clean_prefix, clean_prefix + noisy_suffix])
    )
    assert noisy_score < 0.5 < clean_score


def test_repetition_detection_generalizes_to_unseen_words():
    def repeat_words(text):
        return " ".join(word for word in text.split()[:6] for _ in range(20))

    texts = [prose(n) if n % 2 else repeat_words(prose(n)) for n in range(40)]
    network = train_network(texts, [n % 2 for n in range(40)])
    assert (
        network.score(pa.array([repeat_words("quick brown jackdaws vex my sphinx")]))
        < 0.3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([0, 1])
    network = ByteNetwork(
        *[np.array(rng.normal(0, 0.3, shape)) for shape in ((3, 512, 4), 4, 4, ())]
    )
    texts = pa.array([prose(1, 20), prose(2, 20)])

    def compute_loss(step, direction):
        perturbed = ByteNetwork(
            *[param + step * delta for param, delta in zip(network, direction)]
        )
        return -np.log(np.abs(1 - labels - perturbed.score(texts))).mean()

    direction = [rng.normal(size=param.shape) for param in network]
    gradients = network.gradients(Chunks(texts)[:], labels)
    derivative = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, direction)
    )
    assert (
        compute_loss(1e-6, direction) - compute_loss(-1e-6, direction)
    ) / 2e-6 == pytest.approx(derivative, rel=1e-4)


def test_edge_case_row_scores_depend_only_on_text(spark, network):
    rows = make_doc_rows(EDGE_CASE_TEXTS)
    scored_df = with_quality_score(
        make_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA, "score"), network
    )
    expected = [network.score(pa.array([text or ""]))[0] for _, text in rows]
    assert scored_df.columns == ["doc_id", "text", "row", "a.b", "score"]
    assert collect_column(scored_df, "score") == expected
    assert with_quality_score(make_df(spark, DOCS_SCHEMA, []), network).isEmpty()


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "a"), (2, None), (3, "b"), (None, "c"), (4, "too long")],
    )
    labels = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 1), (9, 1)]
    labels = make_df(spark, "doc_id long, quality int", labels)
    network = fit_quality_network(docs_df, labels, TrainingConfig(max_bytes=5))
    assert collect_column(with_quality_score(docs_df, network), "score") == [0.5] * 5
