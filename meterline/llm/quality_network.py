"""Byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks, and each chunk goes through convolution, max pooling
and ReLU. The activations are averaged across chunks, and a logistic layer outputs a probability.
Raw bytes need no tokenizer, so the network is language-agnostic.

Narrow filters cannot detect repetition, so a byte that starts a repeat of a recent byte n-gram is
encoded as a separate symbol.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from meterline.llm.batches import (
    configure_arrow_batch_size,
    rebatch_by_size,
    utf8_bytes_and_offsets,
    concat_ranges,
)
from meterline.llm.carrying import pack_columns, unpack_columns
from meterline.llm.optimizer import Adam
from meterline.llm.words import null_to_empty

CHUNK_BYTES = 256
# Chunks overlap by at least the filter width, so every filter window fits entirely in some chunk.
CHUNK_STRIDE = 240
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 32
# N-gram length and maximum lookback for repeat detection, in bytes.
_ECHO_BYTES, _ECHO_REACH = 6, 24
_VOCAB_SIZE = 2 * 256


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Training uses a seeded sample of at most ``max_examples`` labelled documents, whose full texts
    total at most ``max_bytes``. Each step uses a few chunks per document from a minibatch, sampled
    so that both classes have equal weight regardless of class imbalance.
    """

    max_examples: int = 4_000
    max_bytes: int = 32 << 20
    filters: int = 24
    filter_width: int = 4
    steps: int = 400
    texts_per_step: int = 32
    chunks_per_text: int = 3
    learning_rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.filter_width <= CHUNK_BYTES - CHUNK_STRIDE:
            raise ValueError(
                f"filters must be 1 to {CHUNK_BYTES - CHUNK_STRIDE} bytes wide"
            )


class Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text still produces one chunk."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = utf8_bytes_and_offsets(texts)
        self._data = np.append(data, np.uint8(_PADDING))
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // CHUNK_STRIDE) + 1
        self.firsts = np.cumsum(self.counts) - self.counts
        text_indices = np.repeat(np.arange(len(texts)), self.counts)
        chunk_offsets = (
            concat_ranges(np.zeros_like(self.counts), self.counts) * CHUNK_STRIDE
        )
        self._starts = offsets[text_indices] + np.minimum(
            chunk_offsets, last_starts[text_indices]
        )
        self._ends = offsets[text_indices + 1]

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return one column of symbols per selected chunk: byte values, plus 256 at repeat starts."""
        positions = self._starts[indices] + np.arange(CHUNK_BYTES)[:, None]
        symbols = self._data[
            np.where(positions < self._ends[indices], positions, -1)
        ].astype(np.int64)
        n_ngrams = CHUNK_BYTES - _ECHO_BYTES + 1
        ngrams = sum(
            symbols[offset : offset + n_ngrams] << 8 * offset
            for offset in range(_ECHO_BYTES)
        )
        is_repeat = np.zeros(ngrams.shape, bool)
        for lag in range(1, _ECHO_REACH + 1):
            is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
        symbols[:n_ngrams][is_repeat & (symbols[:n_ngrams] != _PADDING)] += 256
        return symbols


class ByteNetwork(NamedTuple):
    """Byte-level CNN. ``filters[k, s, f]`` is filter ``f``'s weight for symbol ``s`` at offset ``k``."""

    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must be non-null."""
        chunks = Chunks(texts)
        max_responses = [
            self._responses(chunks[start : start + _CHUNKS_PER_BATCH]).max(axis=0)
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        ]
        activations = np.maximum(
            np.concatenate(max_responses) + self.filter_bias, 0
        ).astype(np.float64)
        return self._probability(
            np.add.reduceat(activations, chunks.firsts) / chunks.counts[:, None]
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean log loss. Each text must have the same number of chunks."""
        responses = self._responses(symbols)
        max_positions = responses.argmax(axis=0)
        activations = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        chunks_per_text = len(activations) // len(labels)
        n_filters = len(self.weights)
        pooled = activations.reshape(len(labels), chunks_per_text, n_filters).mean(
            axis=1
        )
        grad_logits = (self._probability(pooled) - labels) / len(labels)

        grad_max = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.weights
            * (activations > 0)
        )
        grad_filters = np.zeros_like(self.filters)
        for offset, grad_slice in enumerate(grad_filters):
            input_symbols = symbols[
                max_positions + offset, np.arange(len(activations))[:, None]
            ]
            np.add.at(grad_slice, (input_symbols, np.arange(n_filters)), grad_max)
        return ByteNetwork(
            grad_filters, grad_max.sum(axis=0), grad_logits @ pooled, grad_logits.sum()
        )

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        n_positions = CHUNK_BYTES - len(self.filters) + 1
        responses = self.filters[0].take(symbols[:n_positions], axis=0)
        for offset in range(1, len(self.filters)):
            responses += self.filters[offset].take(
                symbols[offset : offset + n_positions], axis=0
            )
        return responses

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((pooled * self.weights).sum(axis=1) + self.bias) / 2
        )


def train_network(
    texts: Sequence[str],
    labels: Sequence[int],
    config: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a network on in-memory texts. With no training data, it scores every text as 0.5."""
    rng = np.random.default_rng(config.seed)
    shape = (config.filter_width, _VOCAB_SIZE, config.filters)
    zeros = [
        np.zeros(size, np.float32) for size in (config.filters, config.filters, ())
    ]
    network = ByteNetwork(rng.normal(0, 0.15, shape).astype(np.float32), *zeros)
    if not len(texts):
        return network
    chunks = Chunks(pa.array(texts, pa.large_string()))
    labels = np.asarray(labels)
    sample_weights = 1 / np.bincount(labels)[labels]
    optimizer = Adam(network, config.learning_rate, config.steps)
    for _ in range(config.steps):
        batch_indices = rng.choice(
            len(labels), config.texts_per_step, p=sample_weights / sample_weights.sum()
        )
        text_indices = np.repeat(batch_indices, config.chunks_per_text)
        symbols = chunks[
            chunks.firsts[text_indices] + rng.integers(chunks.counts[text_indices])
        ]
        optimizer.step(network.gradients(symbols, labels[batch_indices]))
    return network


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network to predict ``quality`` (0 or 1) from the ``text`` of labelled documents.

    IDs are sampled first, so only the sampled texts are transferred. Labels are dropped if they are
    null or invalid, have no matching document, or conflict for the same ``doc_id``. Rows are
    deduplicated, and null text is treated as empty.
    """
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(sample_hash, "doc_id").limit(config.max_examples)
    )
    examples = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    text_bytes = octet_length("text")
    sort_keys = [sample_hash, "doc_id", "text"]
    sample = (
        examples.filter(text_bytes <= config.max_bytes)
        .distinct()
        .orderBy(*sort_keys)
        .limit(config.max_examples)
        .withColumn("bytes_so_far", F.sum(text_bytes).over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= config.max_bytes)
        .select("doc_id", "text", "label")
    )
    rows = sorted(sample.collect())
    return train_network(
        [row["text"] for row in rows], [row["label"] for row in rows], config
    )


def with_quality_score(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from each row's full ``text``.

    Requires one scan and no shuffle. Null text is scored as empty, and identical texts get identical
    scores. Empty input returns no rows, and an existing ``score`` column is overwritten.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([[], *(network.score(batch["text"]) for batch in batches)])
        )

    configure_arrow_batch_size(docs.sparkSession)
    score = arrow_udf(score_texts, "double")(null_to_empty("text"))
    return unpack_columns(
        docs.select(pack_columns(docs), score.alias("score")), "score"
    )
