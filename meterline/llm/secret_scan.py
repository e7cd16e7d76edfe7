"""Credential detection using regex patterns, plus a trained tagger for secrets they miss.

The tagger is a conditional random field (CRF) that assigns each token a BIO tag: beginning,
inside or outside of a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from meterline.llm.batches import configure_arrow_batch_size, rebatch_by_size
from meterline.llm.carrying import pack_columns, unpack_columns
from meterline.llm.crf import OUTSIDE_TAG, FORBIDDEN_SCORE, Crf
from meterline.llm.secret_features import Tokens
from meterline.llm.words import null_to_empty

OUTSIDE, BEGIN, INSIDE = OUTSIDE_TAG, 1, 2
TAGGED = "tagged"

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
PATTERN_KINDS = tuple(_PATTERNS)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_TEXT_BYTES_PER_BATCH = 256 << 10
# Maximum vocabulary size (most frequent words first) and minimum document frequency.
_MAX_WORDS, _MIN_EXAMPLES_PER_WORD = 255, 5


class Example(NamedTuple):
    """A text labelled with the start and end code point offsets of each secret."""

    text: str
    secrets: Sequence[tuple[int, int]]


class SecretTagger(NamedTuple):
    """A CRF sequence tagger and the vocabulary used to build its features."""

    vocabulary: np.ndarray
    crf: Crf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> SecretTagger:
        """Train on labelled texts, e.g. reviewed findings or ``build_training_examples`` output."""
        if not examples:
            raise ValueError("a tagger needs at least one example")
        tokens = Tokens([example.text for example in examples])
        content_indices = np.flatnonzero(~tokens.is_fence)
        text_indices, char_offsets = tokens.locate(tokens.starts[content_indices])
        boundaries = np.searchsorted(text_indices, np.arange(len(examples) + 1))
        tags = np.full(len(tokens.starts), OUTSIDE)
        for example, first, stop in zip(examples, boundaries, boundaries[1:]):
            for span in example.secrets:
                start, end = first + np.searchsorted(char_offsets[first:stop], span)
                tags[content_indices[start:end]] = INSIDE
                tags[content_indices[start:end][:1]] = BEGIN

        word_text_pairs = np.unique(
            np.stack([tokens.words[content_indices], text_indices.astype(np.uint64)]),
            axis=1,
        )
        words, doc_freqs = np.unique(word_text_pairs[0], return_counts=True)
        top_indices = np.argsort(-doc_freqs, kind="stable")[:_MAX_WORDS]
        vocabulary = np.sort(
            words[top_indices[doc_freqs[top_indices] >= _MIN_EXAMPLES_PER_WORD]]
        )
        features, feature_count = tokens.features(vocabulary)
        return cls(vocabulary, Crf.fit(features, tags, (feature_count, 3)))

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Return the text index, start and end of each secret found by Viterbi decoding."""
        tokens = Tokens(texts)
        emissions = self.crf.emissions(tokens.features(self.vocabulary)[0])
        emissions[tokens.is_fence, BEGIN:] = FORBIDDEN_SCORE
        tags = self.crf.viterbi(emissions)
        is_secret = tags != OUTSIDE
        continues_span = (tags == INSIDE) & np.roll(is_secret, 1)
        text_indices, starts = tokens.locate(tokens.starts[is_secret & ~continues_span])
        _, ends = tokens.locate(tokens.ends[is_secret & ~np.roll(continues_span, -1)])
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


def with_secret_spans(
    docs: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    The regexes match values of 8 or more characters assigned to a name such as ``password``
    (kind ``assign``), cloud access keys (``access``) and 32 or more hexadecimal digits (``hex``).
    Regex spans are always kept. Tagger spans (``tagged``) are added unless contained in a regex
    span. Offsets are zero-based, end-exclusive and in code points. Spans are sorted by start, then
    by kind in the order listed here.

    By default an ``assign`` span covers only the value, which is the part to redact. With
    ``whole_matches`` it covers the full match, from the name to the end of the value.

    Runs in one scan with no shuffle. Null or empty text has no secrets, identical texts get
    identical spans, and empty input gives empty output. An existing ``secrets`` column is replaced.
    """

    def scan_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
        )
        results = (
            _find_secret_spans(batch["text"].to_pylist(), tagger, whole_matches)
            for batch in batches
        )
        return pa.array([spans for batch in results for spans in batch], _SPANS_TYPE)

    configure_arrow_batch_size(docs.sparkSession)
    scan_udf = arrow_udf(
        scan_texts, "array<struct<kind: string, start: int, end: int>>"
    )
    scanned = docs.select(
        pack_columns(docs), scan_udf(null_to_empty("text")).alias("secrets")
    )
    return unpack_columns(scanned, "secrets")


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret with ``mask``, merging overlapping spans. Null text stays null."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        is_disjoint = span["start"] >= acc["end"]
        masked = when(is_disjoint, concat(acc["text"], gap, lit(mask))).otherwise(
            acc["text"]
        )
        return struct(
            masked.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(secrets, initial, redact_span, append_remainder)


def _find_secret_spans(
    texts: list[str], tagger: SecretTagger, whole_matches: bool
) -> list[list[tuple[str, int, int]]]:
    spans_by_text: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for kind, (pattern, min_length) in _PATTERNS.items():
        regex = re.compile(pattern)
        group_index = 0 if whole_matches else regex.groups
        for spans, text in zip(spans_by_text, texts):
            matches = (
                m for m in regex.finditer(text) if len(m[regex.groups]) >= min_length
            )
            spans += [(kind, *match.span(group_index)) for match in matches]
    for text_index, start, end in tagger.find(texts):
        spans_by_text[text_index].append((TAGGED, start, end))
    return [list(_drop_covered_tags(spans)) for spans in spans_by_text]


def _drop_covered_tags(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
