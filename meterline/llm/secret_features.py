"""Tokenization and per-token shape, context and file type features for the secret tagger."""

from __future__ import annotations

import string

import numpy as np

# A categorical feature: a zero-based value per token, and the feature's cardinality.
Feature = tuple[np.ndarray, int]

# A token is a run of ASCII letters and digits, a run of non-ASCII characters, or a single
# punctuation mark or newline. Other whitespace only separates tokens.
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN, _MARK = (1 << bit for bit in range(6))
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT

# Lookback in tokens. This many boundary tokens separate texts so context cannot leak between them.
_CONTEXT_RADIUS = 4
# This byte never occurs in UTF-8.
_BOUNDARY_BYTE = 0xFF

_LENGTH_BINS = [2, 4, 6, 8, 12, 16, 20, 28, 40]
_CHANGE_BINS = [2, 3, 5, 9]
_RATIO_BINS = [0.02, 0.08]
_PUNCTUATION_RATIO_BINS = [0.25, 0.5]


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _MARK, np.uint8)
    byte_classes[0x80:_BOUNDARY_BYTE] = _FOREIGN
    for chars, byte_class in (
        (" \t\r\v\f", 0),
        (string.digits, _DIGIT),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
    ):
        byte_classes[list(chars.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes().tobytes()
_IS_KEY_PUNCTUATION = np.isin(np.arange(256), list(b"-_+/."))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens:
    """A batch of texts as one token sequence, with boundary tokens around each text."""

    def __init__(self, texts: list[str]) -> None:
        encoded = [text.encode() for text in texts]
        separator = bytes([_BOUNDARY_BYTE] * _CONTEXT_RADIUS)
        joined = separator.join([b"", *encoded, b" " * 8])
        self._data = np.frombuffer(joined, np.uint8)
        sizes = np.array([len(text) + _CONTEXT_RADIUS for text in encoded], np.int64)
        self._text_starts = np.cumsum(sizes) - sizes + _CONTEXT_RADIUS

        self._kinds = byte_classes = np.frombuffer(
            joined.translate(_BYTE_CLASSES), np.uint8
        )
        coarse_classes = (byte_classes & (_FOREIGN | _MARK)) | (
            (byte_classes & _ALPHANUMERIC) > 0
        )
        is_token_break = np.r_[True, coarse_classes[1:] != coarse_classes[:-1]] | (
            coarse_classes == _MARK
        )
        self.starts = np.flatnonzero(is_token_break & (byte_classes > 0))
        self.ends = np.flatnonzero(is_token_break[1:] & (byte_classes[:-1] > 0)) + 1
        self.is_fence = self._data[self.starts] == _BOUNDARY_BYTE

        # Key each word by its first eight bytes, lowercased.
        byte_windows = np.ndarray(len(joined) - 7, "<u8", joined.lower(), strides=(1,))
        self.words = (
            byte_windows[self.starts]
            & _PREFIX_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map token start or end byte offsets to text indices and per-text code point offsets."""
        text_indices = np.searchsorted(self._text_starts, offsets, side="right") - 1
        continuation_bytes = np.flatnonzero((self._data & 0xC0) == 0x80)
        char_offsets, text_char_starts = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (offsets, self._text_starts[text_indices])
        )
        return text_indices, char_offsets - text_char_starts

    def features(self, vocabulary: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Return one array of feature indices per template, and the total number of features."""
        vocab_indices = np.searchsorted(vocabulary, self.words)
        in_vocab = np.append(vocabulary, np.uint64(0))[vocab_indices] == self.words
        word = np.where(in_vocab, vocab_indices, len(vocabulary)), len(vocabulary) + 1

        lengths = self.ends - self.starts
        class_masks = np.bitwise_or.reduceat(self._kinds, self.starts)
        classes = self._kinds & _ALPHANUMERIC
        is_change = (
            (classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0)
        )
        token_indices = (
            np.searchsorted(self.starts, np.flatnonzero(is_change), side="right") - 1
        )
        change_counts = np.bincount(token_indices, minlength=len(lengths))
        token_class = (
            np.minimum(class_masks, _FOREIGN + 1).astype(np.intp),
            _FOREIGN + 2,
        )
        length_bin = _bucketize(lengths, _LENGTH_BINS)
        change_bin = _bucketize(change_counts, _CHANGE_BINS)
        shape = _cross_features(_cross_features(token_class, length_bin), change_bin)

        # Contiguous tokens that could belong to one key form a run and share run-level features.
        is_adjacent = np.r_[False, self.starts[1:] == self.ends[:-1]]
        may_be_key = ((class_masks & _ALPHANUMERIC) > 0) | _IS_KEY_PUNCTUATION[
            self._data[self.starts]
        ]
        continues_run = is_adjacent & may_be_key & np.roll(may_be_key, 1)
        adjacency, run_position = (
            (2 * flags + np.roll(flags, -1), 4)
            for flags in (is_adjacent, continues_run)
        )
        run_offsets = np.flatnonzero(~continues_run)
        run_ids = np.cumsum(~continues_run) - 1
        run_length_bin = _bucketize(
            np.add.reduceat(lengths, run_offsets)[run_ids], _LENGTH_BINS
        )
        run_change_bin = _bucketize(
            np.add.reduceat(change_counts, run_offsets)[run_ids], _CHANGE_BINS
        )
        run_start = run_offsets[run_ids]

        word_adjacency = _cross_features(word, adjacency)
        templates = [
            shape,
            _cross_features(run_length_bin, run_change_bin),
            _cross_features(run_change_bin, run_position),
            _cross_features(self._file_kind(class_masks), run_change_bin),
            _cross_features(word, run_position),
            *[
                _shift_feature(_cross_features(token_class, adjacency), offset)
                for offset in (-1, 1)
            ],
            *[_shift_feature(word_adjacency, offset) for offset in (-1, 0, 1)],
            *[
                (word[0][run_start - lag], word[1])
                for lag in range(_CONTEXT_RADIUS + 1)
            ],
        ]
        features, feature_count = [], 0
        for values, cardinality in templates:
            features.append(values + feature_count)
            feature_count += cardinality
        return features, feature_count

    def _file_kind(self, class_masks: np.ndarray) -> Feature:
        """Bin each text's assignment and punctuation ratios to separate prose, config and code."""
        text_offsets = np.searchsorted(self.starts, self._text_starts - _CONTEXT_RADIUS)
        is_content = ~self.is_fence
        token_counts = np.maximum(np.add.reduceat(is_content, text_offsets), 1)
        is_assignment = (self.words == ord("=")) | (self.words == ord(":"))
        assignment_bins = np.digitize(
            np.add.reduceat(is_assignment, text_offsets) / token_counts, _RATIO_BINS
        )
        punct_counts = np.add.reduceat(
            is_content & (class_masks == _MARK), text_offsets
        )
        values, cardinality = _cross_features(
            (assignment_bins, len(_RATIO_BINS) + 1),
            (
                np.digitize(punct_counts / token_counts, _PUNCTUATION_RATIO_BINS),
                len(_PUNCTUATION_RATIO_BINS) + 1,
            ),
        )
        return (
            np.repeat(values, np.diff(np.r_[text_offsets, len(class_masks)])),
            cardinality,
        )


def _bucketize(values: np.ndarray, bins: list[int]) -> Feature:
    return (
        np.digitize(np.arange(bins[-1] + 1), bins).take(values, mode="clip"),
        len(bins) + 1,
    )


def _cross_features(first: Feature, second: Feature) -> Feature:
    return first[0] * second[1] + second[0], first[1] * second[1]


def _shift_feature(feature: Feature, offset: int) -> Feature:
    return np.roll(feature[0], -offset), feature[1]
