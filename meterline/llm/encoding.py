"""Encoding texts with a tokenizer of the ``tokenizers`` library, inside a task."""

from __future__ import annotations

import json
import os
import re
from itertools import chain, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterline.llm.batches import utf8_bytes_and_offsets, concat_ranges

# The bytes with which a Unicode white-space character can begin in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_REMEMBERED_WORDS = 650_000
_WORDS_PER_CALL = 256
# An added token that no cut can fall into: visible ASCII without a comma or full stop.
_UNCUT_TOKEN = r"[!-+\-/-~]+"


def create_encoder(definition: str) -> TextEncoder:
    """The fastest encoder that gives exactly the ids of the tokenizer defined by this JSON."""
    parts = json.loads(definition)
    splitter = parts.get("pre_tokenizer") or {}
    model = parts["model"]
    is_plain_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not parts.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            re.fullmatch(_UNCUT_TOKEN, token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in parts["added_tokens"]
        )
    )
    return (WordEncoder if is_plain_byte_level else TextEncoder)(definition)


class TextEncoder:
    """Hands each whole text to the tokenizer, without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        # A task has one core, so the library must not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of never-null texts, end to end, and where those of each text end."""
        return self._tokenize(texts.to_pylist())

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ends = np.cumsum(list(map(len, ids)), dtype=np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32), ends


class WordEncoder(TextEncoder):
    """Asks a byte-level BPE tokenizer about each distinct word only once.

    Such a tokenizer always starts anew at the last white space before a word, and at punctuation
    after a letter. Texts can therefore be cut there, and the pieces encoded in any order and
    remembered, without changing an id.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(ord(token.content[0]) for token in added)]
        ] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._entries) > _MAX_REMEMBERED_WORDS:
            self._forget()
        data, offsets = utf8_bytes_and_offsets(texts)
        is_cut = self._cuts(data, offsets)
        is_cut[offsets] = True
        is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        is_cut[1:-1] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        cuts = np.flatnonzero(is_cut)
        buffers = map(pa.py_buffer, (cuts, data))
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *buffers
        ).dictionary_encode()

        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        entries = np.fromiter(map(self._entries.get, distinct, repeat(-1)), np.int64)
        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._entries) + np.arange(len(unknown))
        self._entries.update(zip(distinct[unknown], count(len(self._entries))))
        self._learn(pieces.dictionary.take(unknown))

        words = pieces.indices.to_numpy()
        starts = self._offsets[entries]
        ends = self._offsets[entries + 1]
        counts = (ends - starts)[words]
        before = np.r_[0, np.cumsum(counts)]
        return (
            self._ids[concat_ranges(starts[words], counts)],
            before[np.searchsorted(cuts, offsets[1:])],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per byte, and for the end: is it a space or line break before a word of the same text?"""
        is_cut = np.zeros(len(data) + 1, bool)
        is_gap = (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        is_cut[: len(is_gap)] = is_gap & self._begins_word[data[1:]]
        is_cut[offsets - 1] = False
        return is_cut

    def _learn(self, words: pa.Array) -> None:
        """Encode new pieces many to a call, and tell their ids apart by the tokens' lengths."""
        data, offsets = utf8_bytes_and_offsets(words)
        may_follow = self._cuts(data, offsets)[offsets]
        may_follow[::_WORDS_PER_CALL] = False
        calls = pairwise(offsets[~may_follow].tolist())
        ids, _ = self._tokenize(
            [data[start:end].tobytes().decode() for start, end in calls]
        )
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], side="right"
        )
        self._offsets = np.r_[self._offsets, len(self._ids) + ends]
        self._ids = np.r_[self._ids, ids]

    def _forget(self) -> None:
        self._entries: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
