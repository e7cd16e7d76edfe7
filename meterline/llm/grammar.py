"""Re-Pair grammar compression of token IDs, with random access (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces
many pairs at once and resolves overlaps in favour of the more frequent pair, as sequential
replacement would. Each rule stores its expansion length, so any range can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meterline.llm.batches import concat_ranges

# Storing a rule costs three or four symbols, so replacing rarer pairs would not save space.
MIN_PAIR_COUNT = 5
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02
_SYMBOLS_PER_MARK = 256


class Grammar(NamedTuple):
    """A compressed symbol sequence and its production rules.

    Terminal symbol ``s`` maps to token ID ``alphabet[s]``. Nonterminals follow the terminals, in
    rule order: rule ``r`` produces ``left[r]`` then ``right[r]`` and expands to ``lengths[r]``
    tokens. ``marks`` holds the uncompressed offset of every 256th symbol in the sequence.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Build a grammar from token IDs. Symbols fit in 16 bits unless the alphabet is very large."""
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
        max_symbols = max(1 << 16, 2 * len(alphabet))
        left = right = np.empty(0, np.int32)
        lengths = np.ones(len(alphabet), np.int64)

        gain = 1.0
        while (
            gain >= MIN_GAIN
            and len(sequence) > MIN_PAIR_COUNT
            and len(lengths) < max_symbols
        ):
            positions, counts = _find_replaceable_pairs(
                sequence, len(lengths), max_symbols - len(lengths)
            )
            last_positions = positions[np.cumsum(counts) - 1]
            new_left = sequence[last_positions]
            new_right = sequence[last_positions + 1]
            sequence[positions] = np.repeat(
                np.arange(len(counts)) + len(lengths), counts
            )
            left = np.r_[left, new_left]
            right = np.r_[right, new_right]
            lengths = np.r_[lengths, lengths[new_left] + lengths[new_right]]
            gain = len(positions) / len(sequence)
            sequence = np.delete(sequence, positions + 1)

        symbol_lengths = lengths[sequence]
        seek_offsets = (np.cumsum(symbol_lengths) - symbol_lengths)[::_SYMBOLS_PER_MARK]
        arrays = alphabet, left, right, lengths[len(alphabet) :], seek_offsets, sequence
        return cls(
            *[
                array.astype(np.min_scalar_type(array.max(initial=0)))
                for array in arrays
            ]
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token IDs in ``[start, stop)``, expanding only rules that overlap the range."""
        ids = np.empty(stop - start, "<u4")
        if not len(ids):
            return ids
        n_terminals = len(self.alphabet)
        lengths = np.r_[np.ones(n_terminals, np.int64), self.lengths.astype(np.int64)]
        first_block, last_block = np.searchsorted(
            self.marks, [start, stop - 1], side="right"
        )
        symbols = self.sequence[
            (first_block - 1) * _SYMBOLS_PER_MARK : last_block * _SYMBOLS_PER_MARK
        ]
        symbols = symbols.astype(np.intp)
        symbol_lengths = lengths[symbols]
        positions = (
            np.cumsum(symbol_lengths)
            - symbol_lengths
            + (int(self.marks[first_block - 1]) - start)
        )
        while len(symbols):
            overlaps = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            terminal_indices = np.flatnonzero(overlaps & (symbols < n_terminals))
            ids[positions[terminal_indices]] = self.alphabet[symbols[terminal_indices]]
            nonterminal_indices = np.flatnonzero(overlaps & (symbols >= n_terminals))
            rules = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            symbols = np.r_[self.left[rules], self.right[rules]].astype(np.intp)
            positions = np.r_[positions, positions + lengths[symbols[: len(rules)]]]
        return ids


def _find_replaceable_pairs(
    sequence: np.ndarray, n_symbols: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping start positions of frequent pairs, grouped by pair, and pair counts."""
    pairs, positions = _sorted_pairs(sequence, n_symbols)
    boundaries = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1], True])
    counts = np.diff(boundaries)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
    positions = positions[concat_ranges(boundaries[frequent], counts[frequent])]
    ranks = np.repeat(np.arange(len(frequent), dtype=np.int32), counts[frequent])

    # A pair overlaps itself in a run of identical symbols; break the tie in favour of even positions.
    priorities = 2 * ranks + (positions & 1).astype(np.int32)
    priority_by_position = np.full(len(sequence) + 1, np.iinfo(np.int32).max, np.int32)
    priority_by_position[1:][positions] = priorities
    selected = np.flatnonzero(
        (priorities < priority_by_position[positions])
        & (priorities < priority_by_position[2:][positions])
    )
    positions = positions[selected]
    ranks = ranks[selected]
    counts = np.bincount(ranks, minlength=len(frequent))
    is_rule = counts >= MIN_PAIR_COUNT
    is_rule &= np.cumsum(is_rule) <= max_rules
    return positions[is_rule[ranks]], counts[is_rule]


def _sorted_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all adjacent pairs as sorted integer keys, along with their original positions."""
    pairs = np.multiply(sequence[:-1], n_symbols, dtype=np.int64)
    pairs += sequence[1:]
    position_bits = len(pairs).bit_length()
    if n_symbols**2 << position_bits > 2**63:
        positions = np.argsort(pairs, kind="stable")
        return pairs[positions], positions
    # Sorting with the positions packed into the low bits is several times faster than argsort.
    positions = np.arange(len(pairs))
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    np.bitwise_and(pairs, (1 << position_bits) - 1, out=positions)
    pairs >>= position_bits
    return pairs, positions
