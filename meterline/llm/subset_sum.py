"""Subset-sum solver that chooses how many documents of each length are needed to meet a budget."""

from __future__ import annotations

import numpy as np

# Amounts of the budget reserved for dynamic programming, tried in increasing order as needed.
_KNAPSACK_RESERVES = (1 << 14, 1 << 18, 1 << 22)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive length to select for ``budget``.

    Most of a large budget is allocated proportionally, which preserves the length distribution.
    A bounded knapsack fills the remainder, retrying with a larger reserve if the fit is not exact.
    For budgets up to 2 ** 22 the total is the closest possible, with ties going to the lower one.
    For larger budgets the error is at most half the length of the longest document.
    """
    rng = np.random.default_rng(seed)
    for reserve in _KNAPSACK_RESERVES:
        base_counts = _allocate_proportionally(
            lengths, counts, max(0, budget - reserve), rng
        )
        remainder = budget - int(base_counts @ lengths)
        selected_counts = base_counts + _bounded_knapsack(
            lengths, counts - base_counts, remainder, rng
        )
        if selected_counts @ lengths == budget or budget <= reserve:
            break
    return selected_counts


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select an equal fraction of each length within budget, carrying rounding errors forward."""
    fraction = budget / max(1, int(counts @ lengths))
    selected_counts = np.zeros_like(counts)
    cumulative_target, allocated = 0.0, 0
    for index in np.argsort(-lengths).tolist():
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_target += fraction * length * count
        target_count = int((cumulative_target - allocated) / length + rng.random())
        selected_counts[index] = max(
            0, min(count, target_count, (budget - allocated) // length)
        )
        allocated += int(selected_counts[index]) * length
    return selected_counts


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the document counts whose total length is closest to the budget.

    Binary splitting groups each length into items of 1, 2, 4, ... documents, which can form any
    count. Items are shuffled so that stopping at the first exact fit does not favour any length.
    """
    # A total of twice the budget is no closer than selecting nothing, so the table can end there.
    table_size = 2 * budget + 1
    items = []
    for index, count in enumerate(
        np.minimum(counts, (table_size - 1) // lengths).tolist()
    ):
        size = 1
        while count:
            items.append((index, min(size, count)))
            count, size = max(0, count - size), size * 2

    reachable = np.zeros(table_size, bool)
    reachable[0] = True
    backpointers = np.zeros(table_size, np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[budget]:
            break
        index, size = items[item_index]
        weight = int(lengths[index]) * size
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        index, size = items[backpointers[total]]
        selected_counts[index] += size
        total -= lengths[index] * size
    return selected_counts
