"""Estimate the accuracy of labelling rules from their agreement, without ground truth.

Implements the two-class Dawid-Skene (1979) model: each rule has its own accuracy conditional on
the document's true class. Abstentions are treated as uninformative.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, get, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Initial estimates. Clean text rarely triggers a rule, and each rule detects only some defects.
_START_SHARE = 0.8
_START_ON_GOOD = 0.98
_START_ON_BAD = 0.5
# Pseudo-count given to the initial estimates, which stabilises the fit on a small corpus.
_PRIOR_DOCUMENTS = 10
# Clip rates so a rule cannot reach near-perfect accuracy on a large corpus and override all others.
_MAX_RATE = 0.99
_MAX_STEPS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's per-class accuracy."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on document counts per vote pattern."""
        model = cls(_START_SHARE, [_START_ON_GOOD] * n_rules, [_START_ON_BAD] * n_rules)
        sorted_patterns = sorted(pattern_counts.items())
        for _ in range(_MAX_STEPS):
            previous_model = model
            model = model._improved(sorted_patterns)
            if math.dist(previous_model._values(), model._values()) < _TOLERANCE:
                break
        return model

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds that a document is good.

        A rule that performs no better than chance contributes zero; its vote is never inverted.
        """
        sensitivity = self.on_good[rule_index]
        specificity = self.on_bad[rule_index]
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule_index in range(len(self.on_good)):
            evidence_by_vote = [
                self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)
            ]
            log_odds += get(lit(evidence_by_vote), votes[rule_index] - BAD)
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _values(self) -> list[float]:
        return [self.good_share, *self.on_good, *self.on_bad]

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> LabelModel:
        rule_indices = range(len(self.on_good))
        class_counts = {GOOD: 0.0, BAD: 0.0}
        vote_counts: dict[tuple[int, int, int], float] = defaultdict(float)
        for votes, count in pattern_counts:
            log_odds = self._prior_log_odds() + sum(
                map(self.evidence, rule_indices, votes)
            )
            for label in class_counts:
                expected_count = count / (1 + math.exp(-label * log_odds))
                class_counts[label] += expected_count
                for rule_index, vote in enumerate(votes):
                    vote_counts[rule_index, label, vote] += expected_count

        def estimate_accuracies(label: int, prior: float) -> list[float]:
            return [
                _smoothed_rate(
                    vote_counts[r, label, label], vote_counts[r, label, -label], prior
                )
                for r in rule_indices
            ]

        return LabelModel(
            _smoothed_rate(class_counts[GOOD], class_counts[BAD], _START_SHARE),
            estimate_accuracies(GOOD, _START_ON_GOOD),
            estimate_accuracies(BAD, _START_ON_BAD),
        )


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    rate = (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )
    return min(max(rate, 1 - _MAX_RATE), _MAX_RATE)
