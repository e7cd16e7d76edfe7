"""A linear-chain conditional random field over integer feature ids (Lafferty et al., 2001).

Both training and decoding split a long sequence into chunks and process them as one batch, which
keeps the computation vectorised in NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from meterline.llm.optimizer import Adam

# The tag assumed before and after every sequence, also used to pad the last chunk.
OUTSIDE_TAG = 0
# A score low enough to rule a tag out.
FORBIDDEN_SCORE = -1e4
_TRAINING_SEQUENCE_LENGTH = 64


class Crf(NamedTuple):
    """CRF model with emission weights per (feature, tag) and transition scores per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        tags: np.ndarray,
        shape: tuple[int, int],
        steps: int = 60,
        l2_penalty: float = 0.3,
    ) -> Crf:
        """Fit the model by maximising the log-likelihood of the tags with L2 regularisation.

        ``features`` holds one array of feature ids per template, each with an entry for every
        token. ``shape`` is ``(n_features, n_tags)``.
        """
        n_tags = shape[1]
        crf = cls(np.zeros(shape, np.float32), np.zeros((n_tags, n_tags)))
        one_hot = np.eye(n_tags)[tags]
        gold_chunks = _batch_emissions(
            np.where(one_hot > 0, 0.0, FORBIDDEN_SCORE), _TRAINING_SEQUENCE_LENGTH
        )
        _, gold_counts = crf._marginals(gold_chunks)
        optimizer = Adam(crf, learning_rate=0.4, steps=steps)
        for _ in range(steps):
            marginals, expected_counts = crf._marginals(
                _batch_emissions(crf.emissions(features), _TRAINING_SEQUENCE_LENGTH)
            )
            errors = (
                marginals.transpose(1, 2, 0).reshape(n_tags, -1)[:, : len(tags)]
                - one_hot.T
            )
            weight_grad = l2_penalty * crf.weights
            for tag, error in enumerate(np.ascontiguousarray(errors)):
                for feature_ids in features:
                    weight_grad[:, tag] += np.bincount(feature_ids, error, shape[0])
            optimizer.step(
                [
                    weight_grad,
                    expected_counts - gold_counts + l2_penalty * crf.transitions,
                ]
            )
        return crf

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag by summing the token's feature weights."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def viterbi(self, emissions: np.ndarray) -> np.ndarray:
        """Return the exact highest-scoring tag path for the whole sequence.

        First computes each chunk's best score for every (preceding tag, final tag) pair. A short
        Viterbi pass over the chunks then picks the boundary tags, and a last pass decodes each one.
        """
        chunks = _batch_emissions(emissions, math.isqrt(len(emissions) // 4) + 1)
        transitions = self.transitions[:, :, None]
        chunk_scores = transitions + chunks[0]
        for scores in chunks[1:]:
            chunk_scores = (chunk_scores[:, :, None] + transitions).max(axis=1) + scores
        initial_scores = np.where(
            np.arange(len(transitions)) == OUTSIDE_TAG, 0.0, -np.inf
        )
        boundary_tags = _viterbi_decode(
            initial_scores[:, None],
            chunk_scores.transpose(2, 0, 1)[..., None],
            [OUTSIDE_TAG],
        )
        chunk_initial_scores = np.where(
            np.arange(len(transitions))[:, None] == boundary_tags[:-1, 0], 0.0, -np.inf
        )
        tags = _viterbi_decode(
            chunk_initial_scores, transitions + chunks[:, None], boundary_tags[1:, 0]
        )
        return tags[1:].T.ravel()[: len(emissions)]

    def _marginals(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get per-position tag marginals and expected transition counts."""
        exp_emissions = np.exp(chunks - chunks.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        for pos in range(len(exp_emissions)):
            if pos:
                forward[pos] *= exp_transitions.T @ forward[pos - 1]
            scale = forward[pos].sum(axis=0)
            forward[pos] /= scale
            exp_emissions[pos] /= scale
        expected_counts = np.zeros_like(exp_transitions)
        for pos in range(len(exp_emissions) - 1, 0, -1):
            weighted_backward = exp_emissions[pos] * backward[pos]
            backward[pos - 1] = exp_transitions @ weighted_backward
            expected_counts += exp_transitions * (
                forward[pos - 1] @ weighted_backward.T
            )
        return forward * backward, expected_counts


def _batch_emissions(emissions: np.ndarray, chunk_length: int) -> np.ndarray:
    """Reshape emissions to (position, tag, chunk), padding with at least one ``OUTSIDE_TAG``."""
    n_tokens, n_tags = emissions.shape
    padded = np.full(
        ((n_tokens // chunk_length + 1) * chunk_length, n_tags), FORBIDDEN_SCORE
    )
    padded[:n_tokens] = emissions
    padded[n_tokens:, OUTSIDE_TAG] = 0
    return np.ascontiguousarray(
        padded.reshape(-1, chunk_length, n_tags).transpose(1, 2, 0)
    )


def _viterbi_decode(
    initial_scores: np.ndarray, scores: np.ndarray, final_tags: Sequence[int]
) -> np.ndarray:
    """Decode (position, previous tag, next tag, sequence) scores into (position, sequence) tags."""
    best_scores = [initial_scores]
    for step_scores in scores:
        best_scores.append((best_scores[-1][:, None] + step_scores).max(axis=0))
    seq_indices = np.arange(len(final_tags))
    tags = np.empty((len(scores) + 1, len(final_tags)), np.intp)
    tags[-1] = final_tags
    for pos in reversed(range(len(scores))):
        tags[pos] = (
            best_scores[pos] + scores[pos][:, tags[pos + 1], seq_indices]
        ).argmax(axis=0)
    return tags
