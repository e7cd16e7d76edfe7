"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""

    def __init__(
        self, params: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._rates = np.linspace(learning_rate, 0, steps, endpoint=False)
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter array in place."""
        step_size = self._rates[self._done]
        self._done += 1
        step_size *= np.sqrt(1 - _SQUARE_DECAY**self._done) / (
            1 - _MEAN_DECAY**self._done
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
