"""Shared numerical utilities for trained models."""

from __future__ import annotations

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - _SQUARE_DECAY**self._steps)) + 1e-8
        self._weights -= (
            self._learning_rate
            / (1 - _MEAN_DECAY**self._steps)
            * self._mean
            / denominator
        )
