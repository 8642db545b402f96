"""Numerical helpers for model training."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters, self._rate = parameters, rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)
