"""Numerical helpers for fitting small models."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `params` in place."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.05 * (gradient**2 - self._square)
        gradient_rms = np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-8
        self._values -= (
            learning_rate * self._mean / (1 - 0.8**self._steps) / gradient_rms
        )
