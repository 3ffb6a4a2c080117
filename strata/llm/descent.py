"""Gradient descent for small classifiers trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    lasso: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and an L1 penalty applied by soft thresholding."""
    weights = initial_weights
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-8)
        )
        weights = weights - step_size * first_moment / (1 - _MOMENTUM**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step_size * lasso, 0)
    return weights
