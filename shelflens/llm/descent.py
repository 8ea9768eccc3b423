"""Gradient descent optimizer for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    floor=-np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015), decaying the learning rate linearly from `rate` to 0.

    Weights are clipped to a minimum of `floor`.
    """
    weights = initial_weights.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - step / (steps + 1)) * direction, floor
        )
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
