"""The Adam optimiser (Kingma and Ba, ICLR 2015) over a flat weight vector with named views."""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8

# Added to gradients to keep the moving averages of unused weights out of the slow denormal range.
_FLOOR = 1e-15


def weight_count(shapes: Shapes) -> int:
    """Return the total number of elements in arrays of the given shapes."""
    return sum(map(math.prod, shapes.values()))


def named_views(flat: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split ``flat`` into named views of the given shapes, without copying."""
    views = {}
    for name, shape in shapes.items():
        views[name], flat = (
            flat[: math.prod(shape)].reshape(shape),
            flat[math.prod(shape) :],
        )
    return SimpleNamespace(**views)


class Adam:
    """Adam optimiser that updates ``weights`` in place, with learning rate ``rate``."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update."""
        self._steps += 1
        gradient = gradient + _FLOOR
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - _SQUARE_DECAY**self._steps) / (
            1 - _MEAN_DECAY**self._steps
        )
        self._weights -= (
            self._rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + _EPSILON)
        )
