"""Positive-unlabelled (PU) learning of an additive logistic model.

Given the class ``prior`` (the fraction of unlabelled examples that are positive), the negative-class
risk is estimated as the risk on the unlabelled examples minus ``prior`` times that on the positives.
This estimator is unbiased, but a flexible model can drive it below zero, so the non-negative
estimator (Kiryo et al., 2017) clamps it.

The clamped risk is the maximum of the unbiased risk and its positive-class term. Under the logistic
loss both are convex in the weights, so the minimum is unique and independent of row order. Newton's
method converges in about ten passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# Spline knots and the clipping limit for each feature, in standard deviations from its mean.
# Both apply symmetrically on either side of the mean.
_KNOTS, _CLIP = np.array([0.0, 1.0, 2.0]), 5.0
_MIN_SPREAD = 0.01

# Weight decay, in units of the risk's sampling error, to avoid overfitting to sampling noise.
DECAY = 0.3

# Optimisation stops when the predicted decrease in risk falls below this tolerance.
_TOLERANCE = 1e-7
_MAX_PASSES = 50

_ROW_BATCH_SIZE = 1024

# Probability that a tail fraction's sampling error exceeds the bound used by `estimate_prior`.
_RISK = 0.1


class QuadraticApproximation(NamedTuple):
    """Second-order Taylor expansion of a function of the weights."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def after(self, step: np.ndarray) -> float:
        """Return the predicted value after taking ``step``."""
        return self.value + (self.gradient + self.curvature @ step / 2) @ step


@dataclass(frozen=True)
class Model:
    """Logistic model whose logit sums piecewise linear functions of the standardised features."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def undecided(cls, mean: np.ndarray, stddev: np.ndarray) -> Model:
        """Create a model with zero weights, which predicts 0.5 for any input."""
        return cls(
            mean, stddev + _MIN_SPREAD, np.zeros(2 * len(_KNOTS) * len(mean) + 1)
        )

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: hinge functions for each feature and knot, plus an intercept."""
        scaled = np.clip((features - self.center) / self.spread, -_CLIP, _CLIP)
        hinges = [
            np.maximum(side - knot, 0) for side in (scaled, -scaled) for knot in _KNOTS
        ]
        # A large intercept column needs only a small weight, so weight decay barely affects it.
        return np.column_stack([*hinges, np.full(len(features), 10.0)])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        logits = [
            self.inputs(batch) @ self.weights for batch in _split_into_batches(features)
        ]
        return _sigmoid(np.concatenate(logits))

    def summed_loss(self, features: np.ndarray, label: int = 0) -> np.ndarray:
        """Return the total logistic loss for ``label``, its gradient and Hessian as a flat array."""
        return sum(
            self._slice_loss(batch, label) for batch in _split_into_batches(features)
        )

    def _slice_loss(self, features: np.ndarray, label: int) -> np.ndarray:
        inputs = self.inputs(features)
        logits = inputs @ self.weights
        probs = _sigmoid(logits)
        loss = (np.logaddexp(0, logits) - label * logits).sum()
        weighted = inputs * np.sqrt(probs * (1 - probs))[:, None]
        return np.concatenate(
            [[loss], (probs - label) @ inputs, (weighted.T @ weighted).ravel()]
        )


def fit(
    start: Model,
    positives: np.ndarray,
    unlabelled_loss: Callable[[Model], np.ndarray],
    prior: float,
) -> Model:
    """Minimise the non-negative risk with weight decay.

    Args:
        start: Initial model, providing the feature scaling and starting weights.
        positives: Feature matrix of the positive examples.
        unlabelled_loss: Returns a model's ``summed_loss`` averaged over all unlabelled rows. Each
            call is one pass over the data.
        prior: Fraction of unlabelled examples that are positive.
    """
    num_weights = len(start.weights)
    decay = DECAY / math.sqrt(len(positives))

    def compute_risks(model: Model) -> list[QuadraticApproximation]:
        """Return the positive-class risk and the unbiased risk, each including the L2 penalty."""
        loss_as_negative, loss_as_positive = (
            prior / len(positives) * model.summed_loss(positives, label)
            for label in (0, 1)
        )
        weights = model.weights
        penalty = decay * np.concatenate(
            [[weights @ weights / 2], weights, np.eye(num_weights).ravel()]
        )
        flat_risks = (
            loss_as_positive + penalty + negative_risk
            for negative_risk in (0, unlabelled_loss(model) - loss_as_negative)
        )
        return [
            QuadraticApproximation(
                f[0],
                f[1 : num_weights + 1],
                f[num_weights + 1 :].reshape(num_weights, num_weights),
            )
            for f in flat_risks
        ]

    best_model = start
    best_risk = math.inf
    step = np.zeros(num_weights)
    for _ in range(_MAX_PASSES):
        candidate = replace(best_model, weights=best_model.weights + step)
        approximations = compute_risks(candidate)
        risk = max(approx.value for approx in approximations)
        next_step, predicted_risk = _newton_step(*approximations)
        # A step along the non-smooth boundary can raise the risk temporarily and still converge.
        is_converging = (
            predicted_risk <= best_risk
            and np.linalg.norm(next_step) <= np.linalg.norm(step) / 2
        )
        if risk > best_risk and not is_converging:
            step = step / 2
            continue
        best_model = candidate
        best_risk = risk
        step = next_step
        if risk - predicted_risk < _TOLERANCE:
            break
    return best_model


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the class prior from score histograms, ordered from the lowest bin.

    Above a threshold that almost no negatives reach, the unlabelled tail fraction equals the prior
    times the positive tail fraction. The threshold with the lowest upper confidence bound on that
    ratio is used (best-bin estimation; Garg et al., NeurIPS 2021).
    """
    histograms = positive_counts, unlabelled_counts
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _RISK) / (2 * counts.sum())) for counts in histograms
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def _newton_step(
    positive_risk: QuadraticApproximation, unbiased_risk: QuadraticApproximation
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two approximations, and that minimum.

    This is the Newton step for a convex combination of the two, with the mixing coefficient found
    by bisection.
    """
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        combined = QuadraticApproximation(
            *(
                a + alpha * (b - a)
                for a, b in zip(positive_risk, unbiased_risk, strict=True)
            )
        )
        step = -np.linalg.solve(combined.curvature, combined.gradient)
        predicted_risks = positive_risk.after(step), unbiased_risk.after(step)
        low, high = (
            (alpha, high) if predicted_risks[1] > predicted_risks[0] else (low, alpha)
        )
    return step, max(predicted_risks)


def _split_into_batches(features: np.ndarray) -> list[np.ndarray]:
    """Batch rows to limit memory use, as the design matrix is much larger than the features."""
    return np.array_split(features, len(features) // _ROW_BATCH_SIZE + 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
