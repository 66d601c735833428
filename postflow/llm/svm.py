"""A linear support vector machine on binary features scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012), and the solver follows Hsieh
et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008). Each example is an
array of the indices of its nonzero features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NbSvm:
    """A linear model on binary features that are scaled by ``ratios`` and L2-normalized.

    The ``weights`` already include the ratios, so scoring only needs to sum them.
    """

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        penalty: float,
    ) -> "NbSvm":
        """Fit on boolean ``labels``. ``penalty`` (C) weights the hinge loss against the norm."""
        ratios = log_count_ratios(examples, labels, n_features)
        weights, intercept = dual_coordinate_descent(examples, labels, ratios, penalty)
        return cls(ratios.astype(np.float32), weights.astype(np.float32), intercept)

    def margins(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        """Return each example's decision value, which is the intercept if it has no features."""
        sums = np.array(
            [self.weights.take(features).sum(dtype=float) for features in examples]
        )
        return sums * _l2_scale_factors(examples, self.ratios) + self.intercept


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positives versus negatives.

    Features that occur in no example carry no information and get 0.
    """
    counts = np.zeros((2, n_features))
    for features, label in zip(examples, labels.tolist()):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    log_negative, log_positive = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios = np.zeros(n_features)
    ratios[seen] = log_positive - log_negative
    return ratios


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Return the :class:`NbSvm` weights and intercept that minimize the hinge loss.

    Optimizes one example's dual variable at a time, and skips those stuck at a bound until the
    rest converge (shrinking). Stops when no projected gradient exceeds ``tolerance`` in a full
    pass over the examples. The intercept is the weight of an extra feature that is always 1.
    """
    weights = np.zeros(len(ratios))
    intercept = 0.0
    squared_ratios = ratios**2
    signs = np.where(labels, 1.0, -1.0).tolist()
    scales = _l2_scale_factors(examples, ratios).tolist()
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    all_rows = list(range(len(examples)))
    active = all_rows
    while True:
        max_gradient, next_active = 0.0, []
        for row in rng.permutation(active).tolist():
            features = examples[row]
            scale = scales[row]
            old_alpha = alphas[row]
            gradient = (
                signs[row] * (scale * float(weights.take(features).sum()) + intercept)
                - 1
            )
            if old_alpha == 0 and gradient > 0 or old_alpha == penalty and gradient < 0:
                continue
            next_active.append(row)
            max_gradient = max(max_gradient, abs(gradient))
            squared_norm = 2 if scale else 1
            alphas[row] = min(max(old_alpha - gradient / squared_norm, 0.0), penalty)
            delta = (alphas[row] - old_alpha) * signs[row]
            weights[features] += delta * scale * squared_ratios.take(features)
            intercept += delta
        if max_gradient <= tolerance and len(active) == len(examples):
            return weights, intercept
        active = next_active if max_gradient > tolerance else all_rows


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to log odds, using Platt scaling.

    Weak regularization towards a slope of 1 keeps the fit defined for few examples or one class.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior, reg_strength = np.array([1.0, 0.0]), 0.01

    def loss(params: np.ndarray) -> float:
        log_odds = inputs @ params
        log_loss = (np.logaddexp(0, log_odds) - targets * log_odds).sum()
        return log_loss + reg_strength * ((params - prior) ** 2).sum() / 2

    params, improvement = prior, math.inf
    while improvement > 1e-9:
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + reg_strength * (params - prior)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + reg_strength * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while (improvement := loss(params) - loss(params - step)) < 0:
            step /= 2
        params = params - step
    return float(params[0]), float(params[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _l2_scale_factors(examples: Sequence[np.ndarray], ratios: np.ndarray) -> np.ndarray:
    """Return the inverse L2 norm of each example's ratios, or 0 if they are all 0."""
    norms = np.array(
        [np.linalg.norm(ratios.take(features)) for features in examples], float
    )
    return np.divide(1, norms, out=np.zeros(len(norms)), where=norms > 0)
