"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector scores each example, and ordered thresholds divide the scores into grades.
The probability of exceeding the k-th grade is ``sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10

# With a very large number of features, some reach this chi-square value purely by chance.
_SIGNIFICANCE_THRESHOLD = 20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: row ``offsets``, feature indices and their values."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def scaled(self, scales: np.ndarray) -> "SparseRows":
        """Keep the features with a positive scale, reindex them, and scale their values."""
        selected = np.flatnonzero((scales > 0)[self.features])
        features = self.features[selected]
        new_indices = np.cumsum(scales > 0) - 1
        values = self.values[selected] * scales[features]
        return SparseRows(
            np.searchsorted(selected, self.offsets), new_indices[features], values
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(
            weights[self.features] * self.values, self.offsets[nonempty_rows]
        )
        return sums

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        products = np.repeat(vector, np.diff(self.offsets))
        products *= self.values
        return np.bincount(self.features, products, width)


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending ``grades``, the ``thresholds`` between adjacent grades, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade, with one row per score."""
        return -np.diff(_sigmoid(scores[:, None] - _pad_thresholds(self.thresholds)))


def fit_ordinal(
    rows: SparseRows, ratings: np.ndarray, width: int, penalty: float, iterations: int
) -> OrdinalModel:
    """Fit a model with ``width`` weights by maximum likelihood with a ridge ``penalty``.

    Only features that differ significantly between grades get a weight, and more discriminative
    features are regularized less. This lets a few informative words outweigh the many that only
    identify individual texts.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(width))
    scales = _compute_feature_relevance(rows, labels, width)
    rows, num_selected = rows.scaled(scales), np.count_nonzero(scales)

    def get_threshold_deltas(params: np.ndarray) -> np.ndarray:
        """Return the first threshold and the subsequent gaps, which softplus keeps positive."""
        return np.append(
            params[num_selected], np.logaddexp(0, params[num_selected + 1 :])
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_selected]
        bounds = _pad_thresholds(np.cumsum(get_threshold_deltas(params)))
        scores = rows.times(weights)
        lower = bounds[labels] - scores
        upper = bounds[labels + 1] - scores
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.sum(
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        )
        grad_lower = _sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = _sigmoid(upper) - 1 / gap_factor
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_deltas = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_deltas[1:] *= _sigmoid(params[num_selected + 1 :])
        grad_weights = penalty * weights - rows.transposed_times(
            grad_lower + grad_upper, num_selected
        )
        return loss + penalty / 2 * weights @ weights, np.append(
            grad_weights, grad_deltas
        )

    best_params = _minimize_lbfgs(
        loss_and_gradient, np.zeros(num_selected + len(grades) - 1), iterations
    )
    weights = scales.copy()
    weights[scales > 0] *= best_params[:num_selected]
    return OrdinalModel(grades, np.cumsum(get_threshold_deltas(best_params)), weights)


def _compute_feature_relevance(
    rows: SparseRows, labels: np.ndarray, width: int
) -> np.ndarray:
    """Return the square root of each feature's chance-corrected explained variance ratio by grade."""
    class_counts = np.bincount(labels)
    class_sums = np.array(
        [
            rows.transposed_times(1.0 * (labels == n), width)
            for n in range(len(class_counts))
        ]
    )
    mean_correction = class_sums.sum(axis=0) ** 2 / len(labels)
    total_sum_squares = (
        np.bincount(rows.features, np.square(rows.values), width) - mean_correction
    )
    explained_ratio = (
        (class_sums**2 / class_counts[:, None]).sum(axis=0) - mean_correction
    ) / np.maximum(total_sum_squares, 1e-6)
    return np.sqrt(
        np.clip(explained_ratio - min(_SIGNIFICANCE_THRESHOLD / len(labels), 0.5), 0, 1)
    )


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-8:
                return params
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    result *= curvature / (grad_diff @ grad_diff)
    for step, grad_diff, curvature in history:
        result += (alphas.pop() - grad_diff @ result / curvature) * step
    return result


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
