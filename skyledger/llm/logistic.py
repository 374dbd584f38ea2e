"""Logistic regression on a small sparse sample."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 40
_STEP_SIZES = (1, 1 / 2, 1 / 4, 1 / 16, 0)


class SparseMatrix(NamedTuple):
    """Sparse matrix in COO format. The last row and column must each have a non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: SparseMatrix, positives: np.ndarray, totals: np.ndarray, l2: float
) -> np.ndarray:
    """Fit coefficients with a truncated Newton method. Each row represents ``totals`` examples."""

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + l2 * weights @ weights / 2
        )

    def hessian_vector_product(
        curvatures: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        return (
            features.transposed_times(curvatures * features.times(vector)) + l2 * vector
        )

    weights = np.zeros(features.column.max() + 1)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        neg_gradient = (
            features.transposed_times(positives - totals * probs) - l2 * weights
        )
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, totals * probs * (1 - probs)), neg_gradient
        )
        weights = min(
            (weights + step_size * step for step_size in _STEP_SIZES), key=loss
        )
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) < 1e-12:
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
