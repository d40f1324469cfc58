"""Logistic regression on a small sparse sample, using the Newton conjugate gradient method."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit(
    x: SparseRows, y: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize the sample-weighted log loss plus an L2 penalty."""

    def loss(weights: np.ndarray) -> float:
        logits = x.times(weights)
        return (
            sample_weight @ (np.logaddexp(0, logits) - y * logits)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(_MAX_STEPS):
        p = sigmoid(x.times(weights))
        grad, curvature = x.column_sums(
            sample_weight * (p - y)
        ) + penalty * weights, sample_weight * p * (1 - p)
        step = _solve_approximately(
            lambda v: x.column_sums(curvature * x.times(v)) + penalty * v, grad
        )
        if grad @ step < _TOLERANCE:
            return weights - step
        while loss(weights - step) > loss(weights) - grad @ step / 100:
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"The weights did not converge in {_MAX_STEPS} steps.")


def _solve_approximately(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(2 * len(rhs)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
