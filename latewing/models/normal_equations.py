"""Compute ridge coefficients and scores for any set of folds from per-fold Gram matrices.

Small systems are solved directly. Large ones, such as those that one-hot encode thousands of
airports, are sparse and are solved by conjugate gradients to a residual tolerance. Both solvers
give the same coefficients.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from latewing.models.regressor import FOLD, TARGET, TrainingData
from latewing.operators import moments

# Correlation matrix eigenvalues below this fraction of the largest indicate collinearity.
_COLLINEAR = 1e-12

# Factorization holds about ten matrices in memory, each taking 18 MB at this width.
_MAX_FACTORED_WIDTH = 1536

_TOLERANCE = 1e-11
MAX_ITERATIONS = 20_000

# Layout: the intercept, one coefficient per feature, then one per one-hot indicator.
Weights = np.ndarray


class NormalEquations:
    """Per-fold Gram matrices over the constant term, target, features and one-hot indicators."""

    def __init__(self, data: TrainingData):
        self._sums = moments.compute_sparse_moments(
            data.rows, [TARGET, *data.features], FOLD, data.slots, data.n_slots
        )
        self.folds = self._sums.groups
        _, _, variances = self._sums.margins(self.folds)
        # Indicators are penalized as if they were standardized.
        self._units = _reciprocal(np.sqrt(variances[1:]))
        self._units[: len(data.features)] = 1

    def solve(
        self, alphas: Sequence[float], without: int | None = None
    ) -> list[Weights]:
        """Fit weights for each of the ascending ``alphas``, holding out the fold ``without``."""
        folds = [fold for fold in self.folds if fold != without]
        n, means, variances = self._sums.margins(folds)
        scales = np.where(variances[1:] > 0, self._units, 0.0)
        norms = np.sqrt(n * variances[1:]) * scales
        if not variances[0] > 0:
            coefs = np.zeros((len(alphas), len(scales)))
        elif self._is_narrow(alphas):
            scatter = self._sums.dense(folds).scatter
            coefs = _solve_directly(
                scatter * np.outer(*2 * [np.r_[1, scales]]), norms, alphas
            )
        else:
            gram_matvec = self._sums.multiplier(folds)

            def scatter_matvec(target_coef: float, coef: np.ndarray) -> np.ndarray:
                vector = np.r_[target_coef, coef * scales]
                return gram_matvec(np.r_[-means @ vector, vector])[2:] * scales

            rhs = scatter_matvec(1, np.zeros(len(scales)))
            coefs = _solve_iteratively(
                lambda coef: scatter_matvec(0, coef), rhs, norms, alphas
            )
        return [np.r_[means[0] - means[1:] @ coef, coef] for coef in coefs * scales]

    def r_squared(
        self, weight_sets: Sequence[Weights], folds: Sequence[int]
    ) -> list[float | None]:
        """Return each weight vector's R-squared on ``folds``, or None if the target is constant."""
        n, _, variances = self._sums.margins(folds)
        if not variances[0] > 0:
            return [None] * len(weight_sets)
        residual_coefs = np.array(
            [np.r_[-weights[0], 1, -weights[1:]] for weights in weight_sets]
        )
        sse = (residual_coefs * self._sums.times(folds, residual_coefs)).sum(axis=1)
        return (1 - sse / (n * variances[0])).tolist()

    def _is_narrow(self, alphas: Sequence[float]) -> bool:
        """Return whether the system is small enough for the direct solver.

        An unregularized fit must determine the rank, which justifies a higher size limit.
        """
        size = self._sums.size
        return size <= moments.MAX_WIDTH and (
            size <= _MAX_FACTORED_WIDTH or not alphas[0] > 0
        )


def _solve_directly(
    scatter: np.ndarray, norms: np.ndarray, alphas: Sequence[float]
) -> np.ndarray:
    """Solve the ridge system for each alpha by eigendecomposition and SVD.

    The rank comes from the correlation matrix, so it is independent of feature scale. The retained
    subspace is factored in the original units, where the penalty and minimum-norm criterion apply.
    """
    inv_norms = _reciprocal(norms)
    eigvals, eigvecs = np.linalg.eigh(scatter[1:, 1:] * np.outer(inv_norms, inv_norms))
    rank_mask = eigvals > _COLLINEAR * eigvals.max()
    sqrt_eigvals = np.sqrt(eigvals[rank_mask])
    eigvecs = eigvecs[:, rank_mask]
    u, singular_values, vt = np.linalg.svd(
        norms[:, None] * eigvecs * sqrt_eigvals, False
    )
    projected_target = vt @ (eigvecs.T @ (scatter[0, 1:] * inv_norms) / sqrt_eigvals)
    return (
        singular_values * projected_target / np.add.outer(alphas, singular_values**2)
    ) @ u.T


def _solve_iteratively(
    scatter_matvec: Callable,
    rhs: np.ndarray,
    norms: np.ndarray,
    alphas: Sequence[float],
) -> np.ndarray:
    """Solve for all alphas at once with multi-shift conjugate gradients (Jegerlehner, 1996).

    Systems that differ by a multiple of the identity have collinear residuals, so the matrix-vector
    products for the smallest alpha are reused for the others, which converge sooner.
    """
    shifts = np.subtract(alphas, alphas[0])
    inv_norms = _reciprocal(norms)
    tolerance = _TOLERANCE * np.linalg.norm(rhs * inv_norms)
    coefs = np.zeros((len(alphas), len(rhs)))
    directions = np.tile(rhs, (len(alphas), 1))
    residual, step, beta = rhs, 1.0, 0.0
    residual_scales = np.ones(len(alphas))
    decay = np.ones(len(alphas))
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual * inv_norms) <= tolerance:
            return coefs
        product = scatter_matvec(directions[0]) + alphas[0] * directions[0]
        residual_norm_sq = residual @ residual
        prev_step = step
        step = residual_norm_sq / (directions[0] @ product)
        decay = 1 / (1 + step * shifts + step * beta / prev_step * (1 - decay))
        residual_scales *= decay
        coefs += (step * decay)[:, None] * directions
        residual = residual - step * product
        beta = residual @ residual / residual_norm_sq
        directions = (
            np.outer(residual_scales, residual)
            + (beta * decay**2)[:, None] * directions
        )
    raise ArithmeticError(
        f"The ridge weights did not converge in {MAX_ITERATIONS} iterations."
    )


def _reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)
