"""Least squares, ridge and lasso solvers based on the means and covariances of the features and label.

The same method is used for any feature count: conjugate gradients on the sparse covariances, to a residual tolerance.
The preconditioner exactly inverts the *core* (highest-variance) features' block, so a narrow matrix needs one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np

from fareloom.models.product_sums import SparseEntries, DistributedSparseEntries

CORE_FEATURES = 512
MAX_ITERATIONS = 20_000
# A linear solve has converged once its relative residual falls to this value.
RESIDUAL_TOLERANCE = 1e-13
# A lasso fit stops once its duality gap, relative to the label variance, falls to this value.
LASSO_TOLERANCE = 1e-9
# Least squares is solved by iterated ridge regression with this alpha, each step fitting the remaining residual.
_VANISHING_ALPHA, _REFINEMENTS = 0.001, 8
# Minimum penalty on the mean squared error; anything smaller is dominated by rounding error in the covariances.
_MIN_PENALTY = 1e-13

Operator = Callable[[np.ndarray], np.ndarray]


class Moments:
    """First and second moments of a dataset, derived from its cross-product sums."""

    def __init__(
        self, cells: SparseEntries | DistributedSparseEntries, feature_count: int
    ):
        label_index = feature_count
        dim = feature_count + 2

        def sum_by_row(predicate: Callable[[SparseEntries], np.ndarray]) -> np.ndarray:
            return cells.where(predicate).add_up(
                lambda entries: (entries.row, entries.total), dim
            )

        sums = sum_by_row(lambda entries: entries.column == label_index + 1)
        self.size = round(sums[-1])
        means, mean_squares, label_cross_moments = (
            totals[:-1] / max(self.size, 1)
            for totals in (
                sums,
                sum_by_row(lambda entries: entries.column == entries.row),
                sum_by_row(lambda entries: entries.column == label_index),
            )
        )
        # For a constant column the subtraction leaves only rounding error, so treat its variance as zero.
        variances = np.where(
            mean_squares - means**2 > 1e-13 * mean_squares, mean_squares - means**2, 0.0
        )
        self.label_mean = float(means[-1])
        self.label_variance = float(variances[-1])
        self._means = means[:-1]
        self._varies = variances[:-1] > 0
        self._scale = np.sqrt(np.where(self._varies, variances[:-1], 1.0))
        self._target = (
            (label_cross_moments - means * self.label_mean)[:-1]
            * self._varies
            * bool(self.label_variance)
        )
        self._core = np.argsort(-variances[:-1], kind="stable")[
            : min(CORE_FEATURES, self._varies.sum())
        ]
        self._cells = cells.where(
            lambda entries: (entries.row < label_index) & (entries.column < label_index)
        )

    def intercept(self, weights: np.ndarray) -> float:
        return float(self.label_mean - self._means @ weights)

    def mean_squared_error(self, weights: np.ndarray, intercept: float) -> float:
        residual_variance = (
            self.label_variance
            + (self._covariance(weights) - 2 * self._target) @ weights
        )
        return float(
            max(residual_variance, 0.0) + (intercept - self.intercept(weights)) ** 2
        )

    def ridge(self, alpha: float) -> np.ndarray:
        """Return the ridge weights, or the minimum-norm least squares solution when alpha is 0.

        One-hot blocks are collinear. The solution has no component in the null space, so also penalising
        the core block's null space leaves it unchanged and keeps the system well conditioned.
        """
        core, (eigenvalues, eigenvectors) = self._core, self._core_spectrum
        null_basis, _ = np.linalg.qr(
            eigenvectors[:, eigenvalues == 0] / self._scale[core, None]
        )
        penalty = max((alpha or _VANISHING_ALPHA) / self.size, _MIN_PENALTY)
        core_inverse = np.linalg.inv(
            self._core_covariance
            + null_basis @ null_basis.T
            + penalty * np.eye(len(core))
        )
        precondition = self._preconditioner(core_inverse, self._scale**2 + penalty)

        def matvec(weights: np.ndarray) -> np.ndarray:
            product = self._covariance(weights) + penalty * weights
            product[core] += null_basis @ (weights[core] @ null_basis)
            return product

        weights, rhs = np.zeros(len(self._target)), self._target
        for _ in range(1 if alpha else _REFINEMENTS):
            delta, _ = _conjugate_gradients(
                matvec, precondition, rhs, RESIDUAL_TOLERANCE
            )
            weights, rhs = weights + delta, penalty * delta
            if np.linalg.norm(delta) <= 1e-8 * np.linalg.norm(weights):
                break
        return weights

    def lasso(self, alpha: float) -> np.ndarray:
        """Solve for the lasso weights with ADMM (Boyd et al. 2011) on standardised features, stopping on the duality gap."""
        sparse_weights, dense_weights, multiplier, rhs, residual = np.zeros(
            (5, len(self._target))
        )
        if not self._target.any():
            return sparse_weights
        eigenvalues, eigenvectors = self._core_spectrum
        scaled_target = self._target / self._scale
        thresholds = alpha / self._scale
        # ADMM converges for any positive rho, but fastest when rho scales with the square root of the relative L1 penalty.
        rho = 0.4 * np.sqrt(
            np.linalg.norm(thresholds[self._core]) / self.label_variance**0.5
        )
        precondition = self._preconditioner(
            eigenvectors / (eigenvalues + rho) @ eigenvectors.T, 1 + rho
        )

        def matvec(scaled_weights: np.ndarray) -> np.ndarray:
            return (
                self._covariance(scaled_weights / self._scale) / self._scale
                + rho * scaled_weights
            )

        for iteration in range(1, MAX_ITERATIONS + 1):
            # Solve each system inexactly, warm-starting from the previous solution and carrying the residual forward.
            prev_rhs = rhs
            rhs = scaled_target + rho * sparse_weights - multiplier
            delta, residual = _conjugate_gradients(
                matvec, precondition, residual + rhs - prev_rhs, 0.1
            )
            dense_weights = dense_weights + delta
            threshold_input = rho * dense_weights + multiplier
            multiplier = np.clip(threshold_input, -thresholds, thresholds)
            sparse_weights = (threshold_input - multiplier) / rho
            if (
                iteration % 20 == 0
                and self._duality_gap(sparse_weights / self._scale, alpha)
                <= LASSO_TOLERANCE
            ):
                break
        return sparse_weights / self._scale

    def _duality_gap(self, weights: np.ndarray, alpha: float) -> float:
        neg_gradient = self._target - self._covariance(weights)
        mse = max(self.label_variance - (self._target + neg_gradient) @ weights, 0.0)
        dual_scale = alpha / max(np.abs(neg_gradient).max(), alpha)
        gap = (
            (1 - dual_scale) ** 2 * mse / 2
            + alpha * np.abs(weights).sum()
            - dual_scale * neg_gradient @ weights
        )
        return gap / self.label_variance

    def _covariance(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature covariance matrix by ``weights``."""
        weights = weights * self._varies
        core_block, non_core_entries = self._split
        sums = non_core_entries.add_up(
            lambda entries: (entries.row, entries.total * weights[entries.column]),
            len(weights),
        ).astype(float)
        sums[self._core] += core_block @ weights[self._core]
        return (
            sums / max(self.size, 1) - self._means * (self._means @ weights)
        ) * self._varies

    def _preconditioner(
        self, core_inverse: np.ndarray, diagonal: np.ndarray | float
    ) -> Operator:
        def precondition(residual: np.ndarray) -> np.ndarray:
            preconditioned = residual / diagonal
            preconditioned[self._core] = core_inverse @ residual[self._core]
            return preconditioned

        return precondition

    @cached_property
    def _split(self) -> tuple[np.ndarray, SparseEntries | DistributedSparseEntries]:
        """The cross-product sums, split into a dense core block and the remaining sparse entries."""
        core_size = len(self._core)
        core_positions = np.full(len(self._target), -1)
        core_positions[self._core] = np.arange(core_size)

        def is_in_core(entries: SparseEntries) -> np.ndarray:
            return (core_positions[entries.row] >= 0) & (
                core_positions[entries.column] >= 0
            )

        def to_block_terms(entries: SparseEntries) -> tuple[np.ndarray, np.ndarray]:
            return (
                core_positions[entries.row] * core_size
                + core_positions[entries.column],
                entries.total,
            )

        core_block = (
            self._cells.where(is_in_core)
            .add_up(to_block_terms, core_size * core_size)
            .reshape(core_size, core_size)
        )
        return core_block, self._cells.where(lambda entries: ~is_in_core(entries))

    @cached_property
    def _core_covariance(self) -> np.ndarray:
        return self._split[0] / self.size - np.outer(
            self._means[self._core], self._means[self._core]
        )

    @cached_property
    def _core_spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Eigendecomposition of the core correlation matrix, which weights rare and common categories equally."""
        scale = self._scale[self._core]
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._core_covariance / np.outer(scale, scale)
        )
        return np.where(eigenvalues > 1e-11, eigenvalues, 0.0), eigenvectors


def _conjugate_gradients(
    matvec: Operator, precondition: Operator, residual: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``matvec(x) = residual`` to the relative ``tolerance`` and return ``x`` and the final residual."""
    solution = np.zeros(len(residual))
    direction = 0.0
    prev_residual_dot = 1.0
    squared_threshold = tolerance**2 * (residual @ residual)
    for _ in range(MAX_ITERATIONS):
        if residual @ residual <= squared_threshold:
            return solution, residual
        preconditioned = precondition(residual)
        residual_dot = residual @ preconditioned
        direction = preconditioned + residual_dot / prev_residual_dot * direction
        prev_residual_dot = residual_dot
        product = matvec(direction)
        step_size = residual_dot / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError(
        f"The linear fit did not converge in {MAX_ITERATIONS} iterations"
    )
