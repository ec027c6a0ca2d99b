"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

The probability that a row's grade exceeds ``g`` is ``sigmoid(score - thresholds[g])``. All grades share the weights
used to compute the score, which preserves their ordering.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import flatten, parent_row_indices

NEWTON_STEPS = 40
# Stop when a step's predicted relative decrease in loss falls below this value.
TOLERANCE = 1e-4
ROWS_PER_BLOCK = 2048
# Each task returns a full Hessian, so this limits the data collected to the driver per iteration.
NUM_FIT_TASKS = 6


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model. ``grades`` holds the training labels in ascending order, with a threshold between adjacent ones."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade, with one row per score."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_sigmoid(cutpoints - scores[:, None]), axis=1)


def fit_ordinal(
    train_df: DataFrame, width: int, penalty: float | np.ndarray
) -> OrdinalModel:
    """Fit by damped Newton steps on materialised rows (``grade``, ``weight``, ``slots`` < ``width``, ``values``).

    The loss is the weighted negative log-likelihood plus the L2 term ``sum(penalty * weights**2) / 2``. With fewer than
    two distinct grades, training is skipped and the model always predicts the only grade, or 0 for empty input.
    """
    totals = sorted(train_df.groupBy("grade").agg(F.sum("weight")).collect()) or [
        (0, 1.0)
    ]
    grades, grade_weights = map(np.array, zip(*totals))
    cumulative_probs = np.cumsum(grade_weights)[:-1] / grade_weights.sum()
    best_params = np.concatenate(
        [np.zeros(width), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    best_loss = np.inf
    step = np.zeros(len(best_params))
    ridge = np.concatenate(
        [np.broadcast_to(penalty, width), np.full(len(cumulative_probs), 1e-9)]
    )
    for _ in range(NEWTON_STEPS if len(grades) > 1 else 0):
        while (np.diff((best_params + step)[width:]) <= 0).any():
            step /= 2
        params = best_params + step
        loss, gradient, hessian = _sum_derivatives(
            train_df, OrdinalModel(params[:width], params[width:], grades)
        )
        loss += ridge @ params**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        best_params = params
        best_loss = loss
        gradient = gradient + ridge * params
        step = -np.linalg.solve(hessian + np.diag(ridge), gradient)
        if -gradient @ step < TOLERANCE * max(loss, 1.0):
            break
    return OrdinalModel(best_params[:width], best_params[width:], grades)


def compute_loss_and_derivatives(
    model: OrdinalModel,
    features: np.ndarray,
    grades: np.ndarray,
    row_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood of dense rows and its gradient and Hessian (weights, thresholds)."""
    grade_idx = np.searchsorted(model.grades, grades)
    scores = features @ model.weights
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    upper_cdf = _sigmoid(cutpoints[grade_idx + 1] - scores)
    lower_cdf = _sigmoid(cutpoints[grade_idx] - scores)
    likelihood = np.maximum(upper_cdf - lower_cdf, 1e-15)
    # Derivatives with respect to (cutpoint - score) at the upper and lower cutpoints of each row's grade.
    grad_upper = -upper_cdf * (1 - upper_cdf) / likelihood
    grad_lower = lower_cdf * (1 - lower_cdf) / likelihood
    hess_upper = grad_upper * (grad_upper + 1 - 2 * upper_cdf) * row_weights
    hess_lower = grad_lower * (grad_lower + 1 - 2 * lower_cdf) * row_weights
    hess_upper_lower = grad_upper * grad_lower * row_weights

    one_hot = np.eye(len(cutpoints))[:, 1:-1]
    upper_one_hot = one_hot[grade_idx + 1]
    lower_one_hot = one_hot[grade_idx]
    weight_grad = -features.T @ ((grad_upper + grad_lower) * row_weights)
    threshold_grad = upper_one_hot.T @ (grad_upper * row_weights) + lower_one_hot.T @ (
        grad_lower * row_weights
    )
    upper_terms = (
        upper_one_hot * hess_upper[:, None] + lower_one_hot * hess_upper_lower[:, None]
    )
    lower_terms = (
        upper_one_hot * hess_upper_lower[:, None] + lower_one_hot * hess_lower[:, None]
    )
    cross_block = -features.T @ (upper_terms + lower_terms)
    weight_block = (
        features.T * (hess_upper + 2 * hess_upper_lower + hess_lower)
    ) @ features
    hessian = np.block(
        [
            [weight_block, cross_block],
            [
                cross_block.T,
                upper_one_hot.T @ upper_terms + lower_one_hot.T @ lower_terms,
            ],
        ]
    )
    return (
        float(-row_weights @ np.log(likelihood)),
        np.concatenate([weight_grad, threshold_grad]),
        hessian,
    )


def _sum_derivatives(
    train_df: DataFrame, model: OrdinalModel
) -> tuple[float, np.ndarray, np.ndarray]:
    num_params = len(model.weights) + len(model.thresholds)
    partition_sums = train_df.coalesce(NUM_FIT_TASKS).mapInArrow(
        partial(_compute_partition_derivatives, model=model), "sums binary"
    )
    sums = sum(np.frombuffer(row["sums"]) for row in partition_sums.collect())
    return (
        sums[0],
        sums[1 : num_params + 1],
        sums[num_params + 1 :].reshape(num_params, num_params),
    )


def _compute_partition_derivatives(
    batches: Iterator[pa.RecordBatch], model: OrdinalModel
) -> Iterator[pa.RecordBatch]:
    num_params = len(model.weights) + len(model.thresholds)
    sums = np.zeros(1 + num_params + num_params * num_params)
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BLOCK):
            block = batch.slice(offset, ROWS_PER_BLOCK)
            features = np.zeros((len(block), len(model.weights)))
            features[parent_row_indices(block["slots"]), flatten(block["slots"])] = (
                flatten(block["values"])
            )
            result = compute_loss_and_derivatives(
                model, features, block["grade"].to_numpy(), block["weight"].to_numpy()
            )
            sums += np.concatenate([np.ravel(part) for part in result])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
