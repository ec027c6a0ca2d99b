"""Least squares, ridge and lasso regression.

The cross-product sums of the features and label are sufficient statistics for these models. A single scan computes
them for every fold, so evaluating any number of penalties and folds needs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.moments import Moments
from fareloom.models.product_sums import compute_product_sums
from fareloom.operators.joins import lookup_by_index
from fareloom.operators.reshape import with_columns_evaluated_once
from fareloom.sources import storage

LEAST_SQUARES = "LinearRegression"
RIDGE = "Ridge"
LASSO = "Lasso"
LINEAR_FAMILIES = (LEAST_SQUARES, RIDGE, LASSO)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with one coefficient per feature and an intercept."""

    coefficients: list[float]
    intercept: float

    importance_type = "coefficient"

    def importances(self) -> list[float]:
        return self.coefficients

    def predict(self, encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
        """Add a ``prediction`` column, computed as a native Spark expression with one term per input."""
        numeric_terms = [
            f"{weight!r}D * `{column}`"
            for weight, column in zip(self.coefficients, encoding.scaled_columns)
        ]
        df = encoded_df
        prediction = F.expr(" + ".join([f"{self.intercept!r}D", *numeric_terms]))
        for entry in encoding.one_hot_inputs:
            category_weights = self.coefficients[
                entry.first_index : entry.first_index + entry.category_count
            ]
            df, weight = lookup_by_index(
                df, entry.column, category_weights, entry.first_index
            )
            prediction += F.coalesce(weight, F.lit(0.0))
        return with_columns_evaluated_once(df, {"prediction": prediction}).select(
            *encoded_df.columns, "prediction"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        payload = {"coefficients": self.coefficients, "intercept": self.intercept}
        storage.write_json(spark, storage.join(folder, "coefficients.json"), payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        return cls(
            **storage.read_json(spark, storage.join(folder, "coefficients.json"))
        )


class LinearTrainer:
    """Fits and evaluates linear models on a feature matrix, with optional cross-validation folds.

    Ridge minimises the sum of squared errors plus alpha times the squared L2 norm of the coefficients. Lasso minimises
    half the mean squared error plus alpha times their L1 norm. The intercept is not penalised.
    """

    def __init__(
        self,
        matrix: FeatureMatrix,
        fold_column: Column | None = None,
        num_folds: int = 0,
    ):
        # Assign each row a group id (``part``): the folds first, then the remaining training rows, then the test rows.
        self._folds = list(range(num_folds))
        self._sides = {"train": [*self._folds, num_folds], "test": [num_folds + 1]}
        train_group_id = (
            F.lit(num_folds)
            if fold_column is None
            else F.coalesce(fold_column, F.lit(num_folds))
        )
        df = matrix.rows.withColumn(
            "part", F.when(F.col("is_test"), num_folds + 1).otherwise(train_group_id)
        )
        self._feature_count = matrix.encoding.feature_count
        self._cells = compute_product_sums(df, matrix.encoding, num_folds + 2)

    def fit(self, family: str, params: Mapping[str, Any]) -> LinearModel:
        """Fit a model on the full training split."""
        return _fit_linear_model(
            self._train, family, 0.0 if family == LEAST_SQUARES else params["alpha"]
        )

    def held_out_errors(
        self, family: str, candidates: Sequence[Mapping[str, Any]]
    ) -> list[list[float]]:
        """Cross-validate each candidate and return its mean squared error on each held-out fold."""
        errors: list[list[float]] = [[] for _ in candidates]
        for fold in self._folds:
            train_moments = self._select(
                [other for other in self._folds if other != fold]
            )
            validation_moments = self._select([fold])
            for candidate, candidate_errors in zip(candidates, errors):
                candidate_errors.append(
                    _mean_squared_error(
                        validation_moments,
                        _fit_linear_model(train_moments, family, candidate["alpha"]),
                    )
                )
        return errors

    def side_errors(self, model: LinearModel) -> dict[str, float | None]:
        """Return ``train_rmse``, ``train_r2``, ``test_rmse`` and ``test_r2``, omitting an empty test split."""
        metrics: dict[str, float | None] = {}
        for split, moments in (("train", self._train), ("test", self._test)):
            if moments.size:
                mse = _mean_squared_error(moments, model)
                metrics[f"{split}_rmse"] = mse**0.5
                metrics[f"{split}_r2"] = (
                    1 - mse / moments.label_variance if moments.label_variance else None
                )
        return metrics

    def _select(self, group_ids: list[int]) -> Moments:
        return Moments(
            self._cells.where(lambda entries: np.isin(entries.part, group_ids)),
            self._feature_count,
        )

    @cached_property
    def _train(self) -> Moments:
        moments = self._select(self._sides["train"])
        if not moments.size:
            raise ValueError("There are no train rows to fit a model on")
        return moments

    @cached_property
    def _test(self) -> Moments:
        return self._select(self._sides["test"])


def _fit_linear_model(moments: Moments, family: str, alpha: float) -> LinearModel:
    weights = (
        moments.lasso(alpha) if family == LASSO and alpha else moments.ridge(alpha)
    )
    return LinearModel(weights.tolist(), moments.intercept(weights))


def _mean_squared_error(moments: Moments, model: LinearModel) -> float:
    return moments.mean_squared_error(np.array(model.coefficients), model.intercept)
