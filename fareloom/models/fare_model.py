"""A trained model bundled with its feature encoding and evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding
from fareloom.models.linear import LINEAR_FAMILIES, LinearModel, LinearTrainer
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.trees import TREE_FAMILIES, TreeModel, TreeTrainer
from fareloom.operators.evaluation import (
    BASE_METRICS,
    SPLIT_CONDITIONS,
    compute_error_metrics,
    compute_prediction_errors,
)
from fareloom.operators.joins import lookup_by_index
from fareloom.operators.ordering import with_row_number
from fareloom.operators.sampling import DEFAULT_SEED
from fareloom.sources import storage

PREDICTED_FARE = "predicted_total_fare_bdt"


@dataclass(frozen=True)
class FareModel:
    """A fitted regressor and encoding that predict fares from model inputs."""

    family: str
    params: Mapping[str, Any]
    regressor: LinearModel | TreeModel
    encoding: Encoding
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, matrix: FeatureMatrix, family: str, seed: int = DEFAULT_SEED, **params: Any
    ) -> FareModel:
        """Fit a model with the given hyperparameters on the training split."""
        if family not in (*LINEAR_FAMILIES, *TREE_FAMILIES):
            raise ValueError(f"Unknown model family {family!r}")
        trainer = (
            LinearTrainer(matrix)
            if family in LINEAR_FAMILIES
            else TreeTrainer(matrix, seed=seed)
        )
        return cls(family, params, trainer.fit(family, params), matrix.encoding)

    def price(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the unclipped predicted fare for each row of model inputs."""
        predictions_df = self.regressor.predict(
            self.encoding.encode(df, keep), self.encoding
        )
        return predictions_df.select(*keep, F.col("prediction").alias(PREDICTED_FARE))

    def pairs(self, matrix: FeatureMatrix, keep: Sequence[str] = ()) -> DataFrame:
        """Return actual and predicted fares in the schema that :mod:`fareloom.operators.evaluation` expects."""
        predictions_df = self.regressor.predict(matrix.rows, self.encoding)
        fare_exprs = ["label as actual_fare", "prediction as estimated_fare"]
        return predictions_df.selectExpr(
            matrix.id_column, "is_test", *fare_exprs, *keep
        )

    def measured_on(self, matrix: FeatureMatrix) -> FareModel:
        """Evaluate the model and return a copy with per-split row counts, metrics and train/test gaps."""
        return self.measured_by(self.pairs(matrix))

    def measured_by(self, pairs_df: DataFrame) -> FareModel:
        """Evaluate like :meth:`measured_on`, using precomputed pairs of actual and predicted fares."""
        return replace(self, metrics=compute_error_metrics(pairs_df).first().asDict())

    def test_predictions(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the actual fare, predicted fare and prediction errors for each test row."""
        test_matrix = replace(matrix, rows=matrix.rows.where("is_test"))
        return compute_prediction_errors(
            self.pairs(test_matrix), matrix.id_column, matrix.target_name
        )

    def feature_impacts(self) -> DataFrame:
        """Return each feature's coefficient or importance, ranked by absolute value."""
        features_df, importance = lookup_by_index(
            self.encoding.vocabulary, "feature_index", self.regressor.importances()
        )
        importances_df = features_df.select(
            "feature_name",
            importance.alias("importance"),
            F.abs(importance).alias("abs_importance"),
            F.lit(self.regressor.importance_type).alias("importance_type"),
        )
        return with_row_number(
            importances_df, [F.desc("abs_importance"), "feature_name"], "impact_rank"
        )

    def coefficients(self) -> DataFrame:
        """Return a linear model's ranked coefficients, with the intercept repeated on every row."""
        return self.feature_impacts().selectExpr(
            "feature_name",
            "importance as coefficient",
            "abs_importance as abs_coefficient",
            "impact_rank as coefficient_rank",
            f"{self.regressor.intercept!r}D as intercept",
        )

    def card(self) -> dict[str, Any]:
        """Return the model name, hyperparameters and metrics as a nested dict for summaries and manifests."""
        split_metrics = {
            f"{split}_metrics": {
                name: self.metrics.get(f"{split}_{name}") for name in BASE_METRICS
            }
            for split in SPLIT_CONDITIONS
        }
        return {
            "model_name": self.family,
            "best_params": dict(self.params),
            **split_metrics,
        }

    def save(self, folder: str) -> None:
        """Write the ``model`` and ``encoding`` subdirectories under ``folder``."""
        spark = self.encoding.vocabulary.sparkSession
        self.encoding.save(storage.join(folder, "encoding"))
        self.regressor.save(spark, storage.join(folder, "model"))
        metadata = {
            "family": self.family,
            "params": self.params,
            "metrics": self.metrics,
        }
        storage.write_json(
            spark, storage.join(folder, "model", "description.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FareModel:
        metadata = storage.read_json(
            spark, storage.join(folder, "model", "description.json")
        )
        model_class = (
            LinearModel if metadata["family"] in LINEAR_FAMILIES else TreeModel
        )
        regressor = model_class.load(spark, storage.join(folder, "model"))
        return cls(
            regressor=regressor,
            encoding=Encoding.load(spark, storage.join(folder, "encoding")),
            **metadata,
        )
