"""Regression trees, random forests and gradient-boosted trees.

Hyperparameters use the conventional names (``max_depth``, ``min_samples_split``, ``n_estimators``
and so on) and are mapped to the internal configuration here.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.tree_boosting import BoostingConfig, fit_boosted_trees
from fareloom.models.tree_branches import Branches, ModelSpecs
from fareloom.models.tree_growth import grow_trees, evaluate_trees
from fareloom.models.tree_nodes import (
    MAX_TREE_DEPTH,
    StoppingCriteria,
    TreeNodes,
    with_predictions,
)
from fareloom.models.tree_rows import TrainRows, build_binned_blocks
from fareloom.models.tree_splits import TreeConfig
from fareloom.operators.sampling import DEFAULT_SEED
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.scratch import (
    create_app_temp_dir,
    materialize_as_parquet,
    working_folder,
)

DECISION_TREE = "DecisionTree"
RANDOM_FOREST = "RandomForest"
GRADIENT_BOOSTING = "GradientBoosting"
TREE_FAMILIES = (DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTING)
# Hyperparameters that only control when growth stops. Candidates that differ only in these can share a fit.
_STOPS = ("n_estimators", "max_depth", "min_samples_split")
# In boosting, a tree's depth changes the residuals that the next tree is fitted to.
_BOOSTING_STOPS = ("n_estimators",)

# Limit concurrent fits per trainer, because each fit keeps shuffle data on disk.
FITS_AT_ONCE = 3

Params = Mapping[str, Any]


@dataclass(frozen=True)
class TreeModel:
    """A model that predicts the weighted sum of its trees' outputs."""

    family: str
    nodes: TreeNodes | Branches
    weights: list[float]
    feature_count: int

    importance_type = "feature_importance"

    def importances(self) -> list[float]:
        """Return each feature's fraction of the squared error reduction. Random forest trees are weighted equally."""
        if isinstance(self.nodes, Branches):
            total_gains = self.nodes.gains()
            (trees, features), gains = (
                np.nonzero(total_gains),
                total_gains[total_gains != 0],
            )
        else:
            is_split = self.nodes.gain > 0
            trees = self.nodes.tree[is_split]
            features = self.nodes.feature[is_split]
            gains = self.nodes.gain[is_split]
        if self.family == RANDOM_FOREST:
            gains = gains / np.bincount(trees, gains)[trees]
        feature_gains = np.bincount(features, gains, self.feature_count)
        return (feature_gains / (feature_gains.sum() or 1.0)).tolist()

    def predict(self, encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
        """Add a ``prediction`` column."""
        return _add_predictions(
            encoded_df,
            encoding,
            self.nodes,
            {"prediction": (StoppingCriteria(), self.weights)},
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        metadata = {
            "family": self.family,
            "weights": self.weights,
            "feature_count": self.feature_count,
        }
        if isinstance(self.nodes, Branches):
            self.nodes.save(folder)
            metadata["has_branches"] = True
        else:
            nodes = pa.table(
                {"node": np.arange(len(self.nodes.tree)), **vars(self.nodes)}
            )
            spark.createDataFrame(nodes).write.mode("overwrite").parquet(
                storage.join(folder, "nodes")
            )
        storage.write_json(spark, storage.join(folder, "trees.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        metadata = storage.read_json(spark, storage.join(folder, "trees.json"))
        if metadata.pop("has_branches", False):
            return cls(nodes=Branches.load(spark, folder), **metadata)
        table = (
            spark.read.parquet(storage.join(folder, "nodes"))
            .toArrow()
            .sort_by("node")
            .drop_columns("node")
        )
        return cls(
            nodes=TreeNodes(
                **{name: table[name].to_numpy() for name in table.column_names}
            ),
            **metadata,
        )


class TreeTrainer:
    """Fits tree models on a feature matrix, with optional cross-validation folds.

    Training rows are binned once and checkpointed. Every fit reads from the checkpoint, and its random sampling does
    not depend on the physical layout of the source table.
    """

    def __init__(
        self,
        matrix: FeatureMatrix,
        fold_column: Column | None = None,
        fold_count: int = 0,
        seed: int = DEFAULT_SEED,
    ):
        self._spark = matrix.rows.sparkSession
        self._encoding = matrix.encoding
        self._seed = seed
        self._slots = Semaphore(FITS_AT_ONCE)
        train_df = matrix.train.withColumn(
            "fold", F.lit(None).cast("int") if fold_column is None else fold_column
        )
        train_filters = ["true", *(f"fold <> {fold}" for fold in range(fold_count))]
        row_counts = train_df.selectExpr(
            *(f"count_if({condition})" for condition in train_filters)
        ).first()
        if not row_counts[0]:
            raise ValueError("There are no train rows to fit a model on")
        sample_df = (
            materialize_as_parquet(train_df.where("fold is not null"), "tree-sample")
            if fold_count
            else None
        )
        train_dfs = [
            train_df,
            *(sample_df.where(condition) for condition in train_filters[1:]),
        ]
        binning_tasks = [
            partial(TrainRows.of, *args, matrix.id_column, self._encoding, seed)
            for args in zip(train_dfs, row_counts)
        ]
        self._train, *self._fitted_on = run_concurrently(self._spark, binning_tasks)
        self._held_out = [
            sample_df.where(f"fold = {fold}") for fold in range(fold_count)
        ]

    def fit(self, family: str, params: Params) -> TreeModel:
        """Fit a model on all training rows."""
        if family == GRADIENT_BOOSTING:
            (nodes,) = self._boost([[params]], self._train)
        else:
            nodes = self._grow(
                family, [params], self._train, create_app_temp_dir(self._spark, "trees")
            )
        return TreeModel(
            family, nodes, _tree_weights(family, params), self._encoding.feature_count
        )

    def predict_at_depths(
        self, encoded_df: DataFrame, depths: Mapping[str, int | None]
    ) -> DataFrame:
        """Add a prediction column per depth by fitting the deepest tree on all training rows and pruning it."""
        candidates = {name: {"max_depth": depth} for name, depth in depths.items()}
        nodes = self._grow(
            DECISION_TREE,
            list(candidates.values()),
            self._train,
            create_app_temp_dir(self._spark, "trees"),
        )
        return _add_predictions(
            encoded_df,
            self._encoding,
            nodes,
            _build_model_specs(DECISION_TREE, candidates),
        )

    def held_out_errors(
        self, family: str, candidates: Sequence[Params]
    ) -> list[list[float]]:
        """Cross-validate each candidate and return its mean squared error on each held-out fold."""
        candidates_by_name = {
            f"candidate_{index}": candidate
            for index, candidate in enumerate(candidates)
        }
        stopping_params = _BOOSTING_STOPS if family == GRADIENT_BOOSTING else _STOPS
        groups = defaultdict(dict)
        for name, candidate in candidates_by_name.items():
            groups[
                frozenset(
                    param
                    for param in candidate.items()
                    if param[0] not in stopping_params
                )
            ][name] = candidate
        folds = range(len(self._held_out))
        if family == GRADIENT_BOOSTING:
            trials = [
                partial(self._boosting_trial, list(groups.values()), fold)
                for fold in folds
            ]
        else:
            validation_blocks = run_concurrently(
                self._spark, [partial(self._held_out_blocks, fold) for fold in folds]
            )
            cv_splits = list(zip(self._fitted_on, validation_blocks))
            trials = [
                partial(self._trial, family, group, *cv_split)
                for group in groups.values()
                for cv_split in cv_splits
            ]
        trial_errors = run_concurrently(self._spark, trials, FITS_AT_ONCE)
        return [
            [errors[name] for errors in trial_errors if name in errors]
            for name in candidates_by_name
        ]

    def _held_out_blocks(self, fold: int) -> RDD:
        train = self._fitted_on[fold]
        validation_df = self._held_out[fold].coalesce(train.blocks.getNumPartitions())
        indexed_df = validation_df.withColumn("_row", F.monotonically_increasing_id())
        return build_binned_blocks(
            indexed_df, self._encoding, train.bins, _row="int64", label="float64"
        )

    def _trial(
        self,
        family: str,
        candidates: Mapping[str, Params],
        train: TrainRows,
        validation_blocks: RDD,
    ) -> dict[str, float]:
        config = self._rule(family, list(candidates.values()))
        models = _build_model_specs(family, candidates)
        with self._slots, working_folder(self._spark, "trees") as folder:
            return evaluate_trees(
                self._spark,
                train,
                config,
                family == RANDOM_FOREST,
                validation_blocks,
                models,
                folder,
            )

    def _boosting_trial(
        self, groups: Sequence[Mapping[str, Params]], fold: int
    ) -> dict[str, float]:
        ensembles = self._boost(
            [list(group.values()) for group in groups], self._fitted_on[fold]
        )
        errors = (
            self._errors(nodes, _build_model_specs(GRADIENT_BOOSTING, group), fold)
            for nodes, group in zip(ensembles, groups)
        )
        return {
            name: error
            for group_errors in errors
            for name, error in group_errors.items()
        }

    def _errors(
        self, nodes: TreeNodes, models: ModelSpecs, fold: int
    ) -> dict[str, float]:
        predictions_df = with_predictions(
            self._held_out[fold], self._encoding, nodes, models
        )
        return (
            predictions_df.selectExpr(
                *(f"avg(pow(label - {name}, 2)) as {name}" for name in models)
            )
            .first()
            .asDict()
        )

    def _grow(
        self, family: str, candidates: Sequence[Params], train: TrainRows, folder: str
    ) -> TreeNodes | Branches:
        """Fit one set of trees that can be pruned to each candidate's model."""
        config = self._rule(family, candidates)
        branches_path = storage.join(folder, "branches")
        with self._slots:
            return grow_trees(
                self._spark,
                train,
                config,
                config.cut.trees,
                family == RANDOM_FOREST,
                branches_path,
            )

    def _boost(
        self, groups: Sequence[Sequence[Params]], train: TrainRows
    ) -> list[TreeNodes]:
        """Fit one boosted ensemble per group, covering all of its candidates. The fits share each pass over the data."""
        largest_candidates = [
            max(group, key=lambda params: params["n_estimators"]) for group in groups
        ]
        configs = (
            self._rule(GRADIENT_BOOSTING, [params]) for params in largest_candidates
        )
        weights = (
            _tree_weights(GRADIENT_BOOSTING, params) for params in largest_candidates
        )
        return fit_boosted_trees(
            train,
            list(
                map(
                    BoostingConfig,
                    configs,
                    weights,
                    (params["subsample"] for params in largest_candidates),
                )
            ),
        )

    def _rule(self, family: str, candidates: Sequence[Params]) -> TreeConfig:
        """Build a tree config with the least restrictive stopping criteria across the candidates."""
        tree_counts, depths, min_split_sizes = zip(
            *(
                StoppingCriteria.of({"n_estimators": 1, **params})
                for params in candidates
            )
        )
        criteria = StoppingCriteria(max(tree_counts), max(depths), min(min_split_sizes))
        min_leaf_size = candidates[0].get("min_samples_leaf", 1)
        if (
            min(*tree_counts, *depths, min_leaf_size) < 1
            or criteria.depth > MAX_TREE_DEPTH
        ):
            raise ValueError(
                f"Trees, depth and leaf size must be positive and depth at most {MAX_TREE_DEPTH}, got {candidates}"
            )
        if family != RANDOM_FOREST:
            return TreeConfig(criteria, min_leaf_size, seed=self._seed)
        features_per_split = _features_per_split(
            str(candidates[0]["max_features"]),
            self._encoding.feature_count,
            criteria.trees,
        )
        return TreeConfig(criteria, min_leaf_size, features_per_split, self._seed)


def _add_predictions(
    encoded_df: DataFrame,
    encoding: Encoding,
    nodes: TreeNodes | Branches,
    models: ModelSpecs,
) -> DataFrame:
    if isinstance(nodes, TreeNodes):
        return with_predictions(encoded_df, encoding, nodes, models)
    return nodes.with_predictions(
        encoded_df,
        encoding,
        models,
        create_app_temp_dir(encoded_df.sparkSession, "trees"),
    )


def _build_model_specs(family: str, candidates: Mapping[str, Params]) -> ModelSpecs:
    return {
        name: (StoppingCriteria.of(params), _tree_weights(family, params))
        for name, params in candidates.items()
    }


def _tree_weights(family: str, params: Params) -> list[float]:
    count = params.get("n_estimators", 1)
    return (
        [1.0, *[_step_size(params)] * (count - 1)]
        if family == GRADIENT_BOOSTING
        else [1 / count] * count
    )


def _step_size(params: Params) -> float:
    """Return half the learning rate, to compensate for each tree being fitted to twice the residual."""
    return params["learning_rate"] / 2


def _features_per_split(max_features: str, count: int, trees: int) -> int:
    """Resolve ``max_features`` (a strategy name, an integer or a fraction of all features) to a feature count."""
    strategies = {
        "all": count,
        "sqrt": math.sqrt(count),
        "log2": max(1, math.log2(count)),
        "onethird": count / 3,
    }
    strategies["auto"] = strategies["all" if trees == 1 else "onethird"]
    if max_features.lower() in strategies:
        return math.ceil(strategies[max_features.lower()])
    subset_size = (
        min(int(max_features), count)
        if max_features.isdigit()
        else math.ceil(float(max_features) * count)
    )
    if not 0 < subset_size <= count:
        raise ValueError(
            f"max_features must be one of {', '.join(strategies)}, a count or a share, got {max_features!r}"
        )
    return subset_size
