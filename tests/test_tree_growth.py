"""Tests for distributed tree training, with thresholds lowered so small inputs exercise large-scale code paths."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.models import tree_boosting, tree_growth, tree_rows
from fareloom.models.encoding import Encoding
from fareloom.models.fare_model import FareModel
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.tree_branches import Branches
from fareloom.models.trees import TreeTrainer
from fareloom.operators.sampling import sample_folds
from tests.running import count_spark_jobs
from tests.samples import history

TRAIN_ROWS = 240
FOREST_PARAMS = {"n_estimators": 3, "max_features": "0.7", "min_samples_leaf": 2}


@pytest.fixture(scope="module")
def points():
    """Generate features (duration, days before departure, airline) and a nonlinear fare target."""
    rng = np.random.default_rng(8)
    x = rng.integers(0, [12, 9, 2], (300, 3)).astype(float)
    return x, 4000 + 90 * x[:, 0] ** 1.5 + 900 * (x[:, 1] < 3) * x[:, 2] + rng.normal(
        0, 60, 300
    )


@pytest.fixture(scope="module")
def tickets(spark, points):
    columns = (
        "duration_hrs",
        "days_before_departure",
        "airline",
        "total_fare_bdt",
        "is_test",
    )
    rows = [
        (x[0], x[1], str(x[2]), fare, i >= TRAIN_ROWS)
        for i, (x, fare) in enumerate(zip(*points))
    ]
    return history(spark, *(dict(zip(columns, row)) for row in rows))


@pytest.fixture(scope="module")
def matrix(tickets):
    return FeatureMatrix.from_tickets(tickets, "fare_id")


@pytest.fixture
def spread_out(monkeypatch):
    """Return a callable that forces distributed training over multiple tasks and waves, without collecting nodes."""

    def lower_thresholds() -> None:
        for name, limit in {
            "TASK_ROWS": 100,
            "WAVE_ROWS": 1,
            "WAVE_TREES": 2,
            "BROADCAST_NODES": 0,
        }.items():
            monkeypatch.setattr(tree_growth, name, limit)
        monkeypatch.setattr(tree_rows, "MIN_PARTITION_ROWS", 120)
        monkeypatch.setattr(
            Branches, "gathered", lambda _: pytest.fail("The nodes were gathered")
        )

    return lower_thresholds


def collect_predictions(model: FareModel, matrix: FeatureMatrix) -> list[float]:
    return [row.estimated_fare for row in sorted(model.pairs(matrix).collect())]


def test_spark_job_count_is_independent_of_tree_depth(spark, matrix):
    trainer = TreeTrainer(matrix)
    shallow_jobs, deep_jobs = (
        count_spark_jobs(spark, trainer.fit, "DecisionTree", {"max_depth": depth})
        for depth in (2, None)
    )
    assert deep_jobs == shallow_jobs


def test_distributed_training_preserves_forest_predictions_and_importances(
    matrix, spread_out, monkeypatch
):
    expected = FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS)
    spread_out()
    monkeypatch.setattr(tree_growth, "DRIVER_CELLS", 0)
    model = FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS)
    assert len(model.regressor.nodes.trunks.waves) > 1
    assert model.regressor.importances() == pytest.approx(
        expected.regressor.importances()
    )
    assert collect_predictions(model, matrix) == pytest.approx(
        collect_predictions(expected, matrix)
    )


def test_table_backed_tree_reloads_and_handles_unseen_categories_and_empty_input(
    spark, matrix, spread_out, tmp_path
):
    df = matrix.rows.withColumn(
        "hot_airline", F.expr("if(fare_id % 3 = 0, null, hot_airline)")
    )
    unseen_matrix = FeatureMatrix(df.union(df), matrix.encoding)
    expected = collect_predictions(FareModel.fit(matrix, "DecisionTree"), unseen_matrix)
    spread_out()
    FareModel.fit(matrix, "DecisionTree").save(str(tmp_path))
    model = FareModel.load(spark, str(tmp_path))
    assert isinstance(model.regressor.nodes, Branches)
    assert collect_predictions(model, unseen_matrix) == pytest.approx(expected)
    assert collect_predictions(model, FeatureMatrix(df.limit(0), matrix.encoding)) == []


def test_numeric_only_forest_does_not_collect_nodes(spark, tickets, spread_out):
    encoding = Encoding.unchanged(
        spark, {"duration_hrs": "x1", "days_before_departure": "x2"}
    )
    label = F.log1p("total_fare_bdt").alias("label")
    numeric_matrix = FeatureMatrix(
        encoding.encode(tickets, ["fare_id", "is_test", label]), encoding
    )
    expected = collect_predictions(
        FareModel.fit(numeric_matrix, "RandomForest", **FOREST_PARAMS), numeric_matrix
    )
    spread_out()
    assert collect_predictions(
        FareModel.fit(numeric_matrix, "RandomForest", **FOREST_PARAMS), numeric_matrix
    ) == pytest.approx(expected)


def test_fit_cleans_up_shuffle_files(spark, matrix):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    trainer = TreeTrainer(matrix)
    files_before = list_shuffle_files()
    trainer.fit("RandomForest", FOREST_PARAMS | {"n_estimators": 40})
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before) < 2000
    )


def test_table_backed_forest_shared_fit_scores_match_separate_fits(matrix, spread_out):
    candidates = [
        FOREST_PARAMS | {"n_estimators": 2, "max_depth": 3, "min_samples_split": 30},
        FOREST_PARAMS,
    ]
    trainer = TreeTrainer(matrix, sample_folds(matrix.train, "fare_id", 1.0, 2), 2)
    expected = [
        trainer.held_out_errors("RandomForest", [candidate])[0]
        for candidate in candidates
    ]
    spread_out()
    np.testing.assert_allclose(
        trainer.held_out_errors("RandomForest", candidates), expected
    )


def test_boosting_candidates_share_passes_and_match_single_task_scores(
    spark, matrix, spread_out, monkeypatch
):
    base_params = {
        "n_estimators": 5,
        "max_depth": 2,
        "learning_rate": 0.5,
        "subsample": 0.85,
    }
    candidates = [
        base_params,
        base_params | {"n_estimators": 3, "learning_rate": 0.2, "subsample": 1.0},
    ]
    trainer = TreeTrainer(matrix, sample_folds(matrix.train, "fare_id", 1.0, 2), 2)
    expected = trainer.held_out_errors("GradientBoosting", candidates)
    spread_out()
    splits_spy = Mock(wraps=tree_growth.splits_on_spark)
    for name, value in {
        "ROUNDS_PER_UPDATE": 2,
        "ROUNDS_PER_CHECKPOINT": 4,
        "splits_on_spark": splits_spy,
    }.items():
        monkeypatch.setattr(tree_boosting, name, value)
    np.testing.assert_allclose(
        trainer.held_out_errors("GradientBoosting", candidates), expected
    )
    assert (
        len(splits_spy.call_args_list)
        == 2 * base_params["n_estimators"] * base_params["max_depth"]
    )
