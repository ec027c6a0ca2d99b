"""Efficiency tests for tree models: rows aggregated into histograms, data stored and tasks launched."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.models import tree_boosting, tree_finishing, tree_growth, tree_rows, trees
from fareloom.models.fare_model import FareModel
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.tree_branches import Branches
from fareloom.models.tree_nodes import StoppingCriteria
from fareloom.models.tree_rows import FeatureBins
from fareloom.models.tree_splits import TreeConfig, Sprouts
from fareloom.models.trees import TreeTrainer
from tests.by_hand import greedy_tree_predictions
from tests.samples import history

ROW_COUNT = 3000
FOREST_PARAMS = {"n_estimators": 3, "max_depth": 4, "max_features": "0.7"}


@pytest.fixture(scope="module")
def points():
    """Generate features (duration, days before departure, five one-hot airlines) and a nonlinear fare target."""
    rng = np.random.default_rng(3)
    hours, days, airline = rng.integers(0, [12, 9, 5], (ROW_COUNT, 3)).T
    fares = (
        4000
        + 90 * hours**1.5
        + 400 * (days < 3) * airline
        + rng.normal(0, 60, ROW_COUNT)
    )
    return np.column_stack([hours, days, np.eye(5)[airline]]), fares


@pytest.fixture(scope="module")
def matrix(spark, points):
    """Build a feature matrix with all points as training rows and the first 50 duplicated as test rows."""
    columns = ("duration_hrs", "days_before_departure", "airline", "total_fare_bdt")
    train_rows = [
        dict(zip(columns, (x[0], x[1], str(x[2:].argmax()), fare)))
        for x, fare in zip(*points)
    ]
    tickets = history(
        spark, *train_rows, *(row | {"is_test": True} for row in train_rows[:50])
    )
    return FeatureMatrix.from_tickets(tickets, "fare_id")


def spy(monkeypatch, target, name: str) -> Mock:
    monkeypatch.setattr(target, name, mock := Mock(wraps=getattr(target, name)))
    return mock


def collect_train_predictions(model: FareModel, matrix: FeatureMatrix) -> list[float]:
    return [
        row.estimated_fare
        for row in sorted(model.pairs(matrix).where("not is_test").collect())
    ]


def subtree_predictions(x: np.ndarray, y: np.ndarray, config: TreeConfig) -> np.ndarray:
    bins = FeatureBins([list(np.arange(count) + 0.5) for count in (11, 8)], [5])
    bin_indices = np.array([x[:, 0], x[:, 1], x[:, 2:].argmax(axis=1)], np.uint8)
    rows = bin_indices, y, np.ones(len(y), np.uint8), np.zeros(len(y), int)
    nodes = tree_finishing.grow_branches(
        Sprouts.of(tree=[0], size=len(y)), np.ones(1, np.uint32), rows, bins, config
    )
    return nodes.value[nodes.signposts(bins).leaves(bin_indices)]


def test_subtree_builds_histogram_only_for_smaller_sibling(matrix, points, monkeypatch):
    histogram_spy = spy(monkeypatch, tree_finishing, "histogram")
    expected = greedy_tree_predictions(*points, 5, 2, 1)
    assert subtree_predictions(
        *points, TreeConfig(StoppingCriteria(depth=5))
    ) == pytest.approx(expected)
    assert (
        ROW_COUNT
        < sum(call.args[0].shape[1] for call in histogram_spy.call_args_list)
        <= ROW_COUNT + 4 * ROW_COUNT / 2
    )
    assert collect_train_predictions(
        FareModel.fit(matrix, "DecisionTree", max_depth=5), matrix
    ) == pytest.approx(expected)


@pytest.mark.parametrize("outlier", [0, 1e30])
@pytest.mark.parametrize(
    "rule",
    [
        TreeConfig(StoppingCriteria()),
        TreeConfig(StoppingCriteria(smallest_split=50), 12, features=3, seed=1),
    ],
)
def test_histogram_subtraction_matches_direct_aggregation(
    points, monkeypatch, rule, outlier
):
    x, y = (values.repeat(10, axis=0) for values in points)
    y[0] += outlier
    actual = subtree_predictions(x, y, rule)
    monkeypatch.setattr(tree_finishing, "is_holdable", lambda *_: False)
    np.testing.assert_array_equal(actual, subtree_predictions(x, y, rule))


def test_distributed_split_builds_histogram_only_for_smaller_sibling(
    matrix, monkeypatch
):
    expected = collect_train_predictions(
        FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS), matrix
    )
    monkeypatch.setattr(tree_growth, "TASK_ROWS", 400)
    splits_spy = spy(monkeypatch, tree_growth, "splits_on_spark")
    assert collect_train_predictions(
        FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS), matrix
    ) == pytest.approx(expected)
    histogram_specs = [
        spec
        for call in splits_spy.call_args_list[1:]
        for spec in call.args[-1].values()
    ]
    assert histogram_specs and all(
        spec.tree.size[spec.nodes].sum() <= spec.tree.size[0] / 2
        for spec in histogram_specs
    )


def test_distributed_splits_are_unchanged_when_histograms_are_too_large_to_cache(
    matrix, monkeypatch
):
    expected = collect_train_predictions(
        FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS), matrix
    )
    monkeypatch.setattr(tree_growth, "TASK_ROWS", 400)
    monkeypatch.setattr(
        tree_growth,
        "is_holdable",
        lambda node_count, _: node_count <= FOREST_PARAMS["n_estimators"],
    )
    assert collect_train_predictions(
        FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS), matrix
    ) == pytest.approx(expected)


def test_candidates_are_scored_without_storing_trees(matrix, monkeypatch):
    fold_col, expected = F.col("fare_id") % 2, []
    for fold_index in range(2):
        fold_matrix = FeatureMatrix(
            matrix.train.withColumn("is_test", fold_col == fold_index), matrix.encoding
        )
        expected.append(
            FareModel.fit(fold_matrix, "RandomForest", **FOREST_PARAMS)
            .measured_on(fold_matrix)
            .metrics["test_rmse"]
            ** 2
        )
    monkeypatch.setattr(
        Branches, "read", lambda *_: pytest.fail("The branches were stored")
    )
    assert TreeTrainer(matrix, fold_col, 2).held_out_errors(
        "RandomForest", [FOREST_PARAMS]
    ) == [pytest.approx(expected)]


def test_boosting_limits_tasks_per_pass_and_matches_exact_greedy_trees(
    matrix, points, monkeypatch
):
    monkeypatch.setattr(tree_growth, "TASK_ROWS", 400)
    monkeypatch.setattr(tree_rows, "CELLS_PER_PARTITION", 2 * ROW_COUNT)
    splits_spy = spy(monkeypatch, tree_boosting, "splits_on_spark")
    model = FareModel.fit(
        matrix,
        "GradientBoosting",
        n_estimators=2,
        max_depth=3,
        learning_rate=0.3,
        subsample=1.0,
    )
    assert [call.args[0].getNumPartitions() for call in splits_spy.call_args_list] == [
        2
    ] * 6
    (x, y), initial_preds = points, greedy_tree_predictions(*points, 3, 2, 1)
    assert collect_train_predictions(model, matrix) == pytest.approx(
        initial_preds + 0.3 * greedy_tree_predictions(x, y - initial_preds, 3, 2, 1)
    )


def test_max_rows_per_wave_is_higher_with_fewer_features():
    narrow, wide = (
        FeatureBins([[0.5]] * feature_count, []) for feature_count in (5, 80)
    )
    assert (
        tree_growth.max_rows_per_wave(narrow, 800_000)
        >= 20 * 800_000
        > 4 * tree_growth.max_rows_per_wave(wide, 800_000)
    )
    assert tree_growth.max_rows_per_wave(wide, 10**9) == tree_growth.WAVE_TREES * 10**9


def test_holdout_predictions_score_only_test_rows(matrix, monkeypatch):
    model = FareModel.fit(matrix, "DecisionTree", max_depth=3)
    expected = (
        model.pairs(matrix)
        .where("is_test")
        .select("fare_id", "actual_fare", "estimated_fare")
        .collect()
    )
    predict_spy = spy(monkeypatch, trees, "with_predictions")
    assert sorted(
        row[:3] for row in model.test_predictions(matrix).collect()
    ) == sorted(expected)
    assert predict_spy.call_args.args[0].count() == 50


def test_category_lookups_are_excluded_from_whole_stage_codegen(
    spark, tmp_path, capsys
):
    history(
        spark, {"airline": "A"}, {"airline": "B"}, {"airline": "C", "is_test": True}
    ).write.parquet(f"{tmp_path}/t")
    encoded_df = FeatureMatrix.from_tickets(
        spark.read.parquet(f"{tmp_path}/t"), "fare_id"
    ).rows
    encoded_df.explain()
    (projection,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "array_position" in line
    )
    assert projection.lstrip("+- ").startswith("Project")
    first_index, second_index, unseen_index = (
        row.hot_airline for row in sorted(encoded_df.collect())
    )
    assert (second_index - first_index, unseen_index) == (1, None)
