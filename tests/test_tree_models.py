"""Check tree models against an exact greedy reference implementation and for accuracy on held-out rows."""

import numpy as np
import pytest
from fareloom.models.fare_model import FareModel
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.trees import TreeTrainer
from fareloom.operators.sampling import sample_folds
from tests.by_hand import DenseMatrix, greedy_tree_predictions
from tests.compare import assert_same_rows
from tests.samples import history

FOREST_PARAMS = {
    "n_estimators": 100,
    "max_depth": 4,
    "max_features": "0.7",
    "min_samples_split": 10,
}
BOOSTING_PARAMS = {
    "n_estimators": 6,
    "max_depth": 2,
    "learning_rate": 0.5,
    "subsample": 0.85,
}


@pytest.fixture(scope="module")
def points():
    """Generate features (duration, days before departure, airline) and a nonlinear fare target."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, [12, 9, 2], (300, 3)).astype(float)
    return x, 4000 + 150 * (x[:, 0] - 5) ** 2 + 900 * (x[:, 1] < 3) * x[
        :, 2
    ] + rng.normal(0, 60, 300)


@pytest.fixture(scope="module")
def tickets(spark, points):
    overrides = [
        {
            "duration_hrs": hours,
            "days_before_departure": days,
            "airline": str(airline),
            "total_fare_bdt": fare,
            "is_test": i >= 240,
        }
        for i, ((hours, days, airline), fare) in enumerate(zip(*points))
    ]
    return history(spark, *overrides)


@pytest.fixture(scope="module")
def matrix(tickets):
    return FeatureMatrix.from_tickets(tickets, "fare_id")


@pytest.mark.parametrize(
    ("depth", "min_split", "min_leaf"),
    [(3, 2, 1), (None, 20, 1), (6, 30, 8), (None, 10, 5)],
)
def test_decision_tree_matches_exact_greedy_tree(
    matrix, points, depth, min_split, min_leaf
):
    model = FareModel.fit(
        matrix,
        "DecisionTree",
        max_depth=depth,
        min_samples_split=min_split,
        min_samples_leaf=min_leaf,
    )
    predicted = [
        row.estimated_fare
        for row in model.pairs(matrix).where("not is_test").orderBy("fare_id").collect()
    ]
    x, y = points
    assert predicted == pytest.approx(
        greedy_tree_predictions(x[:240], y[:240], depth or 30, min_split, min_leaf)
    )


def test_boosting_updates_are_scaled_by_learning_rate(matrix, points):
    model = FareModel.fit(
        matrix,
        "GradientBoosting",
        n_estimators=3,
        max_depth=2,
        learning_rate=0.3,
        subsample=1.0,
    )
    predicted = [
        row.estimated_fare
        for row in model.pairs(matrix).where("not is_test").orderBy("fare_id").collect()
    ]
    x, y = (values[:240] for values in points)
    expected = greedy_tree_predictions(x, y, 2, 2, 1)
    for _ in range(2):
        expected = expected + 0.3 * greedy_tree_predictions(x, y - expected, 2, 2, 1)
    assert predicted == pytest.approx(expected)


def test_forest_r2_matches_exact_greedy_forest(matrix, points):
    (x, y), rng = points, np.random.default_rng(0)

    def sample_features(feature_count: int) -> np.ndarray:
        return rng.choice(feature_count, round(0.7 * feature_count), replace=False)

    x_encoded = np.column_stack([x, 1 - x[:, 2]])
    x_padded = np.pad(
        x_encoded, [(0, 0), (0, matrix.encoding.feature_count - x_encoded.shape[1])]
    )
    tree_preds = [
        greedy_tree_predictions(
            x_padded[bootstrap_idx],
            y[bootstrap_idx],
            4,
            10,
            1,
            x_padded[240:],
            sample_features,
        )
        for bootstrap_idx in rng.integers(0, 240, (100, 240))
    ]
    expected_r2 = (
        1 - np.mean((np.mean(tree_preds, axis=0) - y[240:]) ** 2) / y[240:].var()
    )
    metrics = (
        FareModel.fit(matrix, "RandomForest", **FOREST_PARAMS)
        .measured_on(matrix)
        .metrics
    )
    assert metrics["test_r2"] == pytest.approx(expected_r2, abs=0.03)


def test_forest_respects_min_samples_split(matrix):
    model = FareModel.fit(
        matrix, "RandomForest", **FOREST_PARAMS | {"min_samples_split": 1000}
    )
    assert model.pairs(matrix).select("estimated_fare").distinct().count() == 1
    assert not any(model.regressor.importances())


@pytest.mark.parametrize(
    ("family", "params"),
    [
        ("DecisionTree", {"max_depth": 6}),
        ("RandomForest", FOREST_PARAMS),
        ("GradientBoosting", BOOSTING_PARAMS),
    ],
)
def test_models_fit_reload_and_are_independent_of_partitioning(
    spark, tickets, matrix, tmp_path, family, params
):
    model = FareModel.fit(matrix, family, **params).measured_on(matrix)
    assert model.metrics["test_r2"] > 0.85
    assert sum(model.regressor.importances()) == pytest.approx(1)
    assert (
        model.feature_impacts().where("impact_rank = 1").first().feature_name
        == "num__Duration (hrs)"
    )

    model.save(str(tmp_path))
    reloaded = FareModel.load(spark, str(tmp_path))
    assert reloaded.card() == model.card()
    assert_same_rows(reloaded.pairs(matrix), model.pairs(matrix))
    repartitioned = FeatureMatrix.from_tickets(tickets.repartition(3), "fare_id")
    assert_same_rows(
        FareModel.fit(repartitioned, family, **params).pairs(repartitioned),
        model.pairs(matrix),
    )


@pytest.mark.parametrize(
    ("family", "candidates"),
    [
        ("GradientBoosting", [BOOSTING_PARAMS | {"n_estimators": 3}, BOOSTING_PARAMS]),
        (
            "DecisionTree",
            [
                {"max_depth": 5, "min_samples_split": 40},
                {"max_depth": 5, "min_samples_split": 2},
            ],
        ),
    ],
)
def test_shared_fit_scores_match_separate_fits(matrix, family, candidates):
    trainer = TreeTrainer(matrix, sample_folds(matrix.train, "fare_id", 1.0, 2), 2)
    shared_errors = trainer.held_out_errors(family, candidates)
    np.testing.assert_allclose(
        shared_errors,
        [trainer.held_out_errors(family, [candidate])[0] for candidate in candidates],
    )
    assert sum(shared_errors[0]) > sum(shared_errors[1])


@pytest.fixture(scope="module")
def baseline_r2(medium_dir):
    dense = DenseMatrix(medium_dir)
    assert dense.train.sum() >= 5000
    return dense.metrics(*dense.ridge(0))["test_r2"]


def test_tree_splits_on_rare_single_row_categories(spark):
    overrides = [
        {"airline": f"rare {i}", "total_fare_bdt": 9000.0} for i in range(5)
    ] + [{}] * 60_000
    matrix = FeatureMatrix.from_tickets(history(spark, *overrides), "fare_id")
    assert (
        FareModel.fit(matrix, "DecisionTree").measured_on(matrix).metrics["train_rmse"]
        == 0
    )
