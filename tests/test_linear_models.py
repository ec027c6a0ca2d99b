"""Tests for least squares, ridge and lasso regression, using dense NumPy fits as the reference."""

import json

import numpy as np
import pytest

from fareloom.models import linear, product_sums
from fareloom.models.fare_model import FareModel
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.vectors import with_feature_vector
from fareloom.operators import joins
from fareloom.operators.sampling import sample_folds
from fareloom.queries.features import read_train_rows
from tests.by_hand import DenseMatrix
from tests.samples import history


@pytest.fixture(scope="module", params=["medium_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def dense(data_dir):
    return DenseMatrix(data_dir)


def assert_metrics_match(row, expected: dict, tolerance: float = 1e-7):
    common_metrics = {name: value for name, value in expected.items() if name in row}
    assert common_metrics and {
        name: row[name] for name in common_metrics
    } == pytest.approx(common_metrics, rel=tolerance)


@pytest.fixture(scope="module")
def cv_rmse(spark, data_dir, dense):
    train_df = read_train_rows(spark, data_dir)
    fold_by_id = dict(
        train_df.select("fare_id", sample_folds(train_df, "fare_id", 0.25, 3))
        .dropna()
        .collect()
    )
    folds = np.array([fold_by_id.get(fare_id, -1) for fare_id in dense.ids])

    def compute_validation_mse(fit, alpha: float, fold: int) -> float:
        weights, intercept = fit(alpha, (folds >= 0) & (folds != fold))
        return np.mean((dense.y - dense.x @ weights - intercept)[folds == fold] ** 2)

    return lambda fit, alpha: np.sqrt(
        np.mean([compute_validation_mse(fit, alpha, fold) for fold in range(3)])
    )


def tariff_tickets(
    spark, num_tickets: int, num_tariffs: int
) -> tuple[FeatureMatrix, np.ndarray, np.ndarray, np.ndarray]:
    """Return a matrix of many rare tariffs, each mostly on one airline, plus its feature, label and train mask arrays."""
    rng = np.random.default_rng(2)
    tariffs = rng.integers(num_tariffs, size=num_tickets).tolist()
    overrides = [
        {
            "airline": f"A{(tariff + (n % 10 == 0)) % 7}",
            "seasonality": f"T{tariff}",
            "duration_hrs": hours,
            "total_fare_bdt": 900 * hours + 700 * (tariff % 7) + tariff + noise,
            "is_test": n % 5 == 0,
        }
        for n, (tariff, hours, noise) in enumerate(
            zip(
                tariffs, rng.uniform(1, 9, num_tickets), rng.normal(0, 300, num_tickets)
            )
        )
    ]
    matrix = FeatureMatrix.from_tickets(
        history(spark, *overrides).coalesce(2), "fare_id"
    )
    rows = (
        with_feature_vector(matrix.rows, matrix.encoding).orderBy("fare_id").collect()
    )
    return matrix, *map(
        np.array,
        zip(*((row.features.toArray(), row.label, not row.is_test) for row in rows)),
    )


@pytest.fixture(scope="module")
def wide(spark):
    return tariff_tickets(spark, 6000, 2600)


@pytest.mark.parametrize(
    ("family", "alpha"), [("LinearRegression", 0.0), ("Ridge", 0.001), ("Ridge", 10.0)]
)
def test_wide_matrix_predictions_match_closed_form_solution(
    wide, monkeypatch, family, alpha
):
    matrix, x, y, is_train = wide
    assert matrix.encoding.feature_count > 2048
    centered = x - x[is_train].mean(axis=0)
    gram = centered[is_train].T @ centered[is_train] + alpha * np.eye(x.shape[1])
    expected = (
        centered
        @ (
            np.linalg.pinv(gram, 1e-11, hermitian=True)
            @ (y[is_train] @ centered[is_train])
        )
        + y[is_train].mean()
    )
    monkeypatch.setattr(joins, "INLINE_VALUES", 100)
    predictions = (
        FareModel.fit(matrix, family, alpha=alpha)
        .pairs(matrix)
        .orderBy("fare_id")
        .collect()
    )
    assert [row.estimated_fare for row in predictions] == pytest.approx(
        expected, abs=1e-5 * y.std()
    )


def test_wide_matrix_lasso_satisfies_kkt_conditions(wide):
    matrix, x, y, is_train = wide
    regressor = FareModel.fit(matrix, "Lasso", alpha=0.5).regressor
    weights = np.array(regressor.coefficients)
    negative_gradient = (
        (y - x @ weights - regressor.intercept)[is_train] @ x[is_train] / is_train.sum()
    )
    assert 100 < np.count_nonzero(weights) < 2000
    assert negative_gradient[weights != 0] == pytest.approx(
        0.5 * np.sign(weights[weights != 0]), rel=1e-3
    )
    assert np.abs(negative_gradient).max() <= 0.5005


def test_fit_is_unchanged_when_product_sums_exceed_collect_limit(spark, monkeypatch):
    matrix, *_ = tariff_tickets(spark, 200, 20)
    collected = FareModel.fit(matrix, "Ridge", alpha=0.001).regressor
    monkeypatch.setattr(product_sums, "COLLECTED_CELLS", 0)
    stored = FareModel.fit(matrix, "Ridge", alpha=0.001).regressor
    assert stored.coefficients == pytest.approx(collected.coefficients, abs=1e-6)


def test_constant_fare_yields_intercept_only_model(spark):
    matrix = FeatureMatrix.from_tickets(
        history(spark, {"airline": "a"}, {"duration_hrs": 3.0}, {"is_test": True}),
        "fare_id",
    )
    for family in linear.LINEAR_FAMILIES:
        regressor = FareModel.fit(matrix, family, alpha=1.0).regressor
        assert (regressor.intercept, any(regressor.coefficients)) == (4600.0, False)
