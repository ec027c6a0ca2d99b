from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding, EncodingRules
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.vectors import with_feature_vector
from fareloom.queries.features import (
    encode_feature_matrix,
    fit_preprocessor,
    read_matrix,
)
from fareloom.schema import SchemaError
from tests.by_hand import DenseMatrix
from tests.compare import assert_same_rows
from tests.samples import frame, history

INPUT_SCHEMA = "id int, duration_hrs double, airline string"


@pytest.mark.parametrize(
    ("rule", "fill"),
    [("median", 3.5), ("mean", 5.0), ("most_frequent", 2.0), ("constant", 0.0)],
)
@pytest.mark.parametrize("scaler", ["standard", "minmax"])
def test_numeric_imputation_and_scaling(spark, rule, fill, scaler):
    values = [2.0, 2.0, 5.0, 5.0, 1.0, 15.0, None, None]
    train_df = frame(spark, "id int, duration_hrs double", list(enumerate(values)))
    imputed = np.array([fill if value is None else value for value in values])
    offset, scale = (
        (imputed.mean(), imputed.std())
        if scaler == "standard"
        else (imputed.min(), np.ptp(imputed))
    )
    encoding = Encoding.fit(train_df, EncodingRules(numeric_fill=rule, scaler=scaler))
    assert_same_rows(
        encoding.encode(train_df, ["id"]),
        list(enumerate(((imputed - offset) / scale).tolist())),
    )


@pytest.mark.parametrize(
    ("rule", "indexes"),
    [("most_frequent", [0, 1, 0, None]), ("constant", [0, 2, 1, None])],
)
def test_categorical_imputation_and_indexing(spark, rule, indexes):
    df = frame(
        spark, "id int, airline string", list(enumerate(["a", "z", None, "unseen"]))
    )
    encoding = Encoding.fit(df.where("id < 3"), EncodingRules(categorical_fill=rule))
    assert_same_rows(encoding.encode(df, ["id"]), list(enumerate(indexes)))


def test_rejects_unknown_scaler():
    with pytest.raises(ValueError, match="scaler must be one of standard, minmax"):
        EncodingRules(scaler="robust")


def test_constant_input_is_centered_but_not_scaled(spark):
    encoding = Encoding.fit(
        frame(spark, INPUT_SCHEMA, [(1, 0.1, "a")] * 9 + [(2, None, "a")]).repartition(
            3
        )
    )
    assert_same_rows(
        encoding.encode(frame(spark, INPUT_SCHEMA, [(1, 0.1, "a"), (2, 2.1, "a")]), []),
        [(0.0, 1), (2.0, 1)],
    )


def test_all_null_training_column_produces_no_feature(spark, tmp_path):
    matrix = FeatureMatrix.from_tickets(
        history(spark, {"duration_hrs": None, "airline": None}, {"is_test": True}),
        "fare_id",
    )
    encoded_df = matrix.with_hot_indexes(str(tmp_path)).select(
        "scaled_duration_hrs", "hot_indexes", "feature_count"
    )
    assert_same_rows(encoded_df, [(None, list(range(4, 14)), 14)] * 2)


def test_encoding_fitted_on_empty_table_lists_all_inputs(spark, empty_dir):
    summary_df = fit_preprocessor(spark, empty_dir).select(
        "missing_count", "fill_number", "category_count"
    )
    assert_same_rows(summary_df, [(0, None, None)] * 5 + [(0, None, 0)] * 11)


def test_saved_encoding_round_trips_with_low_and_high_cardinality(spark, tmp_path):
    df = spark.range(900).selectExpr(
        "id",
        "id / 7 as duration_hrs",
        "string(id % 300) as airline",
        "'x' as stopovers",
    )
    encoding = Encoding.fit(df)
    assert [entry.offsets is None for entry in encoding.categorical] == [True, False]
    encoding.save(str(tmp_path))
    encoded_df = Encoding.load(spark, str(tmp_path)).encode(df, ["id"])
    assert_same_rows(encoded_df, encoding.encode(df, ["id"]), tolerance=0)
    sorted_categories = sorted(map(str, range(300)))
    assert_same_rows(
        encoded_df.drop("scaled_duration_hrs"),
        [(n, 1 + sorted_categories.index(str(n % 300)), 301) for n in range(900)],
    )


def test_feature_vectors_and_names_match_dense_matrix(spark, rough_dir):
    dense = DenseMatrix(rough_dir)
    matrix = read_matrix(spark, rough_dir)
    rows = (
        with_feature_vector(matrix.rows, matrix.encoding).orderBy("fare_id").collect()
    )
    np.testing.assert_allclose(
        [row.features.toArray() for row in rows], dense.x, atol=1e-9
    )
    assert (
        encode_feature_matrix(spark, rough_dir)
        .schema["hot_indexes"]
        .metadata["feature_names"]
        == dense.names
    )


def test_wide_matrix_persists_feature_names(spark, tmp_path):
    matrix = FeatureMatrix.from_tickets(
        history(spark, *({"airline": f"{n:03}"} for n in range(300))), "fare_id"
    )
    vocabulary_path = (
        matrix.with_hot_indexes(str(tmp_path))
        .schema["hot_indexes"]
        .metadata["vocabulary"]
    )
    names = dict(
        spark.read.parquet(vocabulary_path)
        .select("feature_index", "feature_name")
        .collect()
    )
    assert (len(names), names[304]) == (
        matrix.encoding.feature_count,
        "cat__Airline_299",
    )


def test_rejects_invalid_matrices(spark, tmp_path):
    matrix = FeatureMatrix.from_tickets(
        history(spark, {}, {}, {"is_test": True}), "fare_id"
    )
    assert matrix.check() == {"train_rows": 2, "test_rows": 1}
    with pytest.raises(ValueError, match="Neither side may be empty"):
        replace(matrix, rows=matrix.train).check()
    for column in ("label", "scaled_duration_hrs"):
        with pytest.raises(ValueError, match="1 rows lack their label or a feature"):
            replace(
                matrix,
                rows=matrix.rows.withColumn(
                    column, F.expr("if(fare_id = 1, null, 1D)")
                ),
            ).check()

    matrix.save(str(tmp_path))
    assert_same_rows(FeatureMatrix.load(spark, str(tmp_path)).rows, matrix.rows)
    matrix.rows.drop("is_test", "hot_airline").write.parquet(
        str(tmp_path / "test"), mode="overwrite"
    )
    with pytest.raises(SchemaError, match="hot_airline"):
        FeatureMatrix.load(spark, str(tmp_path))
