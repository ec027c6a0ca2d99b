"""End-to-end tests for pipeline stages, their execution order and their entry points."""

import json

import pytest
from fareloom.models.matrix import FeatureMatrix
from fareloom.queries.cleaning import (
    CLEAN_TICKETS_SQL,
    CLEANING_REPORT_SQL,
    preprocess_tickets,
    train_test_split,
)
from fareloom.queries.pricing import ALIGN_SCORING_INPUTS_SQL
from fareloom.schema import CATEGORICAL_INPUTS, HEADERS, NUMERIC_INPUTS
from fareloom.sources.tables import read_table, table_location
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.running import run
from tests.samples import raw_tickets


def test_preprocessing_counts(spark, rough_dir):
    row = preprocess_tickets(spark, rough_dir).first()
    report_rows = sql_rows(
        f"from ({CLEANING_REPORT_SQL}) where column_name = 'all'", rough_dir
    )
    is_test = dict(train_test_split(spark, rough_dir).collect())
    train = [
        ticket
        for ticket in sql_rows(CLEAN_TICKETS_SQL, rough_dir)
        if not is_test[ticket["row_id"]]
    ]
    categories = {
        (name, ticket[name])
        for ticket in train
        for name in CATEGORICAL_INPUTS
        if ticket[name] is not None
    }
    expected_sizes = {
        "train_rows": len(train),
        "test_rows": sum(is_test.values()),
        "processed_feature_count": 5 + len(categories),
    }
    assert (
        row.asDict()
        == {entry["metric"]: entry["row_count"] for entry in report_rows}
        | expected_sizes
    )


def test_preprocessing_rerun_overwrites_previous_output(
    spark, small_dir, rough_dir, tmp_path
):
    run("preprocess", input=table_location(rough_dir, "raw_tickets"), output=tmp_path)
    run(
        "preprocess",
        input=table_location(small_dir, "raw_tickets"),
        output=tmp_path,
        test_share=0.5,
        scaler="minmax",
    )
    clean_df = spark.read.parquet(str(tmp_path / "clean_tickets"))
    assert_matches_sql(clean_df, CLEAN_TICKETS_SQL, small_dir)
    labels = spark.read.parquet(
        str(tmp_path / "train_labels"), str(tmp_path / "test_labels")
    )
    assert_same_rows(labels, clean_df.select("row_id", "total_fare_bdt"))

    matrix = FeatureMatrix.load(spark, str(tmp_path))
    report = json.loads((tmp_path / "preprocessing_report.json").read_text())
    assert report["split"] == {"test_share": 0.5, "seed": 42, **matrix.check()}
    assert report["split"]["test_rows"] == (report["cleaning"]["output_rows"] + 1) // 2
    assert report["preprocessing"]["numeric_feature_columns"] == [
        HEADERS[name] for name in NUMERIC_INPUTS
    ]
    assert matrix.train.selectExpr(
        "min(scaled_duration_hrs)", "max(scaled_duration_hrs)"
    ).first() == (0, 1)


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("ingest", "ticket_exports", "raw_tickets"),
        ("merge", "ticket_exports", "tickets"),
        ("quarantine", "raw_tickets", "quarantine"),
        ("stream-clean", "raw_tickets", "clean_tickets"),
        ("stream-routes", "fare_history", "route_fares"),
        ("stream-status", "predict_requests", "hourly_status"),
    ],
)
def test_command_writes_non_empty_output(
    spark, small_dir, tmp_path, command, table, written
):
    run(command, input=table_location(small_dir, table), output=tmp_path)
    assert not spark.read.parquet(str(tmp_path / written)).isEmpty()
