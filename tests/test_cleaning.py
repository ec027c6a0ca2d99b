"""Tests for the cleaning rules, using a few tickets with synthetic data quality issues."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareloom.operators import cleaning
from fareloom.schema import LEAKY_FIELDS, MODEL_INPUTS, SchemaError
from tests.compare import assert_same_rows
from tests.samples import frame, history, raw_tickets


@pytest.fixture
def raw(spark):
    return raw_tickets(
        spark,
        {"source_code": "dac ", "source_name": "dacca", "seasonality": "NA"},
        {"source_code": "dac ", "source_name": "dacca", "seasonality": None},
        {"source_code": "DAC", "source_name": "dacca", "seasonality": None},
        {"base_fare_bdt": "-100", "duration_hrs": "-1", "arrival_at": "soon"},
        {"total_fare_bdt": "-5", "days_before_departure": "1.5d"},
        {"total_fare_bdt": "", "base_fare_bdt": "-100"},
        {
            "departure_at": "invalid-date",
            "total_fare_bdt": "tbd",
            "tax_surcharge_bdt": None,
        },
        {
            "departure_at": "invalid-date",
            "total_fare_bdt": "tbd",
            "tax_surcharge_bdt": "n/a",
        },
    )


def test_cleaning_rules_apply_in_order(raw):
    cleaned_df = cleaning.clean(raw)
    assert not {"unnamed_0", *LEAKY_FIELDS} & set(cleaned_df.columns)
    arrival = datetime(2025, 6, 2, 11)
    assert_same_rows(
        cleaned_df.select(
            "row_id",
            "arrival_at",
            "duration_hrs",
            "total_fare_bdt",
            "days_before_departure",
        ),
        [
            (1, arrival, 1.0, 4600.0, 12.0),
            (3, arrival, 1.0, 4600.0, 12.0),
            (4, None, -1.0, 4600.0, 12.0),
            (5, arrival, 1.0, 4600.0, None),
        ],
    )
    categories_df = cleaned_df.select(
        "source_code",
        "source_name",
        "destination_name",
        "departure_weekday",
        "departure_season",
    )
    assert_same_rows(
        categories_df.distinct(), [("DAC", "Dhaka", "Cox'S Bazar", 0, "monsoon")]
    )


def test_missing_required_columns_are_reported_in_order(raw):
    with pytest.raises(SchemaError, match="airline.*destination_code.*total_fare_bdt"):
        cleaning.clean(raw.drop("total_fare_bdt", "airline", "destination_code"))


def test_deduplication_ignores_index_columns_but_not_other_columns(spark):
    duplicates_df = raw_tickets(spark, {}, {})
    assert (
        cleaning.clean(duplicates_df.withColumn(" Index ", F.col("row_id"))).count()
        == 1
    )
    assert (
        cleaning.clean(
            duplicates_df.withColumn("Unnamed: 0.1", F.col("unnamed_0"))
        ).count()
        == 1
    )
    assert (
        cleaning.clean(duplicates_df.withColumn("seat", F.col("row_id"))).count() == 2
    )


def test_alignment_uses_supplied_calendar_inputs_when_departure_is_missing(spark):
    input_df = frame(
        spark,
        "input_id bigint, departure_month string, source_code string",
        [(1, "7", " dac")],
    )
    (row,) = cleaning.align_to_inputs(input_df, "input_id").collect()
    assert row.asDict() == {
        "input_id": 1,
        **dict.fromkeys(MODEL_INPUTS),
        "departure_month": 7.0,
        "source_code": "DAC",
    }


def test_null_markers_are_preserved_as_text_in_typed_tickets(spark):
    aligned_df = cleaning.align_to_inputs(
        history(spark, {"airline": "NA"}, {"airline": None}), "fare_id", is_raw=False
    )
    assert_same_rows(aligned_df.select("airline"), [("NA",), (None,)])
