"""Tests for user-supplied columns, time formats, targets and precomputed features."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from fareloom.models.fare_model import FareModel
from fareloom.models.matrix import FeatureMatrix
from fareloom.operators import cleaning
from fareloom.operators.reading import with_inferred_times
from tests.by_hand import parse_timestamps
from tests.compare import assert_same_rows
from tests.running import run
from tests.samples import frame, history, raw_tickets

TIMESTAMP_STRINGS = [
    "2025-03-04 10:20:30",
    "2025-03-04T10:20:30",
    "2025-03-04 10:20",
    "2025-03-04",
    "03/04/2025 10:20",
    "13/04/2025 10:20",
    "2025-02-30",
    " 2025-03-04",
    "3/4/2025 10:20",
    None,
]
PRESPLIT_CSVS = {
    "train_features": "a,b\n1,2\n3,5",
    "train_labels": "y\n1\n2",
    "test_features": "b,a\n1,2",
    "test_labels": "y\n3",
}


def test_custom_target_is_used_as_label_and_excluded_from_features(spark):
    tickets = history(
        spark, {"duration_hrs": 2.0}, {"duration_hrs": None}, {"is_test": True}
    )
    tickets = tickets.withColumn("is_flexible", F.lit(True))
    matrix = FeatureMatrix.from_tickets(tickets, "fare_id", target="duration_hrs")
    assert_same_rows(matrix.rows.select("fare_id", "label"), [(1, 2.0), (3, 1.0)])
    assert {"duration_hrs", "total_fare_bdt", "is_flexible"} & set(
        matrix.encoding.input_names
    ) == {"is_flexible"}
    assert (
        "predicted_duration_hrs"
        in FareModel.fit(matrix, "Ridge", alpha=1.0).test_predictions(matrix).columns
    )


def test_time_format_is_inferred_from_first_value_per_group(spark):
    groups = [[None, first, *TIMESTAMP_STRINGS] for first in TIMESTAMP_STRINGS] + [
        [None]
    ]
    rows = [
        (group, position, text)
        for group, texts in enumerate(groups)
        for position, text in enumerate(texts)
    ]
    actual_df = with_inferred_times(
        frame(spark, "file int, position int, arrival_at string", rows),
        ["file"],
        "position",
    )
    expected = [
        (group, i, *parsed)
        for group, texts in enumerate(groups)
        for i, parsed in enumerate(parse_timestamps(texts))
    ]
    assert_same_rows(
        actual_df.select("file", "position", "arrival_format", "arrival_at"), expected
    )


@pytest.mark.parametrize(
    ("time_format", "months"),
    [("day_first", [4, 4]), ("infer", [3]), ("mixed", [3, 4])],
)
def test_cleaning_respects_time_format(spark, time_format, months):
    raw_df = raw_tickets(
        spark, *({"departure_at": text} for text in ["NA", *TIMESTAMP_STRINGS[4:]])
    )
    cleaned_rows = (
        cleaning.clean(raw_df, time_format=time_format).orderBy("row_id").collect()
    )
    assert [ticket.departure_month for ticket in cleaned_rows] == months
    assert cleaned_rows[0].arrival_at == (
        None if time_format == "day_first" else datetime(2025, 6, 2, 11)
    )
    assert cleaning.rejected(raw_df, time_format=time_format).count() == 7 - len(months)
