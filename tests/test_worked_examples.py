"""Tests against hand-computed results for small inputs that include ties and nulls."""

import json
from datetime import date, datetime

from fareloom.operators import (
    evaluation,
    interpretation,
    model_inputs,
    prices,
    quotes,
    routes,
    sampling,
)
from fareloom.operators.quantiles import QUARTILES
from tests.compare import assert_same_rows
from tests.samples import frame, history

FARE_SCHEMA = "fare_id bigint, route string, total_fare_bdt double"


def route_fares(spark):
    """Build sample fares where route a has Q1 = 20 and Q3 = 40, giving IQR fences of -10 and 70."""
    fares = {
        "a": [-11.0, -10.0, 20.0, 25.0, 30.0, 35.0, 40.0, 60.0, 71.0, None],
        "b": [5.0, 5.0],
        "c": [1.0, 9.0],
    }
    rows = [(route, fare) for route, amounts in fares.items() for fare in amounts]
    return frame(
        spark, FARE_SCHEMA, [(fare_id, *row) for fare_id, row in enumerate(rows, 1)]
    )


def test_boxplots(spark):
    fares = route_fares(spark)
    actual = routes.compute_boxplots(
        fares, prices.compute_fare_statistics(fares, ["route"], QUARTILES), count=2
    )
    assert_same_rows(
        actual,
        [
            ("a", 10, -10.0, 20.0, 30.0, 40.0, 60.0, 2),
            ("b", 2, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )


def test_fare_equal_to_iqr_fence_is_not_an_outlier(spark):
    expected = [
        (1, "a", -11.0, -10.0, 70.0, "low"),
        (9, "a", 71.0, -10.0, 70.0, "high"),
    ]
    assert_same_rows(routes.find_fare_outliers(route_fares(spark)), expected)


def make_labelled_fares(spark):
    rows = [
        ("a", "winter", "early", 10.0),
        ("a", "winter", "early", 30.0),
        ("a", "monsoon", "unknown", 4.0),
        ("a", "monsoon", "late", 36.0),
        ("a", "pre_monsoon", "unknown", 0.0),
        ("a", "pre_monsoon", "late", None),
        ("b", "winter", "late", 99.0),
        ("c", "winter", "late", None),
    ]
    return frame(
        spark,
        "route string, departure_season string, booking_window string, total_fare_bdt double",
        rows,
    )


def test_cheapest_booking_options(spark):
    expected = [
        ("a", 5, 16.0, "monsoon", 20.0, "early", 20.0),
        ("b", 1, 99.0, None, None, None, None),
    ]
    assert_same_rows(
        routes.find_cheapest_booking_options(make_labelled_fares(spark), min_support=2),
        expected,
    )


def test_hotspots(spark):
    expected = [
        ("monsoon", "a", 1, 2, 20.0, 20.0, 36.0),
        ("winter", "a", 2, 2, 20.0, 20.0, 30.0),
    ]
    assert_same_rows(
        prices.hotspots(make_labelled_fares(spark), min_support=2), expected
    )


def test_lead_time_slopes(spark):
    points_by_route = {
        "a": [(0, 10), (1, 6), (2, 8), (None, 1)],
        "flat": [(1, 5), (2, 5)],
        "one day": [(3, 1), (3, 2), (4, None)],
    }
    rows = [
        (route, *point) for route, points in points_by_route.items() for point in points
    ]
    schema = "route string, days_before_departure double, total_fare_bdt double"
    actual = routes.fit_lead_time_slopes(frame(spark, schema, rows))
    assert_same_rows(
        actual,
        [
            ("a", 3, -1.0, 9.0, 0.25),
            ("flat", 2, 0.0, 5.0, 1.0),
            ("one day", 2, None, None, None),
        ],
    )


def test_airline_price_positions(spark):
    rows = [("b", 150.0), ("a", 150.0), (None, 80.0), ("c", 20.0), ("d", None)]
    statistics = prices.compute_fare_statistics(
        frame(spark, "airline string, total_fare_bdt double", rows), ["airline"]
    )
    expected = [(1, None, 80.0, -20.0), (2, "a", 150.0, 50.0), (3, "b", 150.0, 50.0)]
    assert_same_rows(
        prices.compute_price_positions(prices.rank_airlines(statistics), count=3),
        expected,
    )


def test_leaderboard(spark):
    predictions = [
        ("b", True, 15.0),
        ("a", True, 11.0),
        ("a", True, 3.0),
        ("a", False, 0.0),
        ("c", True, 16.0),
    ]
    rows = [
        ("x", *row, 10.0)
        for row in [*predictions, ("c", True, None), ("d", False, 10.0)]
    ]
    schema = "contest string, model string, is_test boolean, estimated_fare double, actual_fare double"
    expected = [
        ("x", "a", 2, 5.0, 1, True),
        ("x", "b", 1, 5.0, 2, False),
        ("x", "c", 1, 6.0, 3, False),
    ]
    assert_same_rows(
        evaluation.build_leaderboard(frame(spark, schema, rows), "contest", "model"),
        expected,
    )


def test_form_options(spark):
    rows = [
        (" b", "NaN", "x", "y"),
        ("b\t", " ", "x", "y"),
        ("Z", None, "x", "y"),
        (None, "", "x", "y"),
    ]
    schema = "airline string, seasonality string, stopovers string, cabin_class string"
    actual = quotes.form_options(frame(spark, schema, rows))
    fallbacks = [("seasonality", "Regular", 1), ("seasonality", "Holiday", 2)]
    observed = [
        ("airline", "Z", 1),
        ("airline", "b", 2),
        ("stopovers", "x", 1),
        ("cabin_class", "y", 1),
    ]
    assert_same_rows(actual, observed + fallbacks)


def make_flight_legs(spark):
    legs = [(" DAC", " ", "CXB"), ("DAC", " First", "BZL "), ("DAC", "Second", "CXB")]
    legs += [("dac", None, " "), (None, "x", "CXB")]
    fields = ("source_code", "source_name", "destination_code")
    return history(
        spark, *(dict(zip(fields, leg)) | {"destination_name": None} for leg in legs)
    )


def test_airport_names(spark):
    unnamed = [("source", "dac"), ("destination", "CXB"), ("destination", "BZL")]
    expected = [
        ("source", "DAC", "First"),
        *((*airport, "Not Available") for airport in unnamed),
    ]
    assert_same_rows(quotes.get_airport_names(make_flight_legs(spark)), expected)


def test_served_destinations(spark):
    assert_same_rows(
        quotes.get_served_destinations(make_flight_legs(spark)),
        [("DAC", ["BZL", "CXB"], 2)],
    )


def test_slider_bounds(spark):
    lead_times = (-2.7, 4.0, 7.0, 200.9, None)
    tickets = history(
        spark,
        *({"days_before_departure": days, "duration_hrs": None} for days in lead_times),
    )
    expected = [
        ("duration_hrs", 0.5, 8.0, 1.5),
        ("days_before_departure", -2.0, 200.0, 5.0),
    ]
    assert_same_rows(quotes.compute_slider_bounds(tickets), expected)


def test_form_records(spark):
    schema = "form_id bigint, submitted_at timestamp_ntz, departure_date date, duration_hrs double, "
    form = dict.fromkeys(quotes.CHOICE_FIELDS, "x") | {
        "form_id": 7,
        "source_code": "DAC",
        "stopovers": None,
    }
    form |= {
        "submitted_at": datetime(2026, 11, 4, 23),
        "departure_date": date(2026, 11, 4),
    }
    forms = frame(
        spark,
        schema + ", ".join(f"{field} string" for field in quotes.CHOICE_FIELDS),
        [form, form],
    )
    schedule = (1.0, 1, 11, 4, 2)
    airports = ("DAC", "First", "x", "Not Available")
    expected = (7, ["stopovers"], *schedule, "x", *airports, None, *"xxxxx")
    assert_same_rows(
        quotes.build_form_records(forms, make_flight_legs(spark)), [expected]
    )


def test_unseen_categories(spark):
    train_df = model_inputs.model_rows(history(spark, {}))
    overrides = [
        {"airline": "heron air"},
        {"airline": "heron air", "stopovers": " "},
        {"airline": None},
        {},
    ]
    actual = model_inputs.find_unseen_categories(
        model_inputs.model_rows(history(spark, *overrides)), train_df
    )
    assert_same_rows(
        actual, [("Airline", "heron air", 2, 50.0), ("Stopovers", " ", 1, 25.0)]
    )


def test_readiness(spark):
    unusable = [
        {"total_fare_bdt": None, "airline": None},
        {"total_fare_bdt": None, "departure_at": None},
    ]
    usable = [
        {},
        {"airline": None, "duration_hrs": None},
        {"is_test": True, "arrival_at": None},
    ]
    tickets = history(spark, *usable, *unusable)
    expected = [("train", 4, 2, 1, 2, 1, 2, False), ("test", 1, 0, 0, 1, 0, 0, True)]
    assert_same_rows(model_inputs.summarize_readiness(tickets), expected)


def test_input_schemas(spark):
    def make_report_json(numeric: list[str], categorical: list[str]) -> str:
        feature_columns = {
            "numeric_feature_columns": numeric,
            "categorical_feature_columns": categorical,
        }
        return json.dumps({"preprocessing": feature_columns})

    reports = [
        make_report_json(["b"], ["a", "b"]),
        make_report_json(["Base Fare (BDT)"], ["a"]),
        make_report_json([], []),
    ]
    rows = list(enumerate([*reports, make_report_json(["a"], [])[:-1], None]))
    actual = interpretation.extract_input_schemas(
        frame(spark, "run_id bigint, preprocessing_json string", rows)
    )
    valid = (0, "ok", [], ["b", "a", "b"], ["numeric", "categorical", "numeric"])
    rejected = [
        (1, "leaky", ["Base Fare (BDT)"]),
        (2, "no_columns", []),
        (3, "unreadable", []),
        (4, "unreadable", []),
    ]
    assert_same_rows(actual, [valid, *((*row, [], []) for row in rejected)])


def test_metric_overflowing_double_is_treated_as_missing(spark):
    summary = '{"best_model": {"model_name": "Ridge", "test_metrics": {"rmse": 1e999, "r2": -1e999, "mae": 2}}}'
    actual = interpretation.extract_best_models(
        frame(spark, "run_id bigint, summary_json string", [(1, summary)])
    )
    assert_same_rows(actual, [(1, True, "Ridge", 0.0, None, 2.0, None)])


def test_consecutive_folds(spark):
    df = frame(
        spark, "fare_id bigint", [(fare_id,) for fare_id in (70, 3, 41, 9, 12, 55, -1)]
    )
    expected = [
        (-1, 1, 0),
        (3, 2, 0),
        (9, 3, 0),
        (12, 4, 1),
        (41, 5, 1),
        (55, 6, 2),
        (70, 7, 2),
    ]
    assert_same_rows(sampling.with_consecutive_folds(df, "fare_id"), expected)


def test_report_parsing_handles_duplicate_keys_and_oversized_numbers_without_changing_session_config(
    spark,
):
    metrics = f'{{"rmse": 1, "rmse": 2.5, "r2": 1e999, "mae": {"9" * 5000}}}'
    summaries = [
        f'{{"best_model": 0, "best_model": {{"model_name": "Ridgé", "test_metrics": {metrics}}}}}',
        '{"a": 1, "a": NaN}',
        '{"a": 1, "a": 2',
        '[{"a": 1, "a": 2}]',
        "",
        None,
    ]
    original_conf = spark.conf.getAll
    runs = frame(
        spark, "run_id bigint, summary_json string", list(enumerate(summaries))
    )
    valid_row, *invalid_rows = sorted(
        interpretation.extract_best_models(runs).collect()
    )
    assert tuple(valid_row) == (0, True, "Ridgé", 2.5, None, None, None)
    assert [row.is_readable for row in invalid_rows] == [False] * 5
    assert spark.conf.getAll == original_conf
