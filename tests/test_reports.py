"""Tests for price indicators on small synthetic fare histories and for the output of the two report jobs."""

import json

import pytest

from fareloom.operators import prices, routes
from fareloom.operators.interpretation import fare_drivers
from fareloom.plans.indicators import report_indicators
from fareloom.plans.stakeholders import write_stakeholder_report
from fareloom.queries import interpretation
from fareloom.queries import prices as queries
from fareloom.queries.routes import route_fare_boxplots
from fareloom.schema import SchemaError
from fareloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import frame, history

IMPACT_SCHEMA = "impact_id bigint, run_id bigint, feature_name string, importance double, importance_type string"


def make_price_frame(spark, **fares_by_source):
    overrides = [
        {"source_code": code, "total_fare_bdt": fare}
        for code, fares in fares_by_source.items()
        for fare in fares
    ]
    return prices.with_price_dimensions(history(spark, *overrides))


def sources_by_rank(ranked_df) -> list[str]:
    return [row.route[0] for row in ranked_df.orderBy("fare_rank").collect()]


def test_top_routes_ignores_min_support_only_when_no_route_meets_it(spark):
    stats_df = prices.compute_fare_statistics(
        make_price_frame(spark, A=[1.0] * 10, B=[9.0] * 9, C=[None], D=[5.0] * 10),
        ["route"],
    )
    assert sources_by_rank(prices.top_routes(stats_df, dearest_first=True)) == [
        "D",
        "A",
    ]
    assert sources_by_rank(
        prices.top_routes(stats_df, dearest_first=True, min_support=11)
    ) == ["B", "D", "A", "C"]
    assert sources_by_rank(
        prices.top_routes(stats_df, dearest_first=False, min_support=11)
    ) == ["A", "D", "B", "C"]


def test_equal_means_tie_despite_floating_point_error(spark):
    stats_df = prices.compute_fare_statistics(
        make_price_frame(spark, A=[100.1, 200.2], B=[150.15] * 3, C=[200.2, 100.1] * 7),
        ["route"],
    )
    for descending in (True, False):
        assert sources_by_rank(prices.rank_by_fare(stats_df, "route", descending)) == [
            "A",
            "B",
            "C",
        ]


def test_airline_delta_pct_is_zero_when_mean_fare_is_zero(spark):
    tickets = prices.with_price_dimensions(
        history(
            spark,
            *(
                {"airline": name, "total_fare_bdt": fare}
                for name, fare in (("a", 5.0), ("b", -5.0), ("c", None))
            ),
        )
    )
    ranked_df = prices.rank_airlines(
        prices.compute_fare_statistics(tickets, ["airline"])
    )
    assert_same_rows(ranked_df.select("avg_fare_delta_vs_global_pct"), [(0.0,)] * 3)
    assert_same_rows(
        routes.compare_airlines(tickets).select("avg_fare_delta_vs_route_pct"),
        [(0.0,)] * 2,
    )


@pytest.mark.parametrize(
    ("schema", "values", "expected"),
    [
        ("source_code string", ["dac"], ("DAC -> UNKNOWN", 1, "unknown", "unknown")),
        (
            "departure_month string",
            ["7"],
            ("UNKNOWN -> UNKNOWN", 7, "monsoon", "unknown"),
        ),
        (
            "departure_month int, departure_season string",
            [7, " Winter"],
            ("UNKNOWN -> UNKNOWN", 7, "winter", "unknown"),
        ),
    ],
)
def test_price_dimensions_handle_missing_columns(spark, schema, values, expected):
    tickets = prices.with_price_dimensions(
        frame(spark, f"total_fare_bdt double, {schema}", [(1.0, *values)])
    )
    assert_same_rows(
        tickets.select(
            "route", "departure_month", "departure_season", "booking_window"
        ),
        [expected],
    )


def test_report_query_prunes_unused_columns(spark, small_dir, capsys):
    queries.monthly_average_fare(spark, small_dir).explain("formatted")
    assert (
        "ReadSchema: struct<departure_at:timestamp_ntz,total_fare_bdt:double>"
        in capsys.readouterr().out
    )


def test_stakeholder_report_defaults_to_unknown_on_empty_input(spark, empty_dir):
    expected = (None, "Unknown", 0.0, [], *("unknown", 0.0) * 3, *[None] * 4)
    assert_same_rows(interpretation.stakeholder_report(spark, empty_dir), [expected])


def test_reports_raise_on_missing_columns(spark, small_dir, tmp_path):
    tickets = history(spark, {})
    impacts = frame(spark, IMPACT_SCHEMA, [])
    runs = read_table(spark, small_dir, "training_runs")
    with pytest.raises(SchemaError, match="airline"):
        report_indicators(tickets.drop("airline"), str(tmp_path))
    with pytest.raises(SchemaError, match="total_fare_bdt"):
        write_stakeholder_report(
            tickets.drop("total_fare_bdt"), runs, impacts, str(tmp_path)
        )
    with pytest.raises(SchemaError, match="importance"):
        write_stakeholder_report(
            tickets, runs, impacts.drop("importance"), str(tmp_path)
        )
    with pytest.raises(SchemaError, match="importance_type"):
        fare_drivers(impacts.drop("importance_type"))
    assert not list(tmp_path.iterdir())
