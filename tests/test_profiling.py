"""Tests for data profiling, including the accuracy of approximate statistics and density curves."""

import json

import numpy as np
import pytest

from fareloom.operators import profiling
from fareloom.plans.profile import profile_tickets
from fareloom.queries import profiling as queries
from fareloom.queries import sql_parts as sql
from fareloom.queries.routes import approx_route_fare_quartiles
from fareloom.schema import NUMERIC_FIELDS, TICKET_FIELDS, SchemaError
from tests.compare import assert_same_rows, sql_rows
from tests.samples import frame, raw_tickets


@pytest.fixture(params=["medium_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_within(
    values: np.ndarray, estimates: list[float], rank_error: float
):
    assert values.min() <= estimates[0] <= estimates[1] <= estimates[2] <= values.max()
    for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def assert_close_to_exact_density(curve_df, fares: np.ndarray):
    rows = sorted(curve_df.collect())
    points = np.linspace(fares.min(), fares.max(), 200)
    bandwidth = fares.std(ddof=1) * len(fares) ** -0.2
    exact = (
        np.exp(-(((points[:, None] - fares) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    assert [row.point_no for row in rows] == list(range(200))
    assert [row.fare for row in rows] == pytest.approx(points)
    assert [row.bandwidth for row in rows] == pytest.approx([bandwidth] * 200)
    assert np.abs([row.density for row in rows] - exact).max() <= 0.003 * exact.max()


def test_profile_tickets_writes_json_report(spark, tmp_path):
    overrides = [
        {"duration_hrs": text, "base_fare_bdt": "n/a"}
        for text in ("1", "2", "3", "4", "100", "junk", "NA")
    ]
    profile_tickets(raw_tickets(spark, *overrides).repartition(3), str(tmp_path))
    profile = json.loads((tmp_path / "profile.json").read_text())
    columns = {column["column_name"]: column for column in profile["columns"]}
    assert profile["shape"] == {"rows": 7, "columns": 18}
    assert profile["column_types"]["airline"] == "string"
    assert [row["duration_hrs"] for row in profile["first_rows"]] == [
        "1",
        "2",
        "3",
        "4",
        "100",
    ]
    metric_names = ("missing_pct", "number_count", "median_value", "outlier_count")
    assert [columns["duration_hrs"][name] for name in metric_names] == [
        14.2857,
        5,
        3.0,
        1,
    ]
    assert [columns["base_fare_bdt"][name] for name in metric_names] == [
        100.0,
        0,
        None,
        0,
    ]


def test_profiling_raises_on_missing_required_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="departure_at.*source_code"):
        profile_tickets(
            raw_tickets(spark, {}).drop("source_code", "departure_at"), str(tmp_path)
        )


def test_profiling_empty_tables_returns_one_row_per_column(spark, empty_dir):
    assert_same_rows(
        queries.profile_raw_tickets(spark, empty_dir).select(
            "row_count", "missing_pct"
        ),
        [(0, 0.0)] * 18,
    )
    assert_same_rows(
        queries.numeric_summary(spark, empty_dir).select("value_count", "q1"),
        [(0, None)] * 6,
    )
    assert_same_rows(
        queries.correlation_matrix(spark, empty_dir).select(
            "pair_count", "correlation"
        ),
        [(0, None)] * 36,
    )
    assert_same_rows(
        queries.approx_outlier_profile(spark, empty_dir).drop("column_name"),
        [(0, *[None] * 5, 0)] * 5,
    )
    assert_same_rows(
        queries.approx_distinct_values(spark, empty_dir).drop("column_name"),
        [(0, 0)] * 17,
    )
    assert queries.fare_density_curve(spark, empty_dir).isEmpty()


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    df = frame(
        spark,
        "a double, b double",
        [(0.1, float(i)) for i in range(50)] + [(7.0, None)],
    ).repartition(4)
    expected = [
        ("a", "a", 51, 1.0),
        ("a", "b", 50, None),
        ("b", "a", 50, None),
        ("b", "b", 50, 1.0),
    ]
    assert_same_rows(profiling.compute_correlations(df), expected, tolerance=0)


def test_fare_density_curve_approximates_exact_kde(spark, data_dir):
    fares = np.array(
        [
            row["fare"]
            for row in sql_rows(
                f"select fare from {sql.PRICES} where fare is not null", data_dir
            )
        ]
    )
    assert_close_to_exact_density(queries.fare_density_curve(spark, data_dir), fares)


def test_approx_route_quartiles_are_within_rank_error(spark, data_dir):
    route_rows = sql_rows(
        f"select route, list(fare) as fares from {sql.PRICES} where fare is not null group by route",
        data_dir,
    )
    fares = {row["route"]: np.array(row["fares"]) for row in route_rows}
    rows = approx_route_fare_quartiles(spark, data_dir).collect()
    assert sorted(row.route for row in rows) == sorted(fares)
    for route, count, min_fare, *quartiles, max_fare in rows:
        assert (count, min_fare, max_fare) == (
            len(fares[route]),
            fares[route].min(),
            fares[route].max(),
        )
        assert_quartiles_within(fares[route], quartiles, 0.01)


def test_approx_outlier_profile_counts_values_outside_iqr_bounds(spark, data_dir):
    rows = queries.approx_outlier_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(NUMERIC_FIELDS)
    for name, count, q1, median, q3, lower_bound, upper_bound, outlier_count in rows:
        value_rows = sql_rows(
            f"select {sql.number(name)} as value from raw_tickets where value is not null",
            data_dir,
        )
        values = np.array([row["value"] for row in value_rows])
        assert_quartiles_within(values, [q1, median, q3], 0.001)
        assert (lower_bound, upper_bound) == (
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert (count, outlier_count) == (
            len(values),
            ((values < lower_bound) | (values > upper_bound)).sum(),
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw_rows = sql_rows(f"from {sql.NULLIFIED_RAW_TICKETS}", data_dir)
    rows = queries.approx_distinct_values(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(TICKET_FIELDS)
    for name, count, estimate in rows:
        values = [row[name] for row in raw_rows if row[name] is not None]
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03, abs=1)
