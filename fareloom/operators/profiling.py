"""Column-level profiling of ticket data: missing values, duplicates, summary statistics, outliers and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.literals import create_report_df
from fareloom.functions.text import row_digest
from fareloom.functions.travel import calendar_features
from fareloom.operators.cleaning import nullify_missing_markers
from fareloom.operators.quantiles import QUARTILES, describe_columns, with_fences
from fareloom.operators.reading import (
    ParseOptions,
    get_custom_numeric_columns,
    cast_fields,
)
from fareloom.schema import (
    NUMERIC_CALENDAR_FIELDS,
    DEPARTURE,
    NUMERIC_FIELDS,
    TICKET_FIELDS,
    classify_custom_columns,
    existing_columns,
)
from fareloom.session import run_concurrently
from fareloom.sources.scratch import checkpoint

PROFILE_SCHEMA = """
    column_name string, row_count bigint, duplicate_count bigint, duplicate_pct double, missing_count bigint,
    missing_pct double, number_count bigint, mean_value double, std_value double, min_value double, q1 double,
    median_value double, q3 double, max_value double, outlier_count bigint"""
APPROXIMATE_PROFILE_SCHEMA = """
    column_name string, number_count bigint, q1 double, median_value double, q3 double, fence_low double,
    fence_high double, outlier_count bigint"""
SUMMARY_COLUMNS = (
    "column_name",
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)

# 2 ** 15 registers give a standard error of 0.6% at 16 KB per column.
DISTINCT_SKETCH_BITS = 15


def profile_columns(
    raw_df: DataFrame, id_column: str = "row_id"
) -> list[dict[str, Any]]:
    """Profile a raw table, returning one ``PROFILE_SCHEMA`` record per column.

    A row is a duplicate if it matches another row on every column except the ID. Built-in and custom
    numeric columns also get exact statistics over the values that parse as numbers.
    """
    normalized_df = nullify_missing_markers(raw_df.drop(id_column))
    scans = [
        lambda: _count_duplicates_and_missing(normalized_df),
        lambda: _profile_numeric_fields(raw_df.drop(id_column)),
    ]
    counts, numeric_stats = run_concurrently(raw_df.sparkSession, scans)
    row_count, duplicate_count, *missing_counts = counts
    return [
        {
            "column_name": name,
            "row_count": row_count,
            "duplicate_count": duplicate_count,
            "duplicate_pct": _percentage(duplicate_count, row_count),
            "missing_count": missing_count,
            "missing_pct": _percentage(missing_count, row_count),
            **numeric_stats.get(name, {}),
        }
        for name, missing_count in zip(normalized_df.columns, missing_counts)
    ]


def approximate_outlier_profile(
    raw_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Return each numeric field's approximate quartiles, their Tukey fences and the exact count outside the fences."""
    numeric_df = _parse_numeric_fields(raw_df)
    sketch_exprs = [
        f"named_struct('column_name', '{name}', 'number_count', count({name}), "
        f"'quartiles', {approximate_quartiles_sql(name, rank_error)})"
        for name in numeric_df.columns
    ]
    stats_df = numeric_df.selectExpr(
        f"array({', '.join(sketch_exprs)}) as fields"
    ).selectExpr("inline(fields)")
    quartiles_df = stats_df.withColumns(
        {name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)}
    )
    return create_report_df(
        raw_df.sparkSession,
        _with_outlier_counts(numeric_df, quartiles_df),
        APPROXIMATE_PROFILE_SCHEMA,
    )


def approximate_quartiles_sql(column: str, rank_error: float) -> str:
    """Build SQL for an array of the quartiles, using a mergeable sketch whose size depends only on ``rank_error``."""
    return f"percentile_approx({column}, array{tuple(QUARTILES.values())}, {round(1 / rank_error)})"


def approximate_distinct_values(raw_df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and a HyperLogLog distinct count estimate for each ticket field."""
    count_exprs = [
        f"named_struct('column_name', '{name}', 'value_count', count({name}), 'distinct_estimate', "
        f"least(count({name}), hll_sketch_estimate(hll_sketch_agg(string({name}), {DISTINCT_SKETCH_BITS}))))"
        for name in existing_columns(raw_df, TICKET_FIELDS)
    ]
    return (
        nullify_missing_markers(raw_df)
        .selectExpr(f"array({', '.join(count_exprs)}) as fields")
        .selectExpr("inline(fields)")
    )


def numeric_expressions(tickets_df: DataFrame) -> dict[str, Column]:
    """Return expressions for typed tickets' numeric fields, departure month/day/weekday and custom numeric columns."""
    available = {name: F.col(name) for name in tickets_df.columns}
    available |= calendar_features(DEPARTURE) if DEPARTURE in available else {}
    numeric_names = (
        NUMERIC_FIELDS
        + NUMERIC_CALENDAR_FIELDS
        + classify_custom_columns(tickets_df).numeric
    )
    return {name: available[name] for name in numeric_names if name in available}


def numeric_columns(tickets_df: DataFrame) -> DataFrame:
    """Select the columns defined by :func:`numeric_expressions`."""
    return tickets_df.select(
        [expr.alias(name) for name, expr in numeric_expressions(tickets_df).items()]
    )


def summarize_numeric_columns(numeric_df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every column."""
    return describe_columns(numeric_df, numeric_df.columns).select(*SUMMARY_COLUMNS)


def correlation_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation over pairwise-complete rows; null if either column is constant on them."""
    non_null_filter = f"filter (where `{x}` is not null and `{y}` is not null)"
    both_vary = f"min(`{x}`) {non_null_filter} < max(`{x}`) {non_null_filter} and min(`{y}`) {non_null_filter} < max(`{y}`) {non_null_filter}"
    stddev_product = (
        f"stddev_pop(`{x}`) {non_null_filter} * stddev_pop(`{y}`) {non_null_filter}"
    )
    coefficient = (
        "1D"
        if x == y
        else f"greatest(-1, least(1, try_divide(covar_pop(`{x}`, `{y}`), {stddev_product})))"
    )
    return f"if({both_vary}, {coefficient}, null)"


def compute_correlations(numeric_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns over the rows where both are non-null.

    The result is null if either column is constant on those rows. A single aggregation computes the moments per
    null pattern, and each pair then pools the groups in which both of its columns are non-null.
    """
    columns = numeric_df.columns
    moment_exprs = [
        f"('{x}', '{y}', count(*), covar_pop(double(`{x}`), double(`{y}`)), {_moments_sql(x)}, {_moments_sql(y)})"
        for x, y in combinations_with_replacement(columns, 2)
    ]
    by_null_pattern_df = numeric_df.groupBy(*map(F.isnull, columns)).agg(
        F.expr(f"array({', '.join(moment_exprs)}) as pairs")
    )
    moments_df = by_null_pattern_df.selectExpr(
        "inline(pairs) as (x, y, size, covariance, a, b)"
    ).where("covariance is not null")
    mean_offset_template = "{0}.mean - sum(size * {0}.mean) over (partition by x, y) / sum(size) over (partition by x, y) as {0}_away"
    centered_df = moments_df.selectExpr(
        "*", mean_offset_template.format("a"), mean_offset_template.format("b")
    )
    sum_squares_product = "sum(size * (a.variance + a_away * a_away)) * sum(size * (b.variance + b_away * b_away))"
    coefficient = f"greatest(-1, least(1, try_divide(sum(size * (covariance + a_away * b_away)), sqrt({sum_squares_product}))))"
    both_vary = "min(a.low) < max(a.high) and min(b.low) < max(b.high)"
    all_pairs = [
        {"x": x, "y": y, "size": 0}
        for x, y in combinations_with_replacement(columns, 2)
    ]
    padded_df = centered_df.unionByName(
        create_report_df(
            numeric_df.sparkSession, all_pairs, "x string, y string, size bigint"
        ),
        True,
    )
    correlations_df = padded_df.groupBy("x", "y").agg(
        F.sum("size").alias("pair_count"),
        F.expr(f"if({both_vary}, if(x = y, 1D, {coefficient}), null) as correlation"),
    )
    symmetric_pairs = "array_distinct(array((x as column_x, y as column_y), (y as column_x, x as column_y)))"
    return correlations_df.selectExpr(
        f"inline({symmetric_pairs})", "pair_count", "correlation"
    )


def pivot_correlations(correlations_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot the output of :func:`compute_correlations` into a square correlation matrix."""
    pivoted = correlations_df.groupBy(F.col("column_x").alias("column_name")).pivot(
        "column_y", list(columns)
    )
    return pivoted.agg(F.max("correlation"))


def _moments_sql(name: str) -> str:
    value = f"double(`{name}`)"
    return f"(avg({value}) mean, covar_pop({value}, {value}) variance, min({value}) low, max({value}) high)"


def _parse_numeric_fields(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric columns and checkpoint them so that later passes do not parse them again."""
    custom_columns = get_custom_numeric_columns(raw_df)
    return checkpoint(
        cast_fields(
            raw_df.select(*existing_columns(raw_df, NUMERIC_FIELDS), *custom_columns),
            ParseOptions(custom_columns),
        )
    )


def _count_duplicates_and_missing(df: DataFrame) -> list[int]:
    """Return the row count, the duplicate count and each column's missing value count.

    Rows are shuffled as just a digest and a null mask with one character per column.
    """
    null_mask = F.expr(
        "concat({})".format(
            ", ".join(f"if(`{name}` is null, '1', '0')" for name in df.columns)
        )
    )
    distinct_df = df.groupBy(row_digest(df.columns), null_mask.alias("gaps")).agg(
        F.count("*").alias("copies")
    )
    missing_count_exprs = [
        f"sum(if(substr(gaps, {index + 1}, 1) = '1', copies, 0))"
        for index in range(len(df.columns))
    ]
    return [
        count or 0
        for count in distinct_df.selectExpr(
            "sum(copies)", "sum(copies - 1)", *missing_count_exprs
        ).first()
    ]


def _profile_numeric_fields(raw_df: DataFrame) -> dict[str, dict[str, Any]]:
    numeric_df = _parse_numeric_fields(raw_df)
    summary_df = summarize_numeric_columns(numeric_df).withColumnRenamed(
        "value_count", "number_count"
    )
    return {
        profile["column_name"]: profile
        for profile in _with_outlier_counts(numeric_df, summary_df)
    }


def _with_outlier_counts(
    numeric_df: DataFrame, quartiles_df: DataFrame
) -> list[dict[str, Any]]:
    """Collect ``quartiles_df`` (one row per column of ``numeric_df``), adding Tukey fences and outlier counts."""
    profiles = [row.asDict() for row in with_fences(quartiles_df).collect()]
    outlier_conditions = [
        ~F.col(profile["column_name"]).between(
            profile["fence_low"], profile["fence_high"]
        )
        for profile in profiles
    ]
    counts = numeric_df.agg(*map(F.count_if, outlier_conditions)).first()
    return [
        profile | {"outlier_count": count} for profile, count in zip(profiles, counts)
    ]


def _percentage(count: int, total: int) -> float:
    return float(round(Fraction(100 * count, total), 4)) if total else 0.0
