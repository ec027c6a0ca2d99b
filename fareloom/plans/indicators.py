"""Stage 3: write the price indicator tables, chart data, and a summary of both."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.literals import create_report_df
from fareloom.operators import distributions, prices, profiling, routes
from fareloom.operators.quantiles import QUARTILES, describe
from fareloom.schema import FARE, require_columns
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.csv_files import write_csv
from fareloom.sources.scratch import checkpoint

SUMMARY_FILE = "summary.json"
DESCRIBED_ROUTES = 10

_SUMMARY_SCHEMA = """
    dataset_rows bigint, mean_fare double, median_fare double, min_fare double, max_fare double, std_fare double,
    most_popular_route string, popular_route_rows bigint, expensive_routes array<string>,
    affordable_routes array<string>"""
_OVERALL_STAT_COLUMNS = {
    "dataset_rows": "row_count",
    "mean_fare": prices.AVG_FARE,
    "median_fare": prices.MEDIAN_FARE,
    "min_fare": prices.MIN_FARE,
    "max_fare": prices.MAX_FARE,
    "std_fare": prices.STDDEV_FARE,
}


def report_indicators(
    tickets: DataFrame, folder: str, top_routes: int = 5, boxplot_routes: int = 15
) -> DataFrame:
    """Write the price report for typed tickets and return a single-row summary.

    The output in ``folder`` consists of CSV tables under ``indicators`` and ``charts``, the ``correlation_matrix``
    CSV, JSON tables under ``descriptive``, and ``summary.json``. Statistics for all dimensions and columns are
    computed in two shared scans, and every indicator table and chart range is derived from them.
    """
    spark = require_columns(tickets).sparkSession
    numeric_df = profiling.numeric_columns(tickets)
    correlation_builders = {
        "correlation_matrix": lambda: profiling.pivot_correlations(
            profiling.compute_correlations(numeric_df), numeric_df.columns
        )
    }
    group_reports_task = partial(
        _write_group_reports, tickets, folder, top_routes, boxplot_routes
    )
    summary, *_ = run_concurrently(
        spark, [group_reports_task, *_build_write_tasks(correlation_builders, folder)]
    )
    column_metadata = {
        "dataset_columns": tickets.columns,
        "numeric_columns": numeric_df.columns,
    }
    storage.write_json(
        spark, storage.join(folder, SUMMARY_FILE), summary | column_metadata
    )
    return create_report_df(spark, [summary], _SUMMARY_SCHEMA)


def _compute_all_statistics(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute fare statistics per dimension and summary statistics per numeric column in shared scans."""
    numeric_exprs = profiling.numeric_expressions(tickets)
    double_columns = {
        f"_number_{index}": expr.cast("double")
        for index, expr in enumerate(numeric_exprs.values())
    }
    enriched_df = prices.with_price_dimensions(tickets.withColumns(double_columns))
    group_exprs = {
        name: column
        for name, column in prices.DIMENSIONS.items()
        if column in enriched_df.columns
    }
    group_exprs |= {"month": "string(departure_month)", "overall": "'all'"}
    stack_rows = [
        f"'{dimension}', {group_expr}, double({FARE})"
        for dimension, group_expr in group_exprs.items()
    ]
    stack_rows += [
        f"'column', '{name}', {alias}"
        for name, alias in zip(numeric_exprs, double_columns)
    ]
    unpivoted_df = enriched_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (dimension, group_value, value)"
    )
    stats_df = checkpoint(
        describe(unpivoted_df, ["dimension", "group_value"], "value", QUARTILES)
    )
    column_stats_df = prices.select_dimension(stats_df, "column", "column_name").select(
        *profiling.SUMMARY_COLUMNS
    )
    return prices.rename_fare_statistics(stats_df), column_stats_df


def _write_group_reports(
    tickets: DataFrame, folder: str, top_routes: int, boxplot_routes: int
) -> dict[str, Any]:
    """Write the tables derived from grouped statistics and return the summary metrics."""
    fare_stats_df, column_stats_df = _compute_all_statistics(tickets)
    by_route, by_season, by_window, by_month = (
        prices.select_dimension(fare_stats_df, name, prices.DIMENSIONS.get(name, name))
        for name in ("route", "season", "booking_window", "month")
    )
    monthly_df = by_month.selectExpr(
        "int(month) as departure_month", "flight_count", prices.AVG_FARE
    )
    overall_row = fare_stats_df.where("dimension = 'overall'").first()
    overall_stats = overall_row.asDict() if overall_row else {"row_count": 0}
    spread = distributions.Spread(
        *map(
            overall_stats.get,
            ("flight_count", prices.MIN_FARE, prices.MAX_FARE, prices.STDDEV_FARE),
        )
    )
    expensive_df, affordable_df = (
        prices.top_routes(by_route, descending, top_routes)
        for descending in (True, False)
    )
    table_builders = {
        "indicators/route_fares": lambda: prices.rank_by_fare(by_route, "route"),
        "indicators/route_frequency": lambda: prices.rank_by_popularity(by_route),
        "indicators/seasons": lambda: prices.rank_by_fare(
            by_season, "departure_season"
        ),
        "indicators/booking_windows": lambda: prices.rank_booking_windows(by_window),
        "indicators/expensive_routes": lambda: expensive_df,
        "indicators/affordable_routes": lambda: affordable_df,
        "charts/route_boxplots": lambda: routes.compute_boxplots(
            prices.with_price_dimensions(tickets), by_route, boxplot_routes
        ),
        "charts/fare_histogram": lambda: distributions.histogram(
            tickets, [], FARE, "fare_count", spread=spread
        ),
        "charts/fare_density": lambda: distributions.density_curve(
            tickets, FARE, spread=spread
        ),
        "charts/monthly_fares": lambda: monthly_df,
        "descriptive/fare_by_dimension": lambda: fare_stats_df.where(
            F.col("dimension").isin(*prices.DIMENSIONS)
        ),
        "descriptive/dearest_routes": lambda: prices.get_most_expensive_groups(
            by_route, "route", DESCRIBED_ROUTES
        ),
        "descriptive/numeric_columns": lambda: column_stats_df,
    }
    popularity_df = by_route.selectExpr(
        "count(*) as route_count",
        "min(struct(-row_count, route)).route",
        "max(row_count)",
    )
    summary_tasks = [popularity_df.first, expensive_df.collect, affordable_df.collect]
    results = run_concurrently(
        tickets.sparkSession,
        [*summary_tasks, *_build_write_tasks(table_builders, folder)],
    )
    (route_count, most_popular_route, popular_route_rows), *route_rankings = results[
        : len(summary_tasks)
    ]
    expensive_routes, affordable_routes = (
        [row.route for row in sorted(rows, key=lambda row: row.fare_rank)]
        for rows in route_rankings
    )
    return {
        name: overall_stats.get(column)
        for name, column in _OVERALL_STAT_COLUMNS.items()
    } | {
        "route_count": route_count,
        "most_popular_route": most_popular_route,
        "popular_route_rows": popular_route_rows,
        "expensive_routes": expensive_routes,
        "affordable_routes": affordable_routes,
    }


def _build_write_tasks(
    table_builders: dict[str, Callable[[], DataFrame]], folder: str
) -> list[Callable[[], None]]:
    def write_table(name: str) -> None:
        df = table_builders[name]()
        path = storage.join(folder, name)
        if name.startswith("descriptive/"):
            df.write.json(path, mode="overwrite", ignoreNullFields=False)
        else:
            write_csv(df, path)

    return [partial(write_table, name) for name in table_builders]
