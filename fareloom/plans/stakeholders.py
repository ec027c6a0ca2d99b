"""Stage 6: report on fare drivers using the latest training run and the fare history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.literals import create_report_df
from fareloom.functions.travel import UNKNOWN
from fareloom.operators import prices
from fareloom.operators.interpretation import (
    IMPACT_COLUMNS,
    UNKNOWN_MODEL,
    fare_drivers,
    extract_best_models,
)
from fareloom.plans import training
from fareloom.schema import require_columns
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.csv_files import read_csv, write_csv, write_csv_tables
from fareloom.sources.scratch import checkpoint

SUMMARY_FILE = "summary.json"
SUMMARY_DRIVER_COUNT = 5

_SUMMARY_SCHEMA = """
    run_id bigint, best_model_name string, test_rmse double, top_drivers array<string>, highest_fare_airline string,
    highest_airline_avg double, most_affordable_airline string, affordable_airline_avg double, top_season string,
    top_season_avg double, hotspot_route string, hotspot_season string, hotspot_avg double,
    hotspot_flight_count bigint"""
_HOTSPOT_SUMMARY_COLUMNS = {
    "hotspot_route": "route",
    "hotspot_season": "departure_season",
    "hotspot_avg": prices.AVG_FARE,
    "hotspot_flight_count": "flight_count",
}


def write_stakeholder_report(
    tickets: DataFrame,
    runs_df: DataFrame,
    impacts_df: DataFrame,
    folder: str,
    top_drivers: int = 20,
    top_hotspots: int = 15,
    min_support: int = prices.MIN_HOTSPOT_SUPPORT,
) -> DataFrame:
    """Write the stakeholder report for the latest run in ``runs_df`` and return a single-row summary.

    The output in ``folder`` consists of the CSV tables ``fare_drivers``, ``airlines``, ``seasons``, ``hotspots`` and
    ``charts/airline_positions``, plus ``report.md`` and ``summary.json``. All exclude features that leak the target.
    """
    spark = tickets.sparkSession
    require_columns(impacts_df, IMPACT_COLUMNS)
    enriched_df = prices.with_price_dimensions(tickets)
    section_tasks = [
        lambda: _write_model_section(runs_df, impacts_df, folder, top_drivers),
        lambda: _write_airline_and_season_section(enriched_df, folder),
        lambda: _write_hotspot_section(enriched_df, folder, top_hotspots, min_support),
    ]
    summary = {
        name: value
        for section in run_concurrently(spark, section_tasks)
        for name, value in section.items()
    }
    storage.write_text(
        spark, storage.join(folder, "report.md"), _render_markdown(summary, min_support)
    )
    storage.write_json(spark, storage.join(folder, SUMMARY_FILE), summary)
    return create_report_df(spark, [summary], _SUMMARY_SCHEMA)


def read_training_run(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read a model comparison's output folder as the ``runs_df`` and ``impacts_df`` of a single training run."""
    summary_df = spark.read.text(
        storage.join(folder, training.SUMMARY_FILE), wholetext=True
    )
    runs_df = summary_df.selectExpr(
        "1L as run_id",
        "_metadata.file_modification_time as finished_at",
        "value as summary_json",
    )
    impacts_df = read_csv(
        spark,
        storage.join(folder, training.IMPACT_TABLE),
        "importance double, impact_rank bigint",
    )
    return runs_df, impacts_df.withColumnRenamed("impact_rank", "impact_id").withColumn(
        "run_id", F.expr("1L")
    )


def _write_model_section(
    runs_df: DataFrame, impacts_df: DataFrame, folder: str, top_n: int
) -> dict[str, Any]:
    latest_run = extract_best_models(
        runs_df.orderBy(F.desc("finished_at"), F.desc("run_id")).limit(1)
    ).first()
    latest_run = latest_run or Row(run_id=None, model_name=UNKNOWN_MODEL, test_rmse=0.0)
    drivers_df = checkpoint(
        fare_drivers(impacts_df.where(F.col("run_id") == latest_run.run_id), top_n)
    )
    write_csv(
        drivers_df.orderBy("driver_rank").limit(top_n),
        storage.join(folder, "fare_drivers"),
    )
    top_driver_rows = drivers_df.orderBy("driver_rank").take(SUMMARY_DRIVER_COUNT)
    return {
        "run_id": latest_run.run_id,
        "best_model_name": latest_run.model_name,
        "test_rmse": latest_run.test_rmse,
        "top_drivers": [row.readable_feature for row in top_driver_rows],
        "top_driver_pcts": [row.importance_pct for row in top_driver_rows],
    }


def _write_airline_and_season_section(
    enriched_df: DataFrame, folder: str
) -> dict[str, Any]:
    dimensions = {"airlines": "airline", "seasons": "departure_season"}
    stats_df = checkpoint(prices.compute_dimension_statistics(enriched_df, dimensions))
    airlines_df, seasons_df = (
        prices.select_dimension(stats_df, name, key) for name, key in dimensions.items()
    )
    (
        most_expensive_airline,
        cheapest_airline,
        most_expensive_season,
        airline_count,
        *_,
    ) = run_concurrently(
        enriched_df.sparkSession,
        [
            lambda: _get_extreme_fare_group(airlines_df, "airline", dearest_first=True),
            lambda: _get_extreme_fare_group(
                airlines_df, "airline", dearest_first=False
            ),
            lambda: _get_extreme_fare_group(
                seasons_df, "departure_season", dearest_first=True
            ),
            airlines_df.count,
            lambda: _write_airlines(prices.rank_airlines(airlines_df), folder),
            lambda: write_csv(
                prices.rank_by_fare(seasons_df, "departure_season"),
                storage.join(folder, "seasons"),
            ),
        ],
    )
    return {
        "airline_count": airline_count,
        **dict(
            zip(("highest_fare_airline", "highest_airline_avg"), most_expensive_airline)
        ),
        **dict(
            zip(("most_affordable_airline", "affordable_airline_avg"), cheapest_airline)
        ),
        **dict(zip(("top_season", "top_season_avg"), most_expensive_season)),
    }


def _write_airlines(ranking_df: DataFrame, folder: str) -> None:
    table_builders = {
        "airlines": lambda: ranking_df,
        "charts/airline_positions": lambda: prices.compute_price_positions(ranking_df),
    }
    write_csv_tables(ranking_df.sparkSession, table_builders, folder)


def _get_extreme_fare_group(
    stats_df: DataFrame, key: str, dearest_first: bool
) -> Sequence[Any]:
    """Return the name and mean fare of the most or least expensive group, ignoring groups without fares."""
    nonempty_groups_df = stats_df.where("flight_count > 0").select(key, prices.AVG_FARE)
    return nonempty_groups_df.orderBy(
        *prices.fare_sort_order([key], dearest_first)
    ).first() or (UNKNOWN, 0.0)


def _write_hotspot_section(
    enriched_df: DataFrame, folder: str, top_n: int, min_support: int
) -> dict[str, Any]:
    hotspots_df = checkpoint(prices.hotspots(enriched_df, top_n, min_support))
    write_csv(hotspots_df, storage.join(folder, "hotspots"))
    top_hotspot = hotspots_df.where("hotspot_rank = 1").first()
    return {
        name: top_hotspot[column] if top_hotspot else None
        for name, column in _HOTSPOT_SUMMARY_COLUMNS.items()
    }


def _render_markdown(summary: Mapping[str, Any], min_support: int) -> str:
    driver_lines = [
        f"{rank}. {name} ({importance_pct or 0:.1f}% of all importance)"
        for rank, (name, importance_pct) in enumerate(
            zip(summary["top_drivers"], summary["top_driver_pcts"]), start=1
        )
    ]
    fare_extremes = [
        (
            "Dearest airline",
            summary["highest_fare_airline"],
            summary["highest_airline_avg"],
        ),
        (
            "Cheapest airline",
            summary["most_affordable_airline"],
            summary["affordable_airline_avg"],
        ),
        ("Dearest season", summary["top_season"], summary["top_season_avg"]),
    ]
    if summary["hotspot_route"]:
        hotspot_label = f"{summary['hotspot_route']} in {summary['hotspot_season']}, {summary['hotspot_flight_count']} fares"
        fare_extremes.append(
            ("Dearest route and season", hotspot_label, summary["hotspot_avg"])
        )
    lines = [
        "# What drives ticket prices",
        "",
        f"The newest training run chose the model {summary['best_model_name']}. On tickets it had not seen, its",
        f"root mean squared error was {summary['test_rmse']:,.2f} BDT.",
        "",
        "## What the model relies on most",
        "",
        *(driver_lines or ["The run left no usable feature impacts."]),
        "",
        "## Where fares are high and low",
        "",
        "| | | Mean fare (BDT) |",
        "|---|---|---:|",
        *(
            f"| {title} | {name or '(not named)'} | {fare:,.2f} |"
            for title, name, fare in fare_extremes
        ),
        "",
        f"A route and season is listed only if it has at least {min_support} fares.",
    ]
    return "\n".join(lines) + "\n"
