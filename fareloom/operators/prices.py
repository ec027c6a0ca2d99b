"""Fare statistics and rankings by route, airline, season and booking window.

:func:`with_price_dimensions` adds the grouping columns, :func:`compute_fare_statistics` aggregates to one row per
group, and the ranking functions operate on those rows, so a report can derive many tables from one set of statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.text import trim_whitespace
from fareloom.functions.travel import (
    UNKNOWN,
    booking_window,
    route_label,
    season_of_month,
)
from fareloom.operators.ordering import with_row_number, take_top_n
from fareloom.operators.quantiles import MEDIAN, describe, stable_mean_sql
from fareloom.operators.reshape import stack_columns
from fareloom.schema import CODE_FIELDS, DEPARTURE, FARE, require_columns

AVG_FARE = "avg_total_fare_bdt"
MEDIAN_FARE = "median_total_fare_bdt"
MIN_FARE = "min_total_fare_bdt"
MAX_FARE = "max_total_fare_bdt"
STDDEV_FARE = "std_total_fare_bdt"
_STAT_ALIASES = {
    "value_count": "flight_count",
    "mean_value": AVG_FARE,
    "median_value": MEDIAN_FARE,
    "min_value": MIN_FARE,
    "max_value": MAX_FARE,
    "std_value": STDDEV_FARE,
}
STAT_COLUMNS = tuple(_STAT_ALIASES.values())

# Maps each summary dimension to its grouping column in the output of with_price_dimensions.
DIMENSIONS = {
    "route": "route",
    "source": "source_code",
    "destination": "destination_code",
    "season": "departure_season",
    "class": "cabin_class",
    "stopovers": "stopovers",
    "booking_window": "booking_window",
}

MIN_ROUTE_SUPPORT = 10
MIN_HOTSPOT_SUPPORT = 30


def with_price_dimensions(tickets_df: DataFrame) -> DataFrame:
    """Add non-null ``route``, ``departure_month``, ``departure_season`` and ``booking_window`` columns.

    Existing month and season values take precedence. The month defaults to January for undated tickets. The
    other dimensions default to unknown when their source columns are missing.
    """
    columns = require_columns(tickets_df, [FARE]).columns
    unknown = F.lit(UNKNOWN)
    month_candidates = (
        [F.col("departure_month").try_cast("int")]
        if "departure_month" in columns
        else []
    )
    month_candidates += [F.month(DEPARTURE)] if DEPARTURE in columns else []
    month = F.coalesce(*month_candidates, F.lit(1))
    season_candidates = (
        [F.lower(trim_whitespace("departure_season"))]
        if "departure_season" in columns
        else []
    )
    season_candidates += [season_of_month(month)] if month_candidates else []
    days_column = "days_before_departure"
    return tickets_df.withColumns(
        {
            "route": route_label(
                *(code if code in columns else unknown for code in CODE_FIELDS)
            ),
            "departure_month": month,
            "departure_season": F.coalesce(*season_candidates, unknown),
            "booking_window": (
                booking_window(days_column) if days_column in columns else unknown
            ),
        }
    )


def average_fare() -> Column:
    """Return a numerically stable mean fare aggregate suitable for ranking."""
    return F.expr(
        stable_mean_sql(f"avg({FARE})", f"min({FARE})", f"max({FARE})")
    ).alias(AVG_FARE)


def compute_fare_statistics(
    prices_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = MEDIAN
) -> DataFrame:
    """Compute each group's ``row_count`` and the ``STAT_COLUMNS`` of its non-null fares, with an exact median."""
    return rename_fare_statistics(describe(prices_df, keys, FARE, quantiles))


def rename_fare_statistics(stats_df: DataFrame) -> DataFrame:
    """Rename generic statistic columns to the fare column names used in reports."""
    return stats_df.withColumnsRenamed(_STAT_ALIASES)


def compute_dimension_statistics(
    prices_df: DataFrame,
    dimensions: Mapping[str, str] = DIMENSIONS,
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Run :func:`compute_fare_statistics` per ``dimension`` and ``group_value``, sharing scans across dimensions."""
    available_dimensions = {
        dimension: column
        for dimension, column in dimensions.items()
        if column in prices_df.columns
    }
    unpivoted_df = stack_columns(
        prices_df, available_dimensions, "dimension", "group_value", keep=[FARE]
    )
    return compute_fare_statistics(
        unpivoted_df, ["dimension", "group_value"], quantiles
    )


def select_dimension(stats_df: DataFrame, dimension: str, key: str) -> DataFrame:
    """Filter :func:`compute_dimension_statistics` output to one dimension and rename ``group_value`` to ``key``."""
    return (
        stats_df.where(F.col("dimension") == dimension)
        .withColumnRenamed("group_value", key)
        .drop("dimension")
    )


def fare_sort_order(keys: Sequence[str], dearest_first: bool) -> list[Column]:
    """Return sort expressions for mean fare, then ascending ``keys``, with nulls last in both."""
    by_fare = (
        F.desc_nulls_last(AVG_FARE) if dearest_first else F.asc_nulls_last(AVG_FARE)
    )
    return [by_fare, *map(F.asc_nulls_last, keys)]


def rank_by_fare(
    stats_df: DataFrame, key: str, dearest_first: bool = True
) -> DataFrame:
    """Rank all groups by mean fare and return their ``fare_rank`` and statistics."""
    ranked_df = with_row_number(
        stats_df.select(key, *STAT_COLUMNS),
        fare_sort_order([key], dearest_first),
        "fare_rank",
    )
    return ranked_df.select(key, "fare_rank", *STAT_COLUMNS)


def get_most_expensive_groups(stats_df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` groups with the highest mean fare, ranked as in :func:`rank_by_fare`."""
    return take_top_n(
        stats_df, fare_sort_order([key], dearest_first=True), count, "fare_rank"
    ).select(key, "fare_rank", *STAT_COLUMNS)


def rank_booking_windows(window_stats_df: DataFrame) -> DataFrame:
    """Rank booking windows by ascending mean fare and return their count, mean and median."""
    return rank_by_fare(window_stats_df, "booking_window", dearest_first=False).drop(
        MIN_FARE, MAX_FARE, STDDEV_FARE
    )


def rank_airlines(airline_stats_df: DataFrame) -> DataFrame:
    """Rank airlines by descending mean fare and add each one's percentage difference from the global mean."""
    ranked_df = rank_by_fare(airline_stats_df, "airline")
    weighted_mean_sql = f"try_divide(sum({AVG_FARE} * flight_count), sum(flight_count))"
    (global_mean,) = ranked_df.selectExpr(
        stable_mean_sql(weighted_mean_sql, f"min({AVG_FARE})", f"max({AVG_FARE})")
    ).first()
    delta_pct = (
        F.lit(0.0)
        if global_mean == 0
        else (F.col(AVG_FARE) / F.lit(global_mean).cast("double") - 1) * 100
    )
    return ranked_df.withColumn("avg_fare_delta_vs_global_pct", delta_pct)


def compute_price_positions(
    airline_ranking_df: DataFrame, count: int = 15
) -> DataFrame:
    """Build bar chart data for the top ``count`` airlines from :func:`rank_airlines`, by ascending fare delta."""
    delta_column = "avg_fare_delta_vs_global_pct"
    top_airlines_df = airline_ranking_df.where(
        (F.col("fare_rank") <= count) & (F.col("flight_count") > 0)
    )
    return take_top_n(
        top_airlines_df, [delta_column, "fare_rank"], count, "bar_no"
    ).select("bar_no", "airline", AVG_FARE, delta_column)


def rank_by_popularity(route_counts_df: DataFrame) -> DataFrame:
    """Rank routes by descending ``row_count``, which includes tickets without a fare and is renamed ``flight_count``."""
    counts_df = route_counts_df.select(
        "route", F.col("row_count").alias("flight_count")
    )
    return with_row_number(
        counts_df, [F.desc("flight_count"), "route"], "popularity_rank"
    )


def top_routes(
    route_stats_df: DataFrame,
    dearest_first: bool,
    count: int = 5,
    min_support: int = MIN_ROUTE_SUPPORT,
) -> DataFrame:
    """Return the most or least expensive routes with at least ``min_support`` fares, considering all if none qualify."""
    routes_df = route_stats_df.withColumn(
        "is_supported", F.col("flight_count") >= min_support
    )
    # Routes that meet min_support sort first, so the top N rows are enough to tell whether any exist.
    top_routes_df = take_top_n(
        routes_df,
        [F.desc("is_supported"), *fare_sort_order(["route"], dearest_first)],
        count,
        "fare_rank",
    )
    qualified_df = top_routes_df.withColumn(
        "qualifies", F.expr("is_supported = max(is_supported) over ()")
    ).where("qualifies")
    return qualified_df.select(
        "route", "fare_rank", "flight_count", AVG_FARE, MEDIAN_FARE, MAX_FARE
    )


def hotspots(
    prices_df: DataFrame, count: int = 15, min_support: int = MIN_HOTSPOT_SUPPORT
) -> DataFrame:
    """Return the most expensive season and route combinations with at least ``min_support`` fares."""
    keys = ["departure_season", "route"]
    qualified_df = compute_fare_statistics(prices_df, keys).where(
        F.col("flight_count") >= min_support
    )
    hotspots_df = take_top_n(
        qualified_df, fare_sort_order(keys, dearest_first=True), count, "hotspot_rank"
    )
    return hotspots_df.select(
        *keys, "hotspot_rank", "flight_count", AVG_FARE, MEDIAN_FARE, MAX_FARE
    )


def compute_monthly_averages(prices_df: DataFrame) -> DataFrame:
    """Compute the fare count and mean per departure month, across all years."""
    return prices_df.groupBy("departure_month").agg(
        F.count(FARE).alias("flight_count"), average_fare()
    )


def compute_running_route_statistics(prices_df: DataFrame) -> DataFrame:
    """Compute the route statistics that can be updated incrementally with fixed-size state (all except the median)."""
    stddev_sql = (
        f"if(count({FARE}) > 1 and min({FARE}) = max({FARE}), 0, stddev_samp({FARE}))"
    )
    return prices_df.groupBy("route").agg(
        F.count("*").alias("row_count"),
        F.count(FARE).alias("flight_count"),
        average_fare(),
        F.min(FARE).alias(MIN_FARE),
        F.max(FARE).alias(MAX_FARE),
        F.expr(stddev_sql).alias(STDDEV_FARE),
    )
