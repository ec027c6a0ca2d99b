"""Route-level analysis: fare outliers, airline comparisons and the cheapest times to book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.travel import UNKNOWN
from fareloom.operators.joins import join_lookup
from fareloom.operators.prices import (
    AVG_FARE,
    MAX_FARE,
    MIN_FARE,
    MEDIAN_FARE,
    MIN_ROUTE_SUPPORT,
    average_fare,
    fare_sort_order,
    compute_fare_statistics,
)
from fareloom.operators.profiling import approximate_quartiles_sql
from fareloom.operators.quantiles import with_fences
from fareloom.schema import FARE
from fareloom.sources.scratch import checkpoint_with_stats


def compute_boxplots(
    prices_df: DataFrame, route_quartiles_df: DataFrame, count: int = 15
) -> DataFrame:
    """Compute fare quartiles, whiskers and outlier counts for the ``count`` busiest routes.

    ``route_quartiles_df`` holds the fare statistics per route, including ``q1`` and ``q3``.
    """
    top_routes_df = route_quartiles_df.orderBy(F.desc("row_count"), "route").limit(
        count
    )
    quartiles_df = top_routes_df.select(
        "route", "row_count", "q1", F.col(MEDIAN_FARE).alias("median_fare"), "q3"
    )
    fares_df = join_lookup(
        prices_df.select("route", FARE),
        checkpoint_with_stats(with_fences(quartiles_df)),
        ["route"],
        weight="row_count",
    )
    stats_df = fares_df.groupBy(*quartiles_df.columns).agg(
        F.expr(
            f"least(q1, min({FARE}) filter (where {FARE} >= fence_low)) as whisker_low"
        ),
        F.expr(
            f"greatest(q3, max({FARE}) filter (where {FARE} <= fence_high)) as whisker_high"
        ),
        F.expr(f"count_if({FARE} < fence_low or {FARE} > fence_high) as outlier_count"),
    )
    return stats_df.select(
        "route",
        "row_count",
        "whisker_low",
        "q1",
        "median_fare",
        "q3",
        "whisker_high",
        "outlier_count",
    )


def find_fare_outliers(prices_df: DataFrame, id_column: str = "fare_id") -> DataFrame:
    """Return the tickets whose fare is outside their route's Tukey fences, flagged as ``low`` or ``high``."""
    fares_df = prices_df.select(id_column, "route", FARE).dropna(subset=[FARE])
    quartiles_df = compute_fare_statistics(
        fares_df, ["route"], {"q1": 0.25, "q3": 0.75}
    )
    fences = checkpoint_with_stats(
        with_fences(quartiles_df).select(
            "route", "row_count", "fence_low", "fence_high"
        )
    )
    outliers_df = join_lookup(fares_df, fences, ["route"], weight="row_count").where(
        f"{FARE} < fence_low or {FARE} > fence_high"
    )
    return outliers_df.drop("row_count").withColumn(
        "direction", F.expr(f"if({FARE} < fence_low, 'low', 'high')")
    )


def compare_airlines(prices_df: DataFrame) -> DataFrame:
    """Rank the airlines on each route, cheapest first, with their percentage difference from the route's mean fare.

    The window functions run after aggregation, over one row per airline, so routes with many tickets do not skew them.
    """
    airline_stats_df = compute_fare_statistics(
        prices_df.dropna(subset=[FARE]), ["route", "airline"]
    )
    route_window = Window.partitionBy("route")
    route_mean = F.sum(F.col(AVG_FARE) * F.col("flight_count")).over(
        route_window
    ) / F.sum("flight_count").over(route_window)
    all_means_equal = F.min(AVG_FARE).over(route_window) == F.max(AVG_FARE).over(
        route_window
    )
    delta_pct = F.when(all_means_equal | (route_mean == 0), 0.0).otherwise(
        (F.col(AVG_FARE) / route_mean - 1) * 100
    )
    rank = F.row_number().over(
        route_window.orderBy(*fare_sort_order(["airline"], dearest_first=False))
    )
    return airline_stats_df.select(
        "route",
        "airline",
        rank.alias("fare_rank"),
        "flight_count",
        AVG_FARE,
        MEDIAN_FARE,
        delta_pct.alias("avg_fare_delta_vs_route_pct"),
    )


def find_cheapest_booking_options(
    prices_df: DataFrame, min_support: int = MIN_ROUTE_SUPPORT
) -> DataFrame:
    """Find each route's cheapest season and cheapest booking window among those with at least ``min_support`` fares."""
    grouping_sets = [
        ["route"],
        ["route", "departure_season"],
        ["route", "booking_window"],
    ]
    avg_fares_df = (
        prices_df.dropna(subset=[FARE])
        .groupingSets(grouping_sets, "route", "departure_season", "booking_window")
        .agg(F.count("*").alias("flight_count"), average_fare())
    )

    def cheapest_option_sql(dimension: str) -> str:
        is_eligible = f"flight_count >= {min_support} and {dimension} <> '{UNKNOWN}'"
        return f"min(struct({AVG_FARE} as fare, {dimension} as name)) filter (where {is_eligible})"

    is_route_total = "departure_season is null and booking_window is null"
    cheapest_df = avg_fares_df.groupBy("route").agg(
        F.max("flight_count").alias("flight_count"),
        F.expr(f"max({AVG_FARE}) filter (where {is_route_total}) as {AVG_FARE}"),
        F.expr(cheapest_option_sql("departure_season")).alias("season"),
        F.expr(cheapest_option_sql("booking_window")).alias("booking"),
    )
    return cheapest_df.selectExpr(
        "route",
        "flight_count",
        AVG_FARE,
        "season.name as cheapest_season",
        "season.fare as season_avg_fare",
        "booking.name as cheapest_window",
        "booking.fare as window_avg_fare",
    )


def fit_lead_time_slopes(prices_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fare on days before departure per route; null if the lead time is constant."""
    points_df = prices_df.selectExpr(
        "route", "days_before_departure as days", f"{FARE} as fare"
    ).dropna()
    slope = "try_divide(covar_pop(days, fare), var_pop(days))"
    # Each statistic maps to (SQL for a route with a constant fare, SQL for the general case).
    regression_stats = {
        "slope": ("0", slope),
        "intercept": ("min(fare)", f"avg(fare) - {slope} * avg(days)"),
        "r2": (
            "1",
            f"least(1, try_divide({slope} * covar_pop(days, fare), var_pop(fare)))",
        ),
    }
    agg_exprs = [
        F.expr(
            f"case when min(days) = max(days) then null when min(fare) = max(fare) then {constant_fare_sql} else {fitted_sql} end"
        )
        for constant_fare_sql, fitted_sql in regression_stats.values()
    ]
    return (
        points_df.groupBy("route")
        .agg(F.count("*"), *agg_exprs)
        .toDF("route", "flight_count", *regression_stats)
    )


def approximate_fare_quartiles(
    prices_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate fare quartiles and the exact minimum and maximum for each route in a single scan."""
    stats_df = (
        prices_df.dropna(subset=[FARE])
        .groupBy("route")
        .agg(
            F.count("*").alias("flight_count"),
            F.min(FARE).alias(MIN_FARE),
            F.expr(approximate_quartiles_sql(FARE, rank_error)).alias("quartiles"),
            F.max(FARE).alias(MAX_FARE),
        )
    )
    quartile_exprs = [
        "quartiles[0] as q1",
        "quartiles[1] as median_fare",
        "quartiles[2] as q3",
    ]
    return stats_df.selectExpr(
        "route", "flight_count", MIN_FARE, *quartile_exprs, MAX_FARE
    )
