"""Pricing KPI queries on the fare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import prices
from fareloom.plans.indicators import report_indicators
from fareloom.queries import sql_parts as sql
from fareloom.schema import FARE
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table, repartition_tickets


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fare history and add the reporting dimensions."""
    return prices.with_price_dimensions(read_table(spark, data_dir, "fare_history"))


def _compute_statistics_by(
    spark: SparkSession, data_dir: str, group_key: str
) -> DataFrame:
    return prices.compute_fare_statistics(read_prices(spark, data_dir), [group_key])


def _ranked_sql(
    group_key: str, direction: str, aggregates: str = sql.FARE_STATS
) -> str:
    rank = f"cast(row_number() over (order by {sql.STABLE_MEAN} {direction} nulls last, {group_key} nulls last) as int)"
    return f"select {group_key}, {rank} as fare_rank, {aggregates} from {sql.PRICES} group by {group_key}"


def _top_routes_sql(direction: str) -> str:
    return f"""
    {_ranked_sql("route", direction, f"{sql.COUNT_MEAN_MEDIAN}, max(fare) as max_total_fare_bdt")}
    having count(fare) >= 10 or not exists (select route from {sql.PRICES} group by route having count(fare) >= 10)
    qualify fare_rank <= 5"""


def prepare_price_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's route, departure month, season, booking window and fare."""
    fares = read_prices(spark, data_dir)
    return fares.select(
        "fare_id",
        "route",
        "departure_month",
        "departure_season",
        "booking_window",
        FARE,
    )


PREPARE_PRICE_FRAME_SQL = f"""
select fare_id, route, departure_month, departure_season, booking_window, total_fare_bdt from {sql.PRICES}"""


def fare_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per route, ranked by descending mean fare."""
    return prices.rank_by_fare(
        _compute_statistics_by(spark, data_dir, "route"), "route"
    )


FARE_BY_ROUTE_SQL = _ranked_sql("route", "desc")


def fare_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by route, source, destination, season, class, stopovers and booking window into one table."""
    fares = prices.with_price_dimensions(
        repartition_tickets(read_table(spark, data_dir, "fare_history"))
    )
    return prices.compute_dimension_statistics(fares).select(
        "dimension", "group_value", *prices.STAT_COLUMNS
    )


FARE_BY_DIMENSION_SQL = sql.union_all(
    f"select '{dimension}' as dimension, {column} as group_value, {sql.FARE_STATS} from {sql.PRICES} group by all"
    for dimension, column in prices.DIMENSIONS.items()
)


def route_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per route and rank the routes by descending count."""
    route_counts = (
        read_prices(spark, data_dir)
        .groupBy("route")
        .count()
        .withColumnRenamed("count", "row_count")
    )
    return prices.rank_by_popularity(route_counts)


ROUTE_FREQUENCY_SQL = f"""
select route, count(*) as flight_count,
    cast(row_number() over (order by count(*) desc, route) as int) as popularity_rank
from {sql.PRICES} group by route"""


def seasonal_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per calendar season, ranked by descending mean fare."""
    return prices.rank_by_fare(
        _compute_statistics_by(spark, data_dir, "departure_season"), "departure_season"
    )


SEASONAL_PRICING_SUMMARY_SQL = _ranked_sql("departure_season", "desc")


def booking_window_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per booking window, ranked by ascending mean fare."""
    return prices.rank_booking_windows(
        _compute_statistics_by(spark, data_dir, "booking_window")
    )


BOOKING_WINDOW_FARE_SQL = _ranked_sql("booking_window", "asc", sql.COUNT_MEAN_MEDIAN)


def monthly_average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare per departure month."""
    return prices.compute_monthly_averages(read_prices(spark, data_dir))


MONTHLY_AVERAGE_FARE_SQL = f"""
select departure_month, count(fare) as flight_count, avg(fare) as avg_total_fare_bdt
from {sql.PRICES} group by departure_month"""


def top_expensive_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive routes, applying the minimum sample size if any route meets it."""
    return prices.top_routes(
        _compute_statistics_by(spark, data_dir, "route"), dearest_first=True
    )


TOP_EXPENSIVE_ROUTES_SQL = _top_routes_sql("desc")


def top_affordable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest routes, applying the minimum sample size if any route meets it."""
    return prices.top_routes(
        _compute_statistics_by(spark, data_dir, "route"), dearest_first=False
    )


TOP_AFFORDABLE_ROUTES_SQL = _top_routes_sql("asc")


def airline_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per airline, with the percentage difference between its mean and the global mean."""
    return prices.rank_airlines(_compute_statistics_by(spark, data_dir, "airline"))


AIRLINE_FARE_SUMMARY_SQL = f"""
select * exclude (overall), if(overall = 0, 0, (avg_total_fare_bdt / overall - 1) * 100) as avg_fare_delta_vs_global_pct
from (select *, (select avg(fare) from {sql.PRICES}) as overall from ({_ranked_sql("airline", "desc")}))"""


def airline_price_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the 15 most expensive airlines, ranked by difference from the global mean fare."""
    return prices.compute_price_positions(airline_fare_summary(spark, data_dir))


AIRLINE_PRICE_POSITIONS_SQL = f"""
select cast(row_number() over (order by round(avg_fare_delta_vs_global_pct, 9), fare_rank) as int) as bar_no,
    airline, avg_total_fare_bdt, avg_fare_delta_vs_global_pct
from ({AIRLINE_FARE_SUMMARY_SQL}) where fare_rank <= 15 and flight_count > 0"""


def route_season_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most expensive (season, route) pairs that meet the minimum sample size."""
    return prices.hotspots(read_prices(spark, data_dir))


ROUTE_SEASON_HOTSPOTS_SQL = f"""
select departure_season, route,
    cast(row_number() over (order by {sql.STABLE_MEAN} desc, departure_season, route) as int) as hotspot_rank,
    {sql.COUNT_MEAN_MEDIAN}, max(fare) as max_total_fare_bdt
from {sql.PRICES} group by departure_season, route having count(fare) >= 30 qualify hotspot_rank <= 15"""


def fare_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all KPI tables and chart data, and return the run summary."""
    return report_indicators(
        read_table(spark, data_dir, "fare_history"),
        new_scratch_path(spark, "indicators"),
    )


FARE_KPI_REPORT_SQL = f"""
with busiest as (select * from ({ROUTE_FREQUENCY_SQL}) where popularity_rank = 1)
select count(*) as dataset_rows, avg(fare) as mean_fare, median(fare) as median_fare, min(fare) as min_fare,
    max(fare) as max_fare, stddev_samp(fare) as std_fare,
    (select route from busiest) as most_popular_route, (select flight_count from busiest) as popular_route_rows,
    (select coalesce(list(route order by fare_rank), []) from ({TOP_EXPENSIVE_ROUTES_SQL})) as expensive_routes,
    (select coalesce(list(route order by fare_rank), []) from ({TOP_AFFORDABLE_ROUTES_SQL})) as affordable_routes
from {sql.PRICES}"""
