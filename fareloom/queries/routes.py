"""Per-route analysis queries on the fare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import routes
from fareloom.operators.prices import compute_fare_statistics
from fareloom.operators.quantiles import QUARTILES
from fareloom.queries import sql_parts as sql
from fareloom.queries.prices import read_prices

_FARES_WITH_FENCES_SQL = f"""(
    select *, quantile_cont(fare, 0.25) over (partition by route) as q1,
        quantile_cont(fare, 0.75) over (partition by route) as q3,
        q1 - 1.5 * (q3 - q1) as fence_low, q3 + 1.5 * (q3 - q1) as fence_high
    from {sql.PRICES})"""


def route_fare_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare boxplot statistics for the 15 busiest routes."""
    fares = read_prices(spark, data_dir)
    return routes.compute_boxplots(
        fares, compute_fare_statistics(fares, ["route"], QUARTILES)
    )


ROUTE_FARE_BOXPLOTS_SQL = f"""
select route, count(*) as row_count, least(q1, min(fare) filter (fare >= fence_low)) as whisker_low,
    q1, median(fare) as median_fare, q3, greatest(q3, max(fare) filter (fare <= fence_high)) as whisker_high,
    count(*) filter (fare < fence_low or fare > fence_high) as outlier_count
from {_FARES_WITH_FENCES_SQL} group by route, q1, q3 order by row_count desc, route limit 15"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose fare is an outlier for their route under the 1.5 * IQR rule."""
    return routes.find_fare_outliers(read_prices(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
select fare_id, route, total_fare_bdt, fence_low, fence_high, if(fare < fence_low, 'low', 'high') as direction
from {_FARES_WITH_FENCES_SQL} where fare < fence_low or fare > fence_high"""


def route_airline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's fares on a route with the route mean, ranked by ascending mean fare."""
    return routes.compare_airlines(read_prices(spark, data_dir))


ROUTE_AIRLINE_COMPARISON_SQL = f"""
select route, airline,
    cast(row_number() over (partition by route order by {sql.STABLE_MEAN}, airline nulls last) as int) as fare_rank,
    {sql.COUNT_MEAN_MEDIAN}, if(route_mean = 0, 0, (avg(fare) / route_mean - 1) * 100) as avg_fare_delta_vs_route_pct
from (select *, avg(fare) over (partition by route) as route_mean from {sql.PRICES} where fare is not null)
group by route, airline, route_mean"""


def route_booking_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest season and the cheapest booking window for each route."""
    return routes.find_cheapest_booking_options(read_prices(spark, data_dir))


def _cheapest_sql(dimension: str) -> str:
    return f"""(
        select route, {dimension} as name, avg(fare) as mean from fares where {dimension} <> 'unknown'
        group by route, {dimension} having count(*) >= 10
        qualify row_number() over (partition by route order by {sql.STABLE_MEAN}, {dimension}) = 1)"""


ROUTE_BOOKING_ADVICE_SQL = f"""
with fares as (select * from {sql.PRICES} where fare is not null)
select route, count(*) as flight_count, avg(fare) as avg_total_fare_bdt, season.name as cheapest_season,
    season.mean as season_avg_fare, booking.name as cheapest_window, booking.mean as window_avg_fare
from fares
left join {_cheapest_sql("departure_season")} season using (route)
left join {_cheapest_sql("booking_window")} booking using (route)
group by all"""


def route_lead_time_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on booking lead time in days for each route."""
    return routes.fit_lead_time_slopes(read_prices(spark, data_dir))


ROUTE_LEAD_TIME_SLOPES_SQL = f"""
select route, count(*) as flight_count,
    if(min(lead) < max(lead), regr_slope(fare, lead), null) as slope,
    if(min(lead) < max(lead), regr_intercept(fare, lead), null) as intercept,
    if(min(lead) < max(lead), if(min(fare) = max(fare), 1, regr_r2(fare, lead)), null) as r2
from (select route, fare, days_before_departure as lead from {sql.PRICES})
where fare is not null and lead is not null
group by route"""


def approx_route_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quartiles per route in a single scan."""
    return routes.approximate_fare_quartiles(read_prices(spark, data_dir))
