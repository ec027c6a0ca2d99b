"""Queries on the reports and feature importances produced by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import interpretation
from fareloom.plans.stakeholders import write_stakeholder_report
from fareloom.queries import sql_parts as sql
from fareloom.queries.prices import ROUTE_SEASON_HOTSPOTS_SQL
from fareloom.schema import LEAKY_HEADERS
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table


def _json_object_sql(expr: str) -> str:
    return f"case when json_valid({expr}) then if(json_type({expr}) = 'OBJECT', {expr}, null) end"


def _metric_sql(json_path: str) -> str:
    value = f"json_extract(summary, '$.best_model.{json_path}')"
    return f"case when json_type({value}) in ('DOUBLE', 'BIGINT', 'UBIGINT') then cast({value} as double) end"


def top_fare_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 features and their share of total importance, excluding target leakage features."""
    return interpretation.fare_drivers(read_table(spark, data_dir, "feature_impacts"))


TOP_FARE_DRIVERS_SQL = f"""
select run_id,
    cast(row_number() over (run order by abs(importance) desc nulls last, feature_name, impact_id) as int)
        as driver_rank,
    feature_name, readable_feature, importance, abs(importance) as abs_importance,
    if(sum(abs(importance)) over run > 0, 100 * abs(importance) / sum(abs(importance)) over run, 0) as importance_pct,
    importance_type
from (
    select * replace ({sql.finite_or_null("importance")} as importance),
        case left(feature_name, 5)
            when 'num__' then feature_name[6:]
            when 'cat__' then replace(regexp_replace(feature_name[6:], '_', ' = '), '_', ' ')
            else replace(feature_name, '_', ' ') end as readable_feature
    from feature_impacts)
where readable_feature not in {LEAKY_HEADERS}
window run as (partition by run_id)
qualify driver_rank <= 20"""


def best_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the best model and its metrics from each run's JSON summary."""
    return interpretation.extract_best_models(
        read_table(spark, data_dir, "training_runs")
    )


BEST_MODEL_REPORTS_SQL = f"""
select run_id, summary is not null as is_readable,
    if(json_type(summary, '$.best_model.model_name') = 'VARCHAR', summary ->> '$.best_model.model_name', 'Unknown')
        as model_name,
    coalesce({_metric_sql("test_metrics.rmse")}, 0) as test_rmse, {_metric_sql("test_metrics.r2")} as test_r2,
    {_metric_sql("test_metrics.mae")} as test_mae, {_metric_sql("train_metrics.rmse")} as train_rmse
from (select run_id, {_json_object_sql("summary_json")} as summary from training_runs)"""


def model_input_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's model input schema, or the reason the run cannot be packaged."""
    return interpretation.extract_input_schemas(
        read_table(spark, data_dir, "training_runs")
    )


MODEL_INPUT_SCHEMAS_SQL = f"""
with reports as (
    select run_id, {_json_object_sql("preprocessing_json")} as report,
        coalesce(json_extract_string(report, '$.preprocessing.numeric_feature_columns[*]'), []) as numbers,
        numbers || coalesce(json_extract_string(report, '$.preprocessing.categorical_feature_columns[*]'), []) as names
    from training_runs),
judged as (
    select *, list_sort(list_intersect(names, {list(LEAKY_HEADERS)})) as leaky_fields,
        case when report is null then 'unreadable' when names = [] then 'no_columns'
            when leaky_fields <> [] then 'leaky' else 'ok' end as status
    from reports)
select run_id, status, leaky_fields, if(status = 'ok', names, []) as field_names,
    if(status = 'ok', [if(list_contains(numbers, name), 'numeric', 'categorical') for name in names], []) as field_types
from judged"""


def stakeholder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fare driver report from the latest training run and the fare history, and return its summary."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("fare_history", "training_runs", "feature_impacts")
    )
    return write_stakeholder_report(*tables, new_scratch_path(spark, "stakeholders"))


def _extreme_fare_group_sql(
    group_key: str, direction: str, key_alias: str, mean_alias: str
) -> str:
    order_by = f"order by round(mean, 7) {direction}, {group_key} nulls last"
    return f"""(
        select if(count(*) = 0, 'unknown', first({group_key} {order_by})) as {key_alias}, coalesce(first(mean {order_by}), 0) as {mean_alias}
        from (select {group_key}, avg(fare) as mean from {sql.PRICES} where fare is not null group by {group_key}))"""


STAKEHOLDER_REPORT_SQL = f"""
select *
from (
    select run_id, model_name as best_model_name, test_rmse,
        (select coalesce(list(readable_feature order by driver_rank), []) from ({TOP_FARE_DRIVERS_SQL}) drivers
         where drivers.run_id = runs.run_id and driver_rank <= 5) as top_drivers
    from training_runs runs join ({BEST_MODEL_REPORTS_SQL}) using (run_id)
    order by finished_at desc, run_id desc limit 1)
positional join {_extreme_fare_group_sql("airline", "desc", "highest_fare_airline", "highest_airline_avg")}
positional join {_extreme_fare_group_sql("airline", "asc", "most_affordable_airline", "affordable_airline_avg")}
positional join {_extreme_fare_group_sql("departure_season", "desc", "top_season", "top_season_avg")}
positional join (
    select route as hotspot_route, departure_season as hotspot_season, avg_total_fare_bdt as hotspot_avg,
        flight_count as hotspot_flight_count
    from ({ROUTE_SEASON_HOTSPOTS_SQL}) where hotspot_rank = 1)"""
