"""Queries that prepare and score tickets, requests and forms.

Queries that need a model first train a ridge regression (alpha 1) on the fare history and release it as ``v1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.models.fare_model import FareModel
from fareloom.models.linear import RIDGE
from fareloom.models.package import package_files, write_package
from fareloom.operators import requests
from fareloom.operators.cleaning import align_to_inputs
from fareloom.operators.model_inputs import find_unseen_categories
from fareloom.plans import monitoring, pricing, release
from fareloom.queries import sql_parts as sql
from fareloom.queries.features import read_matrix, read_train_rows
from fareloom.schema import (
    CATEGORICAL_INPUTS,
    HEADERS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    TIME_FIELDS,
)
from fareloom.sources import storage
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import read_table, repartition_documents, table_location

VERSION = "v1"


def _read_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_table(spark, data_dir, "predict_requests"))


def _fit_ridge_model(spark: SparkSession, data_dir: str) -> FareModel:
    matrix = read_matrix(spark, data_dir)
    return FareModel.fit(matrix, RIDGE, alpha=1.0).measured_on(matrix)


def _source_locations(data_dir: str) -> dict[str, str]:
    return {"tickets": table_location(data_dir, "fare_history")}


def write_ridge_package(spark: SparkSession, data_dir: str) -> str:
    """Fit and package the ridge model, and return the package directory."""
    package_dir = release.package_folder(new_scratch_path(spark, "release"), VERSION)
    write_package(
        _fit_ridge_model(spark, data_dir),
        package_dir,
        VERSION,
        _source_locations(data_dir),
    )
    return package_dir


def package_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, package and reload the ridge model, and return its smoke test predictions."""
    output_dir = new_scratch_path(spark, "release")
    model_path = storage.join(output_dir, "trained_model")
    _fit_ridge_model(spark, data_dir).save(model_path)
    history = read_table(spark, data_dir, "fare_history")
    return release.release_model(
        model_path, history, output_dir, VERSION, sources=_source_locations(data_dir)
    )


def package_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 of each file listed in the ridge model's package manifest."""
    return package_files(spark, write_ridge_package(spark, data_dir))


def align_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the scoring inputs and align them to the model's input schema."""
    return align_to_inputs(read_table(spark, data_dir, "scoring_inputs"), "input_id")


ALIGN_SCORING_INPUTS_SQL = f"""
with cells as (select input_id, {sql.null_if_missing("columns(* exclude (input_id))")} from scoring_inputs),
typed as (
    select * replace (
        {sql.NORMALIZED_AIRPORTS}, {sql.parse_timestamp("departure_at")} as departure_at, {sql.number("duration_hrs")} as duration_hrs,
        {sql.number("days_before_departure")} as days_before_departure)
    from (select min(input_id) as input_id, * exclude (input_id) from cells group by all))
select input_id, {sql.comma_join(MODEL_INPUTS)}
from (select *, {sql.CALENDAR_COLUMNS}, cast(null as varchar) as booking_source from typed where departure_at is not null)"""


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring input categories that are absent from the training set, with affected row counts."""
    return find_unseen_categories(
        align_scoring_inputs(spark, data_dir), read_train_rows(spark, data_dir)
    )


UNSEEN_CATEGORY_REPORT_SQL = (
    f"with waiting as ({ALIGN_SCORING_INPUTS_SQL}), train as {sql.TRAIN_ROWS}"
    + sql.union_all(
        f"""
    select '{HEADERS[name]}' as input_name, {name} as category, count(*) as row_count,
        100 * count(*) / (select count(*) from waiting) as row_pct
    from waiting anti join train using ({name}) where {name} is not null group by {name}"""
        for name in CATEGORICAL_INPUTS
    )
)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered fare prediction for each distinct, valid scoring input."""
    inputs = read_table(spark, data_dir, "scoring_inputs")
    return pricing.score_tickets(
        write_ridge_package(spark, data_dir), inputs, new_scratch_path(spark, "pricing")
    )


def monitor_package_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the released model's monthly error metrics on tickets sold since it was trained."""
    tickets = read_table(spark, data_dir, "raw_tickets")
    return monitoring.monitor_accuracy(
        write_ridge_package(spark, data_dir),
        tickets,
        new_scratch_path(spark, "monitoring"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pricing request's JSON payload and report the failed rule, if any."""
    return requests.validate(_read_predict_requests(spark, data_dir))


VALIDATED_REQUESTS_SQL = """(
    select request_id, received_at, if(json_valid(payload), payload, null) as body,
        nullif(json_type(body, '$.record'), 'NULL') as single_type,
        nullif(json_type(body, '$.records'), 'NULL') as list_type,
        case
            when json_type(body) is distinct from 'OBJECT' then 'invalid_payload'
            when single_type is not null and list_type is not null then 'both_keys'
            when single_type is null and list_type is null then 'no_key'
            when single_type <> 'OBJECT' then 'record_not_object'
            when list_type <> 'ARRAY' then 'records_not_array'
            when list_type = 'ARRAY' and json_array_length(body, '$.records') = 0 then 'records_empty'
            when list_type = 'ARRAY' and list_distinct(json_type(body, '$.records[*]')) <> ['OBJECT']
                then 'item_not_object'
            else 'ok' end as status,
        case
            when status <> 'ok' then []
            when single_type is null then json_extract(body, '$.records[*]')
            else [json_extract(body, '$.record')] end as records
    from (select distinct * from predict_requests))"""

VALIDATE_REQUESTS_SQL = f"select request_id, status, cast(len(records) as int) as record_count from {VALIDATED_REQUESTS_SQL}"


def request_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the records of all valid requests to model inputs."""
    return requests.model_inputs(_read_predict_requests(spark, data_dir))


_RECORD_PATHS = {
    name: f"""'$."{HEADERS[name]}"'""" for name in MODEL_INPUTS + TIME_FIELDS
}

REQUEST_MODEL_INPUTS_SQL = f"""
with records as (
    select request_id, unnest(records) as record, cast(generate_subscripts(records, 1) as int) as record_no
    from {VALIDATED_REQUESTS_SQL}),
cells as (
    select request_id, record_no,
        bool_or(json_exists(record, {_RECORD_PATHS["departure_at"]})) over (partition by request_id) as is_dated,
        [kind is not distinct from 'VARCHAR' for kind in json_type(record, [{sql.comma_join(_RECORD_PATHS.values())}])]
            as kinds,
        {sql.comma_join(f"json_extract_string(record, {path}) as {name}" for name, path in _RECORD_PATHS.items())}
    from records),
typed as (
    select * replace (
        {sql.NORMALIZED_AIRPORTS}, {sql.parse_timestamp("departure_at")} as departure_at,
        {sql.comma_join(f"{sql.number(name)} as {name}" for name in NUMERIC_INPUTS)})
    from (select min(record_no) as record_no, * exclude (record_no) from cells group by all))
select request_id, record_no, {sql.comma_join(MODEL_INPUTS)}
from (
    select * from typed where not is_dated
    union all by name
    select * exclude (departure_month, departure_day, departure_weekday, departure_season), {sql.CALENDAR_COLUMNS}
    from typed where departure_at is not null)"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request and return its fare predictions or an error status."""
    request_log = _read_predict_requests(spark, data_dir)
    responses = pricing.score_requests(
        write_ridge_package(spark, data_dir),
        request_log,
        new_scratch_path(spark, "responses"),
    )
    return responses.select(
        "request_id", "status_code", "prediction_count", "predictions"
    )


def score_quote_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quote for each complete form and the missing fields for each incomplete one."""
    forms = read_table(spark, data_dir, "quote_forms")
    history = read_table(spark, data_dir, "fare_history")
    return pricing.score_forms(
        write_ridge_package(spark, data_dir),
        forms,
        history,
        new_scratch_path(spark, "quotes"),
    )
