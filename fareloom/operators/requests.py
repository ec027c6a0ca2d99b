"""Parse JSON pricing requests: ``{"record": {...}}`` or ``{"records": [{...}, ...]}``, keyed by ticket headers.

Rows that share a ``request_id`` are redeliveries of the same request.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.json_values import (
    JSON_OBJECT_PROBE_SCHEMA,
    has_value,
    is_json_number,
    with_native_json_object,
)
from fareloom.functions.travel import calendar_features, hour_start
from fareloom.operators.cleaning import with_normalized_airports
from fareloom.operators.outsized_requests import reparse_payload
from fareloom.operators.reading import ParseOptions, cast_fields
from fareloom.schema import (
    DEPARTURE,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    TIME_FIELDS,
    CustomColumns,
    get_display_name,
)

_STATUS_SQL = """case
    when body is null then 'invalid_payload'
    when has_single and has_list then 'both_keys'
    when has_single then if(single is null, 'record_not_object', 'ok')
    when not has_list then 'no_key'
    when list is null then 'records_not_array'
    when size(list) = 0 then 'records_empty'
    when exists(list, item -> item is null) then 'item_not_object'
    else 'ok' end"""


def with_status(requests_df: DataFrame) -> DataFrame:
    """Add each row's ``status`` and its ``record_count``, which is 0 unless the status is ``ok``."""
    record_count = F.expr(
        "coalesce(array_size(records), array_size(again.records), 0) as record_count"
    )
    return _parse_payloads(requests_df, JSON_OBJECT_PROBE_SCHEMA, {}).select(
        *requests_df.columns, "status", record_count
    )


def validate(requests_df: DataFrame) -> DataFrame:
    """Return the status and record count of each distinct request. Payloads are validated without being shuffled."""
    return (
        with_status(requests_df)
        .select("request_id", "status", "record_count")
        .distinct()
    )


def count_statuses_by_hour(validated_df: DataFrame) -> DataFrame:
    """Count requests and records by hour received and status. Expects deduplicated requests with a status."""
    return validated_df.groupBy(
        hour_start("received_at").alias("hour_start"), "status"
    ).agg(
        F.count("*").alias("request_count"), F.sum("record_count").alias("record_count")
    )


def model_inputs(requests_df: DataFrame) -> DataFrame:
    """Convert the records of valid requests to model inputs, cleaning each request independently.

    Records are deduplicated within a request, keeping the first occurrence. If any record in a request has a
    departure time, all its records need a valid one and their calendar features are derived from it; otherwise
    the supplied calendar features are used.
    """
    return (
        parse_request_inputs(requests_df)
        .where("record_no is not null")
        .select("request_id", "record_no", *MODEL_INPUTS)
    )


def parse_request_inputs(
    requests_df: DataFrame,
    custom_columns: CustomColumns = CustomColumns(),
    rejected_request_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse the status and model inputs in one pass. Rejected requests and dropped records have a null ``record_no``.

    The model's ``custom_columns`` are read by name, and ``rejected_request_columns`` are populated only for rejected
    requests. A single aggregation removes both duplicate records and redeliveries, and distributes the records of a
    large request across all tasks.
    """
    input_columns = MODEL_INPUTS + custom_columns.numeric + custom_columns.categorical
    numeric_columns = NUMERIC_INPUTS + custom_columns.numeric
    is_numeric = {
        field: field in numeric_columns for field in input_columns + TIME_FIELDS
    }
    record_schema = (
        "struct<"
        + ", ".join(f"`{get_display_name(field)}`: variant" for field in is_numeric)
        + ">"
    )
    has_departure = f"coalesce(exists(records, record -> record.`{get_display_name(DEPARTURE)}` is not null), again.is_dated)"
    rejected_request_exprs = [
        f"if(status = 'ok', null, {name}) as {name}"
        for name in rejected_request_columns
    ]
    keys = ["request_id", "status", "is_dated", *rejected_request_columns]
    parsed_df = _parse_payloads(requests_df, record_schema, is_numeric).selectExpr(
        "request_id",
        "status",
        f"{has_departure} as is_dated",
        *rejected_request_exprs,
        "records",
        "again.records as again",
    )
    records_df = parsed_df.selectExpr(
        *keys, "again", "posexplode_outer(records) as (offset, record)"
    ).selectExpr(
        *keys, "offset", "record", "posexplode_outer(again) as (offset_again, again)"
    )
    field_paths = {field: f"record.`{get_display_name(field)}`" for field in is_numeric}
    # Include type flags in the deduplication key so that the string "5" and the number 5 stay distinct.
    type_flags = ", ".join(
        f"if(schema_of_variant({path}) = 'STRING', 's', '-')"
        for path in field_paths.values()
    )
    string_exprs = [
        F.coalesce(f"again.{field}", _as_text(F.expr(path), is_numeric[field])).alias(
            field
        )
        for field, path in field_paths.items()
    ]
    deduplicated_df = records_df.groupBy(
        *keys,
        F.expr(f"coalesce(again.kinds, concat({type_flags})) as kinds"),
        *string_exprs,
    ).agg(F.expr("min(coalesce(offset, offset_again)) + 1 as record_no"))
    typed_df = with_normalized_airports(
        cast_fields(
            deduplicated_df.drop("kinds", "arrival_at"),
            ParseOptions(custom_columns.numeric),
        )
    )
    record_no = F.expr(
        f"if(is_dated and {DEPARTURE} is null, null, record_no) as record_no"
    )
    calendar_exprs = {
        name: F.coalesce(derived, name)
        for name, derived in calendar_features(DEPARTURE).items()
    }
    return typed_df.withColumns(calendar_exprs).select(
        "request_id", "status", *rejected_request_columns, record_no, *input_columns
    )


def _parse_payloads(
    requests_df: DataFrame, record_schema: str, is_numeric: Mapping[str, bool]
) -> DataFrame:
    """Add ``status`` and each valid request's records, in ``records`` or, if the fallback parser ran, in ``again``."""
    parsed_df = with_native_json_object(requests_df, "payload", "body").withColumns(
        {
            "single": F.try_variant_get("body", "$.record", record_schema),
            "list": F.try_variant_get("body", "$.records", f"array<{record_schema}>"),
        }
    )
    key_flags = {
        "has_single": F.col("single").isNotNull() | has_value("body", "$.record"),
        "has_list": F.col("list").isNotNull() | has_value("body", "$.records"),
    }
    validated_df = parsed_df.withColumns(key_flags).withColumn(
        "status", F.expr(_STATUS_SQL)
    )
    payload_to_reparse = F.when(
        F.col("body").isNull() & F.col("payload").contains("}"), F.col("payload")
    )
    records = F.expr("if(status = 'ok', coalesce(list, array(single)), null)")
    first_pass_df = validated_df.select(
        *requests_df.columns,
        "status",
        records.alias("records"),
        payload_to_reparse.alias("doubtful"),
    )
    reparsed_df = first_pass_df.withColumn(
        "again", reparse_payload(F.col("doubtful"), is_numeric)
    )
    return reparsed_df.withColumn("status", F.coalesce("again.status", "status"))


def _as_text(value: Column, is_numeric: bool) -> Column:
    """Cast a JSON value to a string. For numeric inputs, ``5``, ``5.0`` and ``5e0`` normalize to the same string."""
    text = value.try_cast("string")
    if not is_numeric:
        return text
    return F.when(
        is_json_number(value), value.try_cast("double").cast("string")
    ).otherwise(text)
