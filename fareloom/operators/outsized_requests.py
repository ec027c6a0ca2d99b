"""Fallback parser for requests that Spark's JSON parser rejects.

Spark's parser fails on duplicate keys, numbers over 1,000 digits, nesting beyond 1,000 levels, strings over 20
million characters and documents over 128 MB, all of which are valid JSON. Python's parser supports nesting to about
10,000 levels and has none of the other limits. It is much slower, so it only runs on payloads that Spark rejected.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fareloom.schema import DEPARTURE, get_display_name


class _RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def reparse_payload(payload: Column, fields: Mapping[str, bool]) -> Column:
    """Parse a payload into a struct of ``status``, ``is_dated`` and ``records``, or null if it is not a JSON object.

    ``fields`` maps each field name to whether it is numeric. Each record holds ``kinds`` and those fields as strings.
    """
    record_type = pa.struct(dict.fromkeys(["kinds", *fields], pa.string()))
    result_type = pa.struct(
        {
            "status": pa.string(),
            "is_dated": pa.bool_(),
            "records": pa.list_(record_type),
        }
    )

    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_request(text, fields) for text in payloads.to_pylist()],
            result_type,
        )

    return F.arrow_udf(parse_batch, from_arrow_type(result_type))(payload)


def _parse_request(text: str, fields: Mapping[str, bool]) -> dict[str, Any] | None:
    try:
        # NaN and +/-Infinity are not valid JSON; parse_constant=int rejects them by raising ValueError.
        body = json.loads(
            text,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(body, dict):
        return None
    single_record = body.get("record")
    record_list = body.get("records")
    if (status := _get_payload_status(single_record, record_list)) != "ok":
        return {"status": status}
    records = record_list or [single_record]
    has_departure = any(get_display_name(DEPARTURE) in record for record in records)
    return {
        "status": status,
        "is_dated": has_departure,
        "records": [_cells(record, fields) for record in records],
    }


def _get_payload_status(single_record: Any, record_list: Any) -> str:
    if record_list is None:
        return (
            "no_key"
            if single_record is None
            else "ok" if isinstance(single_record, dict) else "record_not_object"
        )
    if single_record is not None:
        return "both_keys"
    if not isinstance(record_list, list):
        return "records_not_array"
    if not record_list:
        return "records_empty"
    return (
        "ok"
        if all(isinstance(item, dict) for item in record_list)
        else "item_not_object"
    )


def _cells(record: dict[str, Any], fields: Mapping[str, bool]) -> dict[str, Any]:
    values = {field: record.get(get_display_name(field)) for field in fields}
    type_flags = "".join(
        "s" if type(value) is str else "-" for value in values.values()
    )
    string_values = {
        field: _as_text(value, fields[field])
        for field, value in values.items()
        if value is not None
    }
    return {"kinds": type_flags, **string_values}


def _as_text(value: Any, is_numeric: bool) -> str:
    if is_numeric and isinstance(value, _RawJsonNumber):
        return repr(float(value))
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), sort_keys=True)
    )
    return text.encode(errors="replace").decode()
