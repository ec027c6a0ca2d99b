"""Strictly typed JSON parsing and extraction using Spark's VARIANT type.

``from_json`` and ``get_json_object`` partially parse truncated documents and cannot distinguish an object from
a string that looks like one. Validation of requests and run reports depends on detecting both cases.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fareloom.functions.parsing import infinite_to_null

# Every JSON object casts to this type and no other JSON value does.
JSON_OBJECT_PROBE_SCHEMA = "struct<_: string>"


def with_json_object(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse ``text_column`` into the variant ``output_column``, which is null unless the text is one JSON object.

    For duplicate keys, the last value is used. The few texts that Spark rejects because of duplicate keys or
    oversized numbers are normalized in Python and parsed again.
    """
    normalized_column = f"_{output_column}_rewritten"
    reparsed_column = f"_{output_column}_again"
    rejected_text = F.when(F.col(output_column).isNull(), F.col(text_column))
    parsed_df = with_native_json_object(df, text_column, output_column)
    normalized_df = parsed_df.withColumn(
        normalized_column,
        F.arrow_udf(_normalize_json_batch, StringType())(rejected_text),
    )
    reparsed_df = with_native_json_object(
        normalized_df, normalized_column, reparsed_column
    )
    return reparsed_df.withColumn(
        output_column, F.coalesce(output_column, reparsed_column)
    ).drop(normalized_column, reparsed_column)


def with_native_json_object(
    df: DataFrame, text_column: str, output_column: str
) -> DataFrame:
    """Like :func:`with_json_object`, but without the Python fallback, so text that Spark rejects becomes null."""
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array with its
    # hash as a sentinel: the text is a single complete value only if the sentinel parses as the second element.
    sentinel = f"string(xxhash64(`{text_column}`))"
    wrapped = F.expr(
        f"try_parse_json(concat('[', `{text_column}`, ',', {sentinel}, ']'))"
    )
    is_single_value = (
        f"try_variant_get(`{output_column}`, '$[1]', 'string') = {sentinel}"
    )
    is_object = f"try_variant_get(`{output_column}`, '$[0]', '{JSON_OBJECT_PROBE_SCHEMA}') is not null"
    unwrapped = F.expr(
        f"if({is_single_value} and {is_object}, variant_get(`{output_column}`, '$[0]'), null)"
    )
    return df.withColumn(output_column, wrapped).withColumn(output_column, unwrapped)


def is_json_number(value: Column) -> Column:
    """Check whether a variant is a JSON number, as opposed to a string or boolean that can be cast to one."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def get_json_number(document: Column | str, path: str) -> Column:
    """Return the JSON number at ``path``, or null if it is missing, not a number or too large for a double."""
    value = F.variant_get(document, path, "variant")
    return F.when(is_json_number(value), infinite_to_null(value.try_cast("double")))


def get_json_string(document: Column | str, path: str) -> Column:
    """Return the JSON string at ``path``, or null if it is missing or not a string."""
    value = F.variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def has_value(document: Column | str, path: str) -> Column:
    """Check whether ``path`` exists and is not JSON null."""
    value = F.variant_get(document, path, "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def _normalize_json_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _normalize_json(text) for text in texts.to_pylist()], pa.string()
    )


def _normalize_json(text: str) -> str | None:
    def make_finite_parser(number_type: type) -> Callable[[str], float | None]:
        return lambda literal: (
            number_type(literal) if math.isfinite(float(literal)) else None
        )

    try:
        # NaN and +/-Infinity are invalid JSON; parse_constant=int rejects them by raising ValueError.
        return json.dumps(
            json.loads(
                text,
                parse_int=make_finite_parser(int),
                parse_float=make_finite_parser(float),
                parse_constant=int,
            )
        )
    except (ValueError, RecursionError):
        return None
