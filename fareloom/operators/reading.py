"""Type inference and casting for raw tickets: detect custom numeric columns and timestamp formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.parsing import (
    MIXED_TIMES,
    STANDARD_TIMES,
    TIME_FORMATS,
    finite_or_null,
    detect_time_format,
    missing_to_null,
    to_number,
    parse_timestamp,
)
from fareloom.operators.joins import join_lookup
from fareloom.operators.reshape import with_columns_evaluated_once
from fareloom.schema import (
    NUMERIC_CALENDAR_FIELDS,
    NUMERIC_FIELDS,
    TIME_FIELDS,
    columns_of_type,
    classify_custom_columns,
    existing_columns,
)
from fareloom.sources.scratch import checkpoint_with_stats

INFERRED_TIMES = "infer"
TIME_FORMAT_CHOICES = (*TIME_FORMATS, MIXED_TIMES, INFERRED_TIMES)

_IS_NUMERIC_METADATA_KEY = "fareloom.is_numeric"


@dataclass(frozen=True)
class ParseOptions:
    """The custom columns to parse as numbers, and per-field overrides of the standard time format."""

    numbers: Sequence[str] = ()
    time_formats: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls, raw_df: DataFrame, id_column: str, time_format: str = STANDARD_TIMES
    ) -> ParseOptions:
        """Infer options from raw tickets, scanning only if they have custom string columns or the format is ``infer``."""
        if time_format not in TIME_FORMAT_CHOICES:
            raise ValueError(
                f"The time format must be one of {', '.join(TIME_FORMAT_CHOICES)}, got {time_format!r}"
            )
        time_columns = existing_columns(raw_df, TIME_FIELDS)
        formats = (
            _infer_group_formats(raw_df, [], id_column).first()
            if time_format == INFERRED_TIMES
            else [time_format] * 2
        )
        return cls(
            get_custom_numeric_columns(raw_df.drop(id_column)),
            {name: fmt for name, fmt in zip(time_columns, formats) if fmt},
        )


def cast_fields(
    tickets_df: DataFrame, options: ParseOptions = ParseOptions()
) -> DataFrame:
    """Cast numeric fields to doubles and time fields to timestamps; unparseable strings become null."""
    string_columns = columns_of_type(tickets_df, "string")
    numeric_columns = existing_columns(
        tickets_df, (*NUMERIC_FIELDS, *NUMERIC_CALENDAR_FIELDS, *options.numbers)
    )
    time_formats = {
        name: options.time_formats.get(name, STANDARD_TIMES)
        for name in existing_columns(tickets_df, TIME_FIELDS)
    }
    return with_columns_evaluated_once(
        tickets_df,
        {
            name: to_number(name) if name in string_columns else finite_or_null(name)
            for name in numeric_columns
        }
        | {
            name: (
                parse_timestamp(name, time_formats[name])
                if name in string_columns
                else F.col(name).cast("timestamp_ntz")
            )
            for name in time_formats
        },
    )


def get_custom_numeric_columns(raw_df: DataFrame) -> list[str]:
    """Return the custom columns that have a numeric type or contain only numeric strings and missing values."""
    custom_columns = classify_custom_columns(raw_df)
    string_columns = get_custom_string_columns(raw_df)
    cached_is_numeric = {
        name: raw_df.schema[name].metadata.get(_IS_NUMERIC_METADATA_KEY)
        for name in string_columns
    }
    inferred_numeric = find_numeric_string_columns(
        raw_df, [name for name in string_columns if cached_is_numeric[name] is None]
    )
    return [
        *custom_columns.numeric,
        *(
            name
            for name in string_columns
            if cached_is_numeric[name] or name in inferred_numeric
        ),
    ]


def get_custom_string_columns(raw_df: DataFrame) -> list[str]:
    """Return the names of the custom string columns."""
    return [
        name
        for name in columns_of_type(raw_df, "string")
        if name in classify_custom_columns(raw_df).categorical
    ]


def non_number_count(name: str) -> Column:
    """Build an aggregate that counts the non-missing, non-numeric values in a string column."""
    return F.count_if(missing_to_null(name).isNotNull() & to_number(name).isNull())


def with_numeric_metadata(
    raw_df: DataFrame, non_numeric_counts: Mapping[str, int]
) -> DataFrame:
    """Record in column metadata which custom string columns are numeric, based on their :func:`non_number_count`.

    This lets :func:`get_custom_numeric_columns` skip its scan.
    """
    for name, count in non_numeric_counts.items():
        raw_df = raw_df.withMetadata(name, {_IS_NUMERIC_METADATA_KEY: not count})
    return raw_df


def find_numeric_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the string ``columns`` in which every value is missing or parses as a number."""
    count_exprs = map(non_number_count, columns)
    return (
        [
            name
            for name, count in zip(columns, df.agg(*count_exprs).first())
            if not count
        ]
        if columns
        else []
    )


def with_inferred_times(
    records_df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Parse each group's timestamps in the format of its first value, adding that format as ``departure_format`` etc."""

    def parse_time_column(name: str) -> Column:
        inferred_format = F.col(_format_column_name(name))
        return F.coalesce(
            *(
                F.when(inferred_format == fmt, parse_timestamp(name, fmt))
                for fmt in (*TIME_FORMATS, MIXED_TIMES)
            )
        )

    with_formats_df = join_lookup(
        records_df,
        checkpoint_with_stats(_infer_group_formats(records_df, keys, order_column)),
        keys,
    )
    return with_columns_evaluated_once(
        with_formats_df,
        {
            name: parse_time_column(name)
            for name in existing_columns(records_df, TIME_FIELDS)
        },
    )


def _format_column_name(time_field: str) -> str:
    return f"{time_field.removesuffix('_at')}_format"


def _infer_group_formats(
    records_df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Infer the format of each time field per group from its first non-missing value.

    The result is the first matching format, ``mixed`` if none matches, or null if the group has no values.
    """
    time_columns = existing_columns(records_df, TIME_FIELDS)
    time_strings_df = records_df.select(
        *keys, order_column, *(F.col(name).cast("string") for name in time_columns)
    )
    first_values = [
        F.min_by(
            name, F.when(missing_to_null(name).isNotNull(), F.col(order_column))
        ).alias(name)
        for name in time_columns
    ]
    formats = [
        detect_time_format(F.col(name)).alias(_format_column_name(name))
        for name in time_columns
    ]
    return time_strings_df.groupBy(*keys).agg(*first_values).select(*keys, *formats)
