"""Strict parsing of raw values. Invalid values become null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets, databases and DataFrame libraries use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_MARKS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

STANDARD_TIMES, MIXED_TIMES = "seconds", "mixed"
# Supported timestamp formats in priority order. Each (pattern, replacement) pair converts to the standard format.
TIME_FORMATS = {
    STANDARD_TIMES: ("(.{19})", "$1"),
    "iso": ("(.{10})T(.{8})", "$1 $2"),
    "minutes": ("(.{16})", "$1:00"),
    "date": ("(.{10})", "$1 00:00:00"),
    "month_first": ("(..)/(..)/(....) (.{5})", "$3-$1-$2 $4:00"),
    "day_first": ("(..)/(..)/(....) (.{5})", "$3-$2-$1 $4:00"),
}


def missing_to_null(column_name: str) -> Column:
    """Replace null markers in a string column with null. Values must match exactly and are not trimmed."""
    return F.expr(
        f"if(`{column_name}` in ({MISSING_MARKS_SQL}), null, `{column_name}`)"
    )


def finite_or_null(column_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and +/-infinity with null."""
    # Spark orders NaN above infinity, so one comparison excludes all three.
    return F.expr(
        f"if(abs(double(`{column_name}`)) < double('inf'), double(`{column_name}`), null)"
    )


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number written in ASCII digits, ignoring surrounding whitespace.

    A plain cast is too lenient: it also accepts ``1.5d``, ``12f`` and ``inf``.
    """
    number_text = F.regexp_extract(
        text, rf"^\p{{IsWhite_Space}}*+({DECIMAL_PATTERN})\p{{IsWhite_Space}}*+\z", 1
    )
    return infinite_to_null(F.nullif(number_text, F.lit("")).try_cast("double"))


def infinite_to_null(value: Column) -> Column:
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_timestamp(text: Column | str, time_format: str = STANDARD_TIMES) -> Column:
    """Parse text as ``timestamp_ntz``, returning null unless it matches the format exactly and is a valid date.

    The standard format is ``yyyy-MM-dd HH:mm:ss``. With ``mixed``, each value uses the first format that matches.
    """
    if time_format == MIXED_TIMES:
        return F.coalesce(*(parse_timestamp(text, fmt) for fmt in TIME_FORMATS))
    if time_format != STANDARD_TIMES:
        pattern, replacement = TIME_FORMATS[time_format]
        text = F.regexp_replace(
            F.regexp_extract(text, rf"^{pattern}\z", 0), pattern, replacement
        )
    timestamp_text = (F.col(text) if isinstance(text, str) else text).cast("string")
    return F.when(
        timestamp_text.rlike(rf"^(?!0000){TIME_PATTERN}\z"),
        timestamp_text.try_cast("timestamp_ntz"),
    )


def detect_time_format(text: Column) -> Column:
    """Return the name of the first matching format, ``mixed`` if none matches, or null for null input."""
    format_matches = (
        F.when(parse_timestamp(text, fmt).isNotNull(), fmt) for fmt in TIME_FORMATS
    )
    return F.coalesce(*format_matches, F.when(text.isNotNull(), MIXED_TIMES))
