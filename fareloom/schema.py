"""Ticket schema: field names, their CSV and JSON headers, and column validation."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

# Ticket fields in table order, mapped to their headers in CSV files and JSON records.
TICKET_HEADERS = {
    "airline": "Airline",
    "source_code": "Source",
    "source_name": "Source Name",
    "destination_code": "Destination",
    "destination_name": "Destination Name",
    "departure_at": "Departure Date & Time",
    "arrival_at": "Arrival Date & Time",
    "duration_hrs": "Duration (hrs)",
    "stopovers": "Stopovers",
    "aircraft_type": "Aircraft Type",
    "cabin_class": "Class",
    "booking_source": "Booking Source",
    "base_fare_bdt": "Base Fare (BDT)",
    "tax_surcharge_bdt": "Tax & Surcharge (BDT)",
    "total_fare_bdt": "Total Fare (BDT)",
    "seasonality": "Seasonality",
    "days_before_departure": "Days Before Departure",
}
# Fields derived from the departure timestamp, mapped to their headers.
CALENDAR_HEADERS = {
    "departure_month": "Departure Month",
    "departure_day": "Departure Day",
    "departure_weekday": "Departure Weekday",
    "departure_season": "Departure Season",
}
HEADERS = TICKET_HEADERS | CALENDAR_HEADERS
HEADER_TO_FIELD = {header: field for field, header in HEADERS.items()}

FARE = "total_fare_bdt"
DEPARTURE = "departure_at"

TICKET_FIELDS = tuple(TICKET_HEADERS)
REQUIRED_FIELDS = ("airline", "source_code", "destination_code", DEPARTURE, FARE)
CODE_FIELDS = ("source_code", "destination_code")
NAME_FIELDS = ("source_name", "destination_name")
TIME_FIELDS = (DEPARTURE, "arrival_at")
# Base fare and tax sum to the total fare, so using them as features would leak the target.
LEAKY_FIELDS = ("base_fare_bdt", "tax_surcharge_bdt")
MONEY_FIELDS = (*LEAKY_FIELDS, FARE)
NUMERIC_FIELDS = ("duration_hrs", *MONEY_FIELDS, "days_before_departure")
NUMERIC_CALENDAR_FIELDS = ("departure_month", "departure_day", "departure_weekday")

REQUIRED_HEADERS = tuple(sorted(HEADERS[field] for field in REQUIRED_FIELDS))
LEAKY_HEADERS = tuple(sorted(HEADERS[field] for field in LEAKY_FIELDS))

NUMERIC_INPUTS = ("duration_hrs", "days_before_departure", *NUMERIC_CALENDAR_FIELDS)
CATEGORICAL_INPUTS = (
    "airline",
    "source_code",
    "source_name",
    "destination_code",
    "destination_name",
    "stopovers",
    "aircraft_type",
    "cabin_class",
    "booking_source",
    "seasonality",
    "departure_season",
)
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

# Matches the trimmed, lowercased names of index columns added by spreadsheet and DataFrame exports.
# A column whose name is empty before trimming is also treated as an index column.
INDEX_NAME_PATTERN = "^(unnamed|index$)"
# Row identifiers and the train/test split flag. These are not ticket attributes.
METADATA_COLUMNS = ("row_id", "fare_id", "input_id", "file_id", "record_no", "is_test")


class CustomColumns(NamedTuple):
    """User-defined columns outside the ticket schema, grouped by feature type."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()


class SchemaError(ValueError):
    """Raised when an input is missing required columns or contains disallowed ones."""


def require_columns(
    df: DataFrame, required: Iterable[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return ``frame``, or raise a :class:`SchemaError` naming its absent columns in sorted order."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        labels = [
            f"{name} (header {HEADERS[name]!r})" if name in HEADERS else name
            for name in missing
        ]
        raise SchemaError(f"Required columns are absent: {', '.join(labels)}")
    return df


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def index_columns(df: DataFrame) -> list[str]:
    """Return the row index columns added by an export."""
    return [
        name
        for name in df.columns
        if not name or re.match(INDEX_NAME_PATTERN, name.strip().lower())
    ]


def columns_of_type(df: DataFrame, *type_names: str) -> list[str]:
    """Return the columns whose SQL type is one of ``type_names``."""
    return [name for name, type_name in df.dtypes if type_name in type_names]


def classify_custom_columns(df: DataFrame) -> CustomColumns:
    """Classify custom columns as numeric or categorical (string, boolean), ignoring temporal and nested types."""
    known_columns = {*HEADERS, *METADATA_COLUMNS, *index_columns(df)}

    def filter_by_type(*types: type) -> tuple[str, ...]:
        return tuple(
            col.name
            for col in df.schema
            if col.name not in known_columns and isinstance(col.dataType, types)
        )

    return CustomColumns(
        filter_by_type(NumericType), filter_by_type(StringType, BooleanType)
    )


def get_display_name(name: str) -> str:
    """Return the header used for a column in files and reports. Custom columns keep their names."""
    return HEADERS.get(name, name)


def field_names(headers: Iterable[str]) -> list[str]:
    """Map known headers to field names and others to snake_case, suffixing later duplicates with their position."""
    names: list[str] = []
    for position, header in enumerate(headers):
        name = HEADER_TO_FIELD.get(header) or re.sub(r"\W+", "_", header.lower()).strip(
            "_"
        )
        name = name or ("column" if header else "unnamed")
        while name in names:
            name = f"{name}_{position}"
        names.append(name)
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns with :func:`field_names` so that Parquet and CSV inputs have the same column names."""
    return df.toDF(*field_names(df.columns))
