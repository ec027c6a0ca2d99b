"""Dimensions for comparing fares: route, calendar season and booking window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.literals import string_array_literal
from fareloom.functions.text import trim_whitespace

# The seasons of Bangladesh and their months.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "pre_monsoon": (3, 4, 5),
    "monsoon": (6, 7, 8, 9),
    "post_monsoon": (10, 11),
}
# Inclusive upper bound of each booking window, in days before departure.
BOOKING_WINDOWS = {
    "last_minute_0_3": 3,
    "short_term_4_7": 7,
    "mid_term_8_14": 14,
    "planned_15_30": 30,
    "early_31_60": 60,
    "very_early_61_plus": float("inf"),
}
UNKNOWN = "unknown"


def route_label(source: Column | str, destination: Column | str) -> Column:
    """Build a ``SOURCE -> DESTINATION`` label from trimmed, uppercased codes. Null codes become ``NAN``."""
    source_code, destination_code = (
        F.coalesce(F.upper(trim_whitespace(code)), F.lit("NAN"))
        for code in (source, destination)
    )
    return F.concat(source_code, F.lit(" -> "), destination_code)


def season_of_month(month: Column) -> Column:
    """Return the season for a month number, or null if it is outside 1 to 12."""
    season_by_month = {
        month_number: season
        for season, months in SEASON_MONTHS.items()
        for month_number in months
    }
    return F.get(
        string_array_literal(
            season_by_month[month_number] for month_number in range(1, 13)
        ),
        month - 1,
    )


def booking_window(days_column: str) -> Column:
    """Bucket unrounded days before departure into a booking window. Null maps to ``unknown``."""
    when_clauses = " ".join(
        f"when `{days_column}` <= double('{max_days}') then '{name}'"
        for name, max_days in BOOKING_WINDOWS.items()
    )
    return F.expr(f"case {when_clauses} else '{UNKNOWN}' end")


def calendar_features(departure: Column | str) -> dict[str, Column]:
    """Return the departure month, day of month, weekday (Monday is 0) and season, keyed by column name."""
    month = F.month(departure)
    return {
        "departure_month": month,
        "departure_day": F.dayofmonth(departure),
        "departure_weekday": F.weekday(departure),
        "departure_season": season_of_month(month),
    }


def hour_start(ts: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero
    )
