"""Shared DuckDB SQL fragments for the independent reference implementations of the queries."""

from __future__ import annotations

from collections.abc import Iterable

from fareloom.functions.parsing import DECIMAL_PATTERN, MISSING_MARKS_SQL, TIME_PATTERN
from fareloom.schema import TICKET_FIELDS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def comma_join(parts: Iterable[str]) -> str:
    return ", ".join(parts)


def union_all(selects: Iterable[str]) -> str:
    return " union all ".join(selects)


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def null_if_missing(expr: str) -> str:
    return f"case when {expr} not in ({MISSING_MARKS_SQL}) then {expr} end"


def finite_or_null(expr: str) -> str:
    return f"case when isfinite({expr}) then {expr} end"


def number(expr: str) -> str:
    value = finite_or_null(f"try_cast({trim(expr)} as double)")
    return f"case when regexp_full_match({trim(expr)}, '{DECIMAL_PATTERN}') then {value} end"


def parse_amount(expr: str) -> str:
    return f"case when {number(expr)} >= 0 then {number(expr)} end"


def parse_timestamp(expr: str) -> str:
    is_well_formed = (
        f"regexp_full_match({expr}, '{TIME_PATTERN}') and {expr} not like '0000%'"
    )
    return f"case when {is_well_formed} then try_cast({expr} as timestamp) end"


def code(expr: str) -> str:
    return f"upper(nullif({trim(expr)}, ''))"


def name(expr: str) -> str:
    tokens = rf"regexp_extract_all(nullif({trim(expr)}, ''), '\p{{L}}+|\P{{L}}+')"
    return f"""case lower({trim(expr)})
        when 'dacca' then 'Dhaka' when 'chittagong' then 'Chattogram' when 'barisal' then 'Barishal'
        else array_to_string([upper(run[1]) || lower(run[2:]) for run in {tokens}], '') end"""


def season(month: str) -> str:
    return f"""case
        when {month} in (12, 1, 2) then 'winter' when {month} between 3 and 5 then 'pre_monsoon'
        when {month} between 6 and 9 then 'monsoon' when {month} in (10, 11) then 'post_monsoon' end"""


def bin_index(expr: str, low: str, high: str) -> str:
    return f"cast(if({low} = {high}, 20, least(39, floor(40 * ({expr} - {low}) / ({high} - {low})))) as int)"


FIELDS = comma_join(TICKET_FIELDS)

NORMALIZED_AIRPORTS = f"""
    {code("source_code")} as source_code, {name("source_name")} as source_name,
    {code("destination_code")} as destination_code, {name("destination_name")} as destination_name"""

CALENDAR_COLUMNS = f"""
    cast(month(departure_at) as int) as departure_month, cast(day(departure_at) as int) as departure_day,
    cast(isodow(departure_at) - 1 as int) as departure_weekday, {season("month(departure_at)")} as departure_season"""

NULLIFIED_RAW_TICKETS = f"""(
    select row_id, {comma_join(f"{null_if_missing(column)} as {column}" for column in ("unnamed_0", *TICKET_FIELDS))}
    from raw_tickets)"""

REPAIRED_FARE = f"coalesce({parse_amount('total_fare_bdt')}, {parse_amount('base_fare_bdt')} + {parse_amount('tax_surcharge_bdt')})"

CLEAN_TICKETS = f"""(
    select *, {CALENDAR_COLUMNS}
    from (
        select * exclude (base_fare_bdt, tax_surcharge_bdt) replace (
            {NORMALIZED_AIRPORTS}, {parse_timestamp("departure_at")} as departure_at, {parse_timestamp("arrival_at")} as arrival_at,
            {number("duration_hrs")} as duration_hrs, {REPAIRED_FARE} as total_fare_bdt,
            {number("days_before_departure")} as days_before_departure)
        from (select min(row_id) as row_id, {FIELDS} from {NULLIFIED_RAW_TICKETS} group by {FIELDS}))
    where departure_at is not null and total_fare_bdt is not null)"""

HISTORY = f"""(
    select * replace (
        {finite_or_null("duration_hrs")} as duration_hrs, {finite_or_null("total_fare_bdt")} as total_fare_bdt,
        {finite_or_null("days_before_departure")} as days_before_departure)
    from fare_history)"""

ROUTE = f"coalesce(upper({trim('source_code')}), 'NAN') || ' -> ' || coalesce(upper({trim('destination_code')}), 'NAN')"

PRICES = f"""(
    select *, total_fare_bdt as fare, {ROUTE} as route,
        cast(coalesce(month(departure_at), 1) as int) as departure_month,
        {season("coalesce(month(departure_at), 1)")} as departure_season,
        case
            when days_before_departure is null then 'unknown'
            when days_before_departure <= 3 then 'last_minute_0_3'
            when days_before_departure <= 7 then 'short_term_4_7'
            when days_before_departure <= 14 then 'mid_term_8_14'
            when days_before_departure <= 30 then 'planned_15_30'
            when days_before_departure <= 60 then 'early_31_60'
            else 'very_early_61_plus' end as booking_window
    from {HISTORY})"""

COUNT_MEAN_MEDIAN = """
    count(fare) as flight_count, avg(fare) as avg_total_fare_bdt, median(fare) as median_total_fare_bdt"""

FARE_STATS = f"""{COUNT_MEAN_MEDIAN},
    min(fare) as min_total_fare_bdt, max(fare) as max_total_fare_bdt, stddev_samp(fare) as std_total_fare_bdt"""

# Round so that means differing only by floating-point summation order rank as ties.
STABLE_MEAN = "round(avg(fare), 7)"

MODEL_ROWS = f"(select *, {CALENDAR_COLUMNS} from {HISTORY} where departure_at is not null and total_fare_bdt is not null)"

TRAIN_ROWS = f"(select * from {MODEL_ROWS} where not is_test)"
