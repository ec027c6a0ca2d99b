"""Queries for the travellers' quote form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import quotes
from fareloom.queries import sql_parts as sql
from fareloom.sources.tables import read_table


def form_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for each form field."""
    return quotes.form_options(read_table(spark, data_dir, "fare_history"))


FORM_OPTIONS_SQL = f"""
with options as (
    select distinct field_name, {sql.trim("value")} as option_value
    from fare_history unpivot (value for field_name in ({sql.comma_join(quotes.OPTION_FIELDS)}))
    where lower(option_value) not in ('', 'nan'))
select *, cast(row_number() over (partition by field_name order by option_value) as int) as option_no from options
union all
select * from (values
    ('stopovers', 'Direct', 1), ('stopovers', '1 Stop', 2), ('stopovers', '2 Stops', 3),
    ('cabin_class', 'Economy', 1), ('cabin_class', 'Business', 2), ('cabin_class', 'First Class', 3),
    ('seasonality', 'Regular', 1), ('seasonality', 'Holiday', 2)) fallbacks (field_name, option_value, option_no)
anti join options using (field_name)"""


def airport_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each airport code to its first recorded name, separately for sources and destinations."""
    return quotes.get_airport_names(read_table(spark, data_dir, "fare_history"))


AIRPORT_NAME_LOOKUP_SQL = sql.union_all(
    f"""
    select '{side}' as side, code as airport_code, coalesce(arg_min(name, fare_id), 'Not Available') as airport_name
    from (
        select fare_id, {sql.trim(f"{side}_code")} as code, nullif({sql.trim(f"{side}_name")}, '') as name
        from fare_history)
    where code <> '' group by code having count(name) > 0 or lower(code) <> 'nan'"""
    for side in quotes.AIRPORT_SIDES
)


def routes_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted destinations served from each source airport."""
    return quotes.get_served_destinations(read_table(spark, data_dir, "fare_history"))


ROUTES_LOOKUP_SQL = f"""
select origin as source_code, list(target order by target) as destinations, cast(count(*) as int) as destination_count
from (select distinct {sql.trim("source_code")} as origin, {sql.trim("destination_code")} as target from fare_history)
where origin <> '' and target <> '' group by origin"""


def slider_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and default of the form's duration and days-before-departure sliders."""
    return quotes.compute_slider_bounds(read_table(spark, data_dir, "fare_history"))


SLIDER_BOUNDS_SQL = f"""
select 'duration_hrs' as field_name, least(min(duration_hrs), 0.5) as slider_min,
    greatest(max(duration_hrs), 8) as slider_max, coalesce(median(duration_hrs), 1.5) as slider_default
from {sql.HISTORY}
union all
select 'days_before_departure', least(trunc(min(days_before_departure)), 1),
    greatest(trunc(max(days_before_departure)), 180), coalesce(trunc(median(days_before_departure)), 30)
from {sql.HISTORY}"""


def quote_form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full model input record for each complete form."""
    records = quotes.build_form_records(
        read_table(spark, data_dir, "quote_forms"),
        read_table(spark, data_dir, "fare_history"),
    )
    return records.where("size(missing_choices) = 0").drop("missing_choices")


QUOTE_FORM_RECORDS_SQL = f"""
with names as ({AIRPORT_NAME_LOOKUP_SQL})
select distinct form_id, coalesce(duration_hrs, (select median(duration_hrs) from {sql.HISTORY}), 1.5) as duration_hrs,
    cast(greatest(1, departure_date - cast(submitted_at as date)) as int) as days_before_departure,
    cast(month(departure_date) as int) as departure_month, cast(day(departure_date) as int) as departure_day,
    cast(isodow(departure_date) - 1 as int) as departure_weekday, airline,
    source_code, coalesce(origin.airport_name, 'Not Available') as source_name,
    destination_code, coalesce(target.airport_name, 'Not Available') as destination_name,
    stopovers, aircraft_type, cabin_class, booking_source, seasonality, departure_season
from quote_forms
left join names origin on origin.side = 'source' and origin.airport_code = source_code
left join names target on target.side = 'destination' and target.airport_code = destination_code
where {" and ".join(f"{field} is not null" for field in quotes.CHOICE_FIELDS)}"""
