"""Build the options for the quote form and convert submitted forms to model input records.

Raw values from the fare history are deduplicated first, so each distinct value is trimmed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.literals import constant, create_report_df
from fareloom.functions.text import trim_to_null
from fareloom.functions.travel import calendar_features
from fareloom.operators.joins import join_lookup
from fareloom.operators.ordering import with_row_number
from fareloom.operators.quantiles import MEDIAN, describe_columns
from fareloom.operators.reshape import with_columns_evaluated_once, stack_columns
from fareloom.schema import (
    NUMERIC_CALENDAR_FIELDS,
    CODE_FIELDS,
    MODEL_INPUTS,
    existing_columns,
)
from fareloom.session import run_concurrently
from fareloom.sources.scratch import checkpoint_with_stats

OPTION_FIELDS = (
    "source_code",
    "destination_code",
    "airline",
    "cabin_class",
    "stopovers",
    "aircraft_type",
    "booking_source",
    "seasonality",
)
CHOICE_FIELDS = (*OPTION_FIELDS, "departure_season")
AIRPORT_SIDES = ("source", "destination")
UNKNOWN_AIRPORT_NAME = "Not Available"

# Default options for fields that have no values in the fare history.
FALLBACK_OPTIONS = {
    "stopovers": ("Direct", "1 Stop", "2 Stops"),
    "cabin_class": ("Economy", "Business", "First Class"),
    "seasonality": ("Regular", "Holiday"),
}
# Each slider's minimum range, its default when the history has no values, and whether it uses integer steps.
SLIDERS = {
    "duration_hrs": {"low": 0.5, "high": 8.0, "start": 1.5, "whole": False},
    "days_before_departure": {"low": 1.0, "high": 180.0, "start": 30.0, "whole": True},
}


def form_options(history_df: DataFrame) -> DataFrame:
    """Return the options for each field, numbered from 1 in code point order."""
    raw_values_df = stack_columns(
        history_df, existing_columns(history_df, OPTION_FIELDS), "field_name"
    ).distinct()
    trimmed_df = with_columns_evaluated_once(
        raw_values_df, {"option_value": trim_to_null("value")}
    ).drop("value")
    options_df = trimmed_df.where("lower(option_value) <> 'nan'").distinct()
    numbered_df = with_row_number(
        options_df, ["field_name", "option_value"], "place", "bigint"
    )
    first_row_numbers = dict(
        numbered_df.groupBy("field_name").agg(F.min("place")).collect()
    )
    option_no = (
        F.col("place")
        - constant(first_row_numbers, "map<string,bigint>")[F.col("field_name")]
        + 1
    )
    fallback_rows = [
        {"field_name": field, "option_value": value, "option_no": number}
        for field, fallback_values in FALLBACK_OPTIONS.items()
        if field not in first_row_numbers
        for number, value in enumerate(fallback_values, start=1)
    ]
    return numbered_df.select(
        "field_name", "option_value", option_no.cast("int").alias("option_no")
    ).union(
        create_report_df(
            history_df.sparkSession,
            fallback_rows,
            "field_name string, option_value string, option_no int",
        )
    )


def get_airport_names(history_df: DataFrame, id_column: str = "fare_id") -> DataFrame:
    """Return the first non-null airport name, in ID order, for each ``side`` and airport code."""
    stack_args = ", ".join(
        f"'{side}', {side}_code, {side}_name" for side in AIRPORT_SIDES
    )
    airports_df = history_df.selectExpr(
        id_column, f"stack({len(AIRPORT_SIDES)}, {stack_args}) as (side, code, name)"
    )
    raw_names_df = airports_df.groupBy("side", "code", "name").agg(
        F.min(id_column).alias("first_id")
    )
    trimmed_df = with_columns_evaluated_once(
        raw_names_df,
        {"airport_code": trim_to_null("code"), "name": trim_to_null("name")},
    )
    return (
        trimmed_df.where(
            "airport_code is not null and (name is not null or lower(airport_code) <> 'nan')"
        )
        .groupBy("side", "airport_code")
        .agg(
            F.expr(
                f"coalesce(min_by(name, first_id) filter (where name is not null), '{UNKNOWN_AIRPORT_NAME}') as airport_name"
            )
        )
    )


def get_served_destinations(history_df: DataFrame) -> DataFrame:
    """Return the sorted destination codes found in the history for each source airport."""
    raw_codes_df = history_df.select(*CODE_FIELDS).distinct()
    routes_df = with_columns_evaluated_once(
        raw_codes_df, {code: trim_to_null(code) for code in CODE_FIELDS}
    ).dropna()
    destinations_df = routes_df.groupBy("source_code").agg(
        F.sort_array(F.collect_set("destination_code")).alias("destinations")
    )
    return destinations_df.withColumn("destination_count", F.size("destinations"))


def compute_slider_bounds(
    history_df: DataFrame, fields: tuple[str, ...] = tuple(SLIDERS)
) -> DataFrame:
    """Compute each slider's range, widened to cover the history, and its default from the historical median."""
    missing_columns = {
        field: F.lit(None) for field in fields if field not in history_df.columns
    }
    slider_config = constant(
        SLIDERS, "map<string,struct<low:double,high:double,start:double,whole:boolean>>"
    )
    stats_df = describe_columns(history_df.withColumns(missing_columns), fields, MEDIAN)

    def truncate_to_step_sql(column: str) -> str:
        return f"if(slider.whole, {column} - {column} % 1, {column})"

    return stats_df.withColumn(
        "slider", slider_config[F.col("column_name")]
    ).selectExpr(
        "column_name as field_name",
        f"least({truncate_to_step_sql('min_value')}, slider.low) as slider_min",
        f"greatest({truncate_to_step_sql('max_value')}, slider.high) as slider_max",
        f"coalesce({truncate_to_step_sql('median_value')}, slider.start) as slider_default",
    )


def build_form_records(
    forms_df: DataFrame, history_df: DataFrame, id_column: str = "fare_id"
) -> DataFrame:
    """Deduplicate the forms and return the ``missing_choices`` and model inputs of each.

    Schedule features are derived from the departure and submission dates, and airport names from the history.
    A null duration falls back to the slider default. The selected season is kept even if the date contradicts it.
    """
    airport_names, duration_slider = run_concurrently(
        forms_df.sparkSession,
        [
            lambda: checkpoint_with_stats(get_airport_names(history_df, id_column)),
            lambda: compute_slider_bounds(history_df, ("duration_hrs",)).first(),
        ],
    )
    calendar_exprs = calendar_features("departure_date")
    missing_choices_sql = ", ".join(
        f"if({choice} is null, array('{choice}'), array())" for choice in CHOICE_FIELDS
    )
    records_df = forms_df.distinct().withColumns(
        {
            "missing_choices": F.expr(f"concat({missing_choices_sql})"),
            "duration_hrs": F.coalesce(
                "duration_hrs", F.lit(duration_slider.slider_default)
            ),
            "days_before_departure": F.expr(
                "greatest(1, datediff(departure_date, date(submitted_at)))"
            ),
            **{name: calendar_exprs[name] for name in NUMERIC_CALENDAR_FIELDS},
        }
    )
    for side in AIRPORT_SIDES:
        code_column = f"{side}_code"
        name_column = f"{side}_name"
        lookup_df = (
            airport_names.frame.where(F.col("side") == side)
            .drop("side")
            .toDF(code_column, name_column)
        )
        records_df = join_lookup(
            records_df, airport_names.narrowed_to(lookup_df), [code_column], "left"
        ).fillna(UNKNOWN_AIRPORT_NAME, name_column)
    return records_df.select("form_id", "missing_choices", *MODEL_INPUTS)
