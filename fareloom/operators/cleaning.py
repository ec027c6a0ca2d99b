"""Clean raw ticket strings into the typed, deduplicated table used by reports and models.

Rule order matters. Deduplication runs on the raw strings, so ``dac`` and ``DAC`` remain distinct tickets.
Negative amounts are set to null before a missing total is recomputed. A ticket missing both departure and
fare is counted as having an invalid departure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fareloom.functions.parsing import STANDARD_TIMES, missing_to_null
from fareloom.functions.text import airport_code, normalize_city_name, row_digest
from fareloom.functions.travel import calendar_features
from fareloom.operators.joins import join_lookup
from fareloom.operators.reading import ParseOptions, cast_fields
from fareloom.operators.reshape import stack_columns
from fareloom.schema import (
    CODE_FIELDS,
    DEPARTURE,
    FARE,
    LEAKY_FIELDS,
    MODEL_INPUTS,
    MONEY_FIELDS,
    NAME_FIELDS,
    NUMERIC_FIELDS,
    NUMERIC_INPUTS,
    TICKET_FIELDS,
    columns_of_type,
    index_columns,
    existing_columns,
    require_columns,
)
from fareloom.sources.scratch import checkpoint_with_stats

ROW_COUNTS = (
    "input_rows",
    "dropped_duplicates",
    "dropped_invalid_datetime_rows",
    "dropped_invalid_target_rows",
    "output_rows",
)
CELL_COUNT_FIELDS = {
    "newly_introduced_numeric_nulls": NUMERIC_FIELDS,
    "negative_values_replaced": MONEY_FIELDS,
}

_REJECTION_REASON_SQL = f"case when {DEPARTURE} is null then 'invalid_datetime' when {FARE} is null then 'invalid_target' end"


def clean(
    raw_df: DataFrame,
    id_column: str = "row_id",
    audit: Observation | None = None,
    time_format: str = STANDARD_TIMES,
) -> DataFrame:
    """Deduplicate, cast, validate and normalize tickets, add calendar features and drop target-leaking columns.

    Each ticket keeps its lowest id. Extra user columns are cast to numbers if all their values are numeric, and
    pass through otherwise. ``time_format`` is a format, or ``infer`` to detect it from each time field's first value.

    If ``audit`` is given, the action that consumes the result also collects the counts for :func:`build_audit_report`.
    """
    deduplicated_df = deduplicate_tickets(
        nullify_missing_markers(require_columns(raw_df)), id_column
    )
    tickets_df = _parse_and_repair(
        deduplicated_df, ParseOptions.of(raw_df, id_column, time_format)
    )
    if audit is not None:
        tickets_df = tickets_df.observe(audit, *_audit_count_exprs(raw_df))
    return _finalize_valid_tickets(tickets_df)


def clean_deduplicated(tickets_df: DataFrame) -> DataFrame:
    """Apply the row-level rules of :func:`clean` to deduplicated tickets whose missing markers are already null."""
    return _finalize_valid_tickets(_parse_and_repair(require_columns(tickets_df)))


def get_clean_ids(raw_df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Return the ids of the rows that :func:`clean` keeps, shuffling digests instead of full rows."""
    valid_df = _validate_rows(raw_df, id_column).where("_defect is null")
    return (
        valid_df.groupBy("_digest")
        .agg(F.min(id_column).alias(id_column))
        .drop("_digest")
    )


def compute_audit_counts(
    raw_df: DataFrame, id_column: str = "row_id"
) -> dict[str, int]:
    """Compute the counts for :func:`build_audit_report` without building the clean table."""
    audited_columns = [DEPARTURE, *existing_columns(raw_df, NUMERIC_FIELDS)]
    tickets_df = _parse_and_repair(
        deduplicate_tickets(
            nullify_missing_markers(require_columns(raw_df)), id_column, audited_columns
        )
    )
    return tickets_df.agg(*_audit_count_exprs(raw_df)).first().asDict()


def build_audit_report(raw_df: DataFrame, counts: Mapping[str, int]) -> dict[str, Any]:
    """Summarize the cleaning of ``raw_df``: rows dropped per rule, values set to null and columns removed."""
    report: dict[str, Any] = {metric: counts[metric] for metric in ROW_COUNTS}
    for metric, fields in CELL_COUNT_FIELDS.items():
        report[metric] = {
            field: counts[f"{metric}_{field}"]
            for field in existing_columns(raw_df, fields)
        }
    return report | {
        "dropped_index_columns": index_columns(raw_df),
        "dropped_leaky_columns": existing_columns(raw_df, LEAKY_FIELDS),
    }


def rejected(
    raw_df: DataFrame, id_column: str = "row_id", time_format: str = STANDARD_TIMES
) -> DataFrame:
    """Return the original rows that :func:`clean` drops, with a ``reason`` and, for duplicates, the ``first_row_id``.

    Duplicates are detected on 32-byte digests, and only duplicated tickets are joined back.
    """
    grouped_by_digest = nullify_missing_markers(require_columns(raw_df)).groupBy(
        row_digest(get_dedup_columns(raw_df, id_column))
    )
    digest_counts_df = grouped_by_digest.agg(F.min(id_column), F.count("*")).toDF(
        "_digest", "_first", "_copies"
    )
    duplicates = checkpoint_with_stats(digest_counts_df.where("_copies > 1"))
    is_duplicate = F.col("_first") < F.col(id_column)
    validated_df = _validate_rows(
        raw_df, id_column, ParseOptions.of(raw_df, id_column, time_format)
    )
    reasons_df = join_lookup(
        validated_df, duplicates, ["_digest"], "left", weight="_copies"
    ).select(
        "_raw.*",
        F.when(is_duplicate, "duplicate").otherwise(F.col("_defect")).alias("reason"),
        F.when(is_duplicate, F.col("_first")).alias("first_row_id"),
    )
    return reasons_df.where("reason is not null")


def align_to_inputs(
    tickets_df: DataFrame,
    id_column: str,
    input_columns: Sequence[str] = MODEL_INPUTS,
    is_raw: bool = True,
) -> DataFrame:
    """Clean tickets for scoring and select the id and ``input_columns``, filling missing columns with null.

    Duplicates are reduced to their lowest id. If there is a departure column, tickets without a valid timestamp
    are dropped and calendar features are derived from it; otherwise those features are used as supplied. Missing
    markers become null only when ``is_raw`` is true; in a typed table they are ordinary strings.
    """
    deduplicated_df = deduplicate_tickets(
        nullify_missing_markers(tickets_df) if is_raw else tickets_df, id_column
    )
    typed_df = with_normalized_airports(
        cast_fields(
            deduplicated_df.select(
                id_column,
                *existing_columns(deduplicated_df, (*input_columns, DEPARTURE)),
            )
        )
    )
    if DEPARTURE in typed_df.columns:
        typed_df = typed_df.where(F.col(DEPARTURE).isNotNull()).withColumns(
            calendar_features(DEPARTURE)
        )
    return select_inputs(typed_df, [id_column], input_columns)


def select_inputs(
    df: DataFrame, passthrough_columns: Sequence[str], input_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` followed by ``input_columns``, filling missing input columns with null."""
    missing_columns = set(input_columns).difference(df.columns)
    null_columns = {
        name: F.lit(None).cast("double" if name in NUMERIC_INPUTS else "string")
        for name in missing_columns
    }
    return df.withColumns(null_columns).select(*passthrough_columns, *input_columns)


def count_airport_spellings(raw_df: DataFrame) -> DataFrame:
    """Count the occurrences of each raw airport ``code`` or ``name`` spelling and add its normalized form."""
    unpivoted_df = stack_columns(
        raw_df, existing_columns(raw_df, CODE_FIELDS + NAME_FIELDS), value="raw_value"
    )
    kind = F.when(F.col("column_name").isin(*CODE_FIELDS), "code").otherwise("name")
    spellings_df = unpivoted_df.groupBy(kind.alias("kind"), "raw_value").agg(
        F.count("*").alias("cell_count")
    )
    normalized = F.when(F.col("kind") == "code", airport_code("raw_value")).otherwise(
        normalize_city_name(F.col("raw_value"))
    )
    return spellings_df.where(missing_to_null("raw_value").isNotNull()).select(
        "kind", "raw_value", normalized.alias("normal_value"), "cell_count"
    )


def repair_fares(raw_df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Return each row's cleaned amounts with a ``total_origin`` of ``given``, ``rebuilt`` or ``none``."""
    amounts_df = cast_fields(
        require_columns(raw_df, [FARE]).select(
            id_column, *existing_columns(raw_df, MONEY_FIELDS)
        )
    )
    repaired_df = _with_repaired_fare(
        amounts_df.withColumn(
            "total_origin", F.expr(f"if({FARE} >= 0, 'given', 'rebuilt')")
        )
    )
    return repaired_df.withColumn(
        "total_origin", F.expr(f"if({FARE} is null, 'none', total_origin)")
    )


def compute_row_checksums(raw_df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Compute the SHA-256 of each row's ticket fields joined by U+001F, treating missing values as empty strings."""
    field_exprs = [
        f"coalesce(string({field}), '')" if field in raw_df.columns else "''"
        for field in TICKET_FIELDS
    ]
    checksum_sql = f"sha2(concat_ws(char(31), {', '.join(field_exprs)}), 256) as sha256"
    return nullify_missing_markers(raw_df).selectExpr(id_column, checksum_sql)


def get_dedup_columns(raw_df: DataFrame, id_column: str) -> list[str]:
    """Return the deduplication key: all columns except the id and exported index columns."""
    excluded_columns = {id_column, *index_columns(raw_df)}
    return [name for name in raw_df.columns if name not in excluded_columns]


def nullify_missing_markers(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    return raw_df.withColumns(
        {name: missing_to_null(name) for name in columns_of_type(raw_df, "string")}
    )


def deduplicate_tickets(
    raw_df: DataFrame, id_column: str, output_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per ticket with its lowest id and its occurrence count in ``_copies``.

    Partial aggregation merges duplicates before the shuffle, so heavily duplicated tickets cause no skew. If
    ``output_columns`` is given, a digest is shuffled in place of the other columns.
    """
    dedup_columns = get_dedup_columns(require_columns(raw_df, [id_column]), id_column)
    keys = (
        dedup_columns
        if output_columns is None
        else [row_digest(dedup_columns), *output_columns]
    )
    tickets_df = raw_df.groupBy(*keys).agg(
        F.min(id_column).alias(id_column), F.count("*").alias("_copies")
    )
    return tickets_df.select(
        id_column,
        *(dedup_columns if output_columns is None else output_columns),
        "_copies",
    )


def with_normalized_airports(tickets_df: DataFrame) -> DataFrame:
    """Normalize airport codes and names."""
    return tickets_df.withColumns(
        {name: airport_code(name) for name in existing_columns(tickets_df, CODE_FIELDS)}
        | {
            name: normalize_city_name(F.col(name))
            for name in existing_columns(tickets_df, NAME_FIELDS)
        }
    )


def _with_repaired_fare(df: DataFrame) -> DataFrame:
    valid_amounts = {
        name: F.expr(f"if({name} >= 0, {name}, null)")
        for name in existing_columns(df, MONEY_FIELDS)
    }
    if len(valid_amounts) == len(MONEY_FIELDS):
        base, tax = (valid_amounts[name] for name in LEAKY_FIELDS)
        valid_amounts[FARE] = F.coalesce(
            valid_amounts[FARE], F.nullif(base + tax, F.lit(float("inf")))
        )
    return df.withColumns(valid_amounts)


def _parse_and_repair(
    tickets_df: DataFrame, parse_options: ParseOptions = ParseOptions()
) -> DataFrame:
    """Cast fields and repair fares, saving the raw numeric fields in ``_written`` and the cast ones in ``_parsed``."""
    numeric_struct = F.struct(*existing_columns(tickets_df, NUMERIC_FIELDS))
    typed_df = cast_fields(
        tickets_df.withColumn("_written", numeric_struct), parse_options
    )
    return _with_repaired_fare(typed_df.withColumn("_parsed", numeric_struct))


def _validate_rows(
    raw_df: DataFrame, id_column: str, parse_options: ParseOptions = ParseOptions()
) -> DataFrame:
    """Return each row's id, original columns (``_raw``), ``_digest`` and rejection reason (``_defect``), if any."""
    nullified_df = nullify_missing_markers(
        require_columns(raw_df).withColumn("_raw", F.struct("*"))
    )
    digest = row_digest(get_dedup_columns(raw_df, id_column)).alias("_digest")
    typed_df = cast_fields(
        nullified_df.select(
            id_column,
            "_raw",
            digest,
            DEPARTURE,
            *existing_columns(raw_df, MONEY_FIELDS),
        ),
        parse_options,
    )
    return _with_repaired_fare(typed_df).selectExpr(
        id_column, "_raw", "_digest", f"{_REJECTION_REASON_SQL} as _defect"
    )


def _finalize_valid_tickets(parsed_df: DataFrame) -> DataFrame:
    valid_df = parsed_df.dropna(subset=[DEPARTURE, FARE]).drop(
        "_copies", "_written", "_parsed", *LEAKY_FIELDS
    )
    return with_normalized_airports(valid_df).withColumns(calendar_features(DEPARTURE))


def _audit_count_exprs(raw_df: DataFrame) -> list[Column]:
    count_exprs = [
        "coalesce(sum(_copies), 0) as input_rows",
        "coalesce(sum(_copies - 1), 0) as dropped_duplicates",
        f"count_if({_REJECTION_REASON_SQL} = 'invalid_datetime') as dropped_invalid_datetime_rows",
        f"count_if({_REJECTION_REASON_SQL} = 'invalid_target') as dropped_invalid_target_rows",
        f"count_if({_REJECTION_REASON_SQL} is null) as output_rows",
    ]
    for name in existing_columns(raw_df, NUMERIC_FIELDS):
        is_unparseable = f"_written.{name} is not null and _parsed.{name} is null"
        count_exprs.append(
            f"count_if({is_unparseable}) as newly_introduced_numeric_nulls_{name}"
        )
    for name in existing_columns(raw_df, MONEY_FIELDS):
        count_exprs.append(
            f"count_if(_parsed.{name} < 0) as negative_values_replaced_{name}"
        )
    return [F.expr(sql) for sql in count_exprs]
