"""Queries that clean the raw tickets and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import cleaning
from fareloom.operators.sampling import with_test_flag
from fareloom.plans import preprocess
from fareloom.queries import sql_parts as sql
from fareloom.schema import MONEY_FIELDS, NUMERIC_FIELDS, TICKET_FIELDS
from fareloom.sources.scratch import checkpoint, new_scratch_path
from fareloom.sources.tables import read_table, repartition_tickets


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tickets and repartition them for parsing."""
    return repartition_tickets(read_table(spark, data_dir, "raw_tickets"))


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated tickets with typed, normalised columns and calendar fields."""
    tickets, _ = preprocess.write_clean_table(
        read_raw(spark, data_dir), new_scratch_path(spark, "clean")
    )
    return tickets


CLEAN_TICKETS_SQL = f"select * from {sql.CLEAN_TICKETS}"


def rejected_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row's id, its rejection reason and, for duplicates, the id of the first occurrence."""
    rejected_df = preprocess.quarantine(
        read_raw(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejected_df.select("row_id", "reason", "first_row_id")


_VALIDATED_TICKETS_SQL = f"""(
    select *, nullif(min(row_id) over (partition by {sql.FIELDS}), row_id) as first_row_id,
        case
            when first_row_id is not null then 'duplicate'
            when {sql.parse_timestamp("departure_at")} is null then 'invalid_datetime'
            when {sql.REPAIRED_FARE} is null then 'invalid_target' end as reason
    from {sql.NULLIFIED_RAW_TICKETS})"""

REJECTED_TICKETS_SQL = f"select row_id, reason, first_row_id from {_VALIDATED_TICKETS_SQL} where reason is not null"


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and the values set to null by each cleaning rule."""
    return preprocess.audit_cleaning(
        read_raw(spark, data_dir), new_scratch_path(spark, "audit")
    )


_AUDIT_CONDITIONS = [
    ("input_rows", "all", "true"),
    ("dropped_duplicates", "all", "reason = 'duplicate'"),
    ("dropped_invalid_datetime_rows", "all", "reason = 'invalid_datetime'"),
    ("dropped_invalid_target_rows", "all", "reason = 'invalid_target'"),
    ("output_rows", "all", "reason is null"),
    *(
        (
            "newly_introduced_numeric_nulls",
            name,
            f"is_first and {name} is not null and {sql.number(name)} is null",
        )
        for name in NUMERIC_FIELDS
    ),
    *(
        ("negative_values_replaced", name, f"is_first and {sql.number(name)} < 0")
        for name in MONEY_FIELDS
    ),
]

CLEANING_REPORT_SQL = f"""
with judged as (select *, first_row_id is null as is_first from {_VALIDATED_TICKETS_SQL})
""" + sql.union_all(
    f"select '{metric}' as metric, '{column}' as column_name, count(*) as row_count from judged where {condition}"
    for metric, column, condition in _AUDIT_CONDITIONS
)


def normalize_airport_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw spelling of an airport code or name with its normalised value and frequency."""
    return cleaning.count_airport_spellings(read_table(spark, data_dir, "raw_tickets"))


NORMALIZE_AIRPORT_SPELLINGS_SQL = f"""
select kind, raw_value, if(kind = 'code', {sql.code("raw_value")}, {sql.name("raw_value")}) as normal_value,
    count(*) as cell_count
from (
    select unnest(['code', 'code', 'name', 'name']) as kind,
        unnest([source_code, destination_code, source_name, destination_name]) as raw_value
    from {sql.NULLIFIED_RAW_TICKETS})
where raw_value is not null
group by kind, raw_value"""


def repair_ticket_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned base fare, tax and total of every raw row, along with the origin of the total."""
    return cleaning.repair_fares(read_raw(spark, data_dir))


REPAIR_TICKET_FARES_SQL = f"""
select row_id, base as base_fare_bdt, tax as tax_surcharge_bdt, coalesce(total, base + tax) as total_fare_bdt,
    case when total is not null then 'given' when base + tax is not null then 'rebuilt' else 'none' end as total_origin
from (
    select row_id, {sql.parse_amount("base_fare_bdt")} as base, {sql.parse_amount("tax_surcharge_bdt")} as tax,
        {sql.parse_amount("total_fare_bdt")} as total
    from raw_tickets)"""


def ticket_row_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SHA-256 checksum of each raw ticket's content for comparing datasets across runs."""
    return cleaning.compute_row_checksums(read_table(spark, data_dir, "raw_tickets"))


TICKET_ROW_CHECKSUMS_SQL = f"""
select row_id, sha256(concat_ws(chr(31), {sql.comma_join(f"coalesce({field}, '')" for field in TICKET_FIELDS)})) as sha256
from {sql.NULLIFIED_RAW_TICKETS}"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean ticket to train or test using a deterministic 80/20 random split."""
    clean_ids_df = checkpoint(cleaning.get_clean_ids(read_raw(spark, data_dir)))
    return with_test_flag(clean_ids_df, "row_id")


def preprocess_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split and encode the raw tickets, and return the run's summary counts."""
    return preprocess.preprocess(
        read_raw(spark, data_dir), new_scratch_path(spark, "preprocess")
    )
