"""Queries on ticket files: sales desk exports and intermediate files passed between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import exports
from fareloom.operators.reading import with_inferred_times
from fareloom.plans import ingest
from fareloom.queries import sql_parts as sql
from fareloom.schema import (
    CATEGORICAL_INPUTS,
    TICKET_FIELDS,
    TIME_FIELDS,
    require_columns,
)
from fareloom.sources.csv_files import read_ticket_csv, write_ticket_csv
from fareloom.sources.scratch import checkpoint, new_scratch_path
from fareloom.sources.tables import (
    read_table,
    repartition_documents,
    repartition_tickets,
)


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_table(spark, data_dir, "ticket_exports"))


def ingest_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid export files into one raw ticket table, mapping columns by header."""
    return ingest.ingest_exports(
        _read_exports(spark, data_dir), new_scratch_path(spark, "ingest")
    )


def merge_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files into a new deduplicated ticket store and return the insert count per file."""
    return ingest.merge_exports(
        _read_exports(spark, data_dir), new_scratch_path(spark, "merge")
    )


def validate_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's missing required headers, index columns and target leakage columns."""
    return exports.check_headers(read_table(spark, data_dir, "ticket_exports"))


def rejected_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected export files with their rejection reason and missing required headers."""
    return exports.rejected_files(
        exports.inspect_exports(_read_exports(spark, data_dir))
    )


def infer_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported record's departure and arrival timestamps, inferring the format per file and column."""
    records = exports.parse_ticket_records(
        exports.inspect_exports(_read_exports(spark, data_dir))
    )
    raw_times = checkpoint(records.select("file_id", "record_no", *TIME_FIELDS))
    parsed = with_inferred_times(raw_times, ["file_id"], "record_no")
    return parsed.select(
        "file_id",
        "record_no",
        "departure_format",
        "departure_at",
        "arrival_format",
        "arrival_at",
    )


def export_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's size, its SHA-256 and the ID of the first file with identical content."""
    return exports.compute_file_checksums(read_table(spark, data_dir, "ticket_exports"))


EXPORT_FILE_CHECKSUMS_SQL = """
select file_id, file_name, strlen(csv_text) as byte_count, sha256(csv_text) as sha256,
    if(csv_text is null, null, min(file_id) over (partition by csv_text)) as first_file_id
from ticket_exports"""


def fare_history_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the fare history through CSV and return it as the downstream stage reads it."""
    history = require_columns(read_table(spark, data_dir, "fare_history"))
    output_dir = new_scratch_path(spark, "handoff")
    write_ticket_csv(repartition_tickets(history), output_dir)
    return read_ticket_csv(spark, output_dir, history.schema)


FARE_HISTORY_CSV_HANDOFF_SQL = f"""
select * replace ({sql.comma_join(f"nullif({column}, '') as {column}" for column in CATEGORICAL_INPUTS if column in TICKET_FIELDS)})
from {sql.HISTORY}"""
