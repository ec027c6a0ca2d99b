"""Ingest ticket export files as a full load into a raw table, or incrementally into a deduplicated table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.exports import (
    keep_first_occurrences,
    inspect_exports,
    rejected_files,
    parse_ticket_records,
    verdicts,
)
from fareloom.operators.joins import join_lookup
from fareloom.schema import require_columns
from fareloom.session import run_concurrently
from fareloom.sources import storage
from fareloom.sources.scratch import checkpoint, checkpoint_with_stats
from fareloom.sources.tables import write_parquet

EXPORT_COLUMNS = ("file_id", "file_name", "csv_text")
FINISHED_MARK = "_FINISHED"


def ingest_exports(exports_df: DataFrame, folder: str) -> DataFrame:
    """Write ``raw_tickets`` (the records of all valid files) and ``rejected_files``, and return ``raw_tickets``."""
    files_df = checkpoint(inspect_exports(require_columns(exports_df, EXPORT_COLUMNS)))
    tables = {
        "raw_tickets": parse_ticket_records(files_df),
        "rejected_files": rejected_files(files_df),
    }
    write_tasks = [
        partial(write_parquet, table, storage.join(folder, name))
        for name, table in tables.items()
    ]
    return run_concurrently(exports_df.sparkSession, write_tasks)[0]


def merge_exports(exports_df: DataFrame, folder: str) -> DataFrame:
    """Merge tickets from unprocessed files into the store in ``folder`` and return its file ledger.

    Each run writes ``tickets/load=N`` and then ``files/load=N``, which lists the files it processed. A load is
    committed only once its completion marker is written; an interrupted load is retried under the same number.
    A failure therefore never loses or duplicates a ticket, and a run without new files is a no-op. Concurrent
    writers to the same store are not supported.

    A ticket is attributed to the lowest ``file_id`` that contains it, regardless of load order. A late-arriving file
    supersedes a ticket by appending it with ``taken_from`` set to its previous ``file_id``, so earlier loads are
    never rewritten.
    """
    spark = require_columns(exports_df, EXPORT_COLUMNS).sparkSession
    loads = list_completed_loads(spark, folder)
    if loads:
        processed_files_df = _read_loads(spark, folder, "files", loads)
        new_file_ids = checkpoint_with_stats(
            exports_df.select("file_id").join(
                processed_files_df, "file_id", "left_anti"
            )
        )
        if not new_file_ids.row_count:
            return _read_file_ledger(spark, folder, loads)
        exports_df = join_lookup(exports_df, new_file_ids, ["file_id"])

    files_df = checkpoint(inspect_exports(exports_df))
    tickets = keep_first_occurrences(parse_ticket_records(files_df))
    if loads:
        existing_df = _read_current_tickets(spark, folder, loads).selectExpr(
            "digest", "file_id as taken_from"
        )
        tickets = tickets.join(existing_df, "digest", "left").where(
            "taken_from is null or file_id < taken_from"
        )
    else:
        tickets = tickets.selectExpr("*", "bigint(null) as taken_from")
    load_partition = f"load={len(loads) + 1}"
    write_parquet(tickets, storage.join(folder, "tickets", load_partition))
    ledger_entries_df = verdicts(files_df).selectExpr(
        "file_id", "reason is null as is_accepted", "record_count"
    )
    write_parquet(ledger_entries_df, storage.join(folder, "files", load_partition))
    storage.write_text(
        spark, storage.join(folder, "files", load_partition, FINISHED_MARK), ""
    )
    return _read_file_ledger(spark, folder, [*loads, load_partition])


def read_merged_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated tickets from all completed loads, each with the file and position of its first occurrence."""
    return _read_current_tickets(
        spark, folder, list_completed_loads(spark, folder)
    ).drop("digest")


def list_completed_loads(spark: SparkSession, folder: str) -> list[str]:
    """Return the partition names of completed loads, or an empty list if ``folder`` has no store yet."""
    ledger_path = storage.join(folder, "files")
    loads = storage.list_names(spark, ledger_path)
    return [
        load
        for load in loads
        if storage.exists(spark, storage.join(ledger_path, load, FINISHED_MARK))
    ]


def _read_current_tickets(
    spark: SparkSession, folder: str, loads: list[str]
) -> DataFrame:
    ticket_versions_df = _read_loads(spark, folder, "tickets", loads)
    superseded_df = ticket_versions_df.where("taken_from is not null").selectExpr(
        "digest", "taken_from as file_id"
    )
    return ticket_versions_df.drop("taken_from").join(
        superseded_df, ["digest", "file_id"], "left_anti"
    )


def _read_file_ledger(spark: SparkSession, folder: str, loads: list[str]) -> DataFrame:
    """Return every merged file with the number of tickets currently attributed to it."""
    ticket_versions_df = _read_loads(spark, folder, "tickets", loads)
    changes_df = ticket_versions_df.selectExpr(
        "stack(2, file_id, 1, taken_from, -1) as (file_id, change)"
    ).dropna()
    inserted_counts_df = (
        changes_df.groupBy("file_id").sum("change").toDF("file_id", "inserted_count")
    )
    files_df = (
        _read_loads(spark, folder, "files", loads)
        .join(inserted_counts_df, "file_id", "left")
        .fillna(0, "inserted_count")
    )
    return files_df.selectExpr("*", "record_count - inserted_count as skipped_count")


def _read_loads(
    spark: SparkSession, folder: str, table: str, loads: list[str]
) -> DataFrame:
    return spark.read.parquet(*(storage.join(folder, table, load) for load in loads))
