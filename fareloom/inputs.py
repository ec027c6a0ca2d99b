"""Readers that load job inputs from Parquet or CSV paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.operators.cleaning import nullify_missing_markers
from fareloom.operators.joins import join_lookup
from fareloom.operators.ordering import with_row_number
from fareloom.operators.reading import (
    ParseOptions,
    get_custom_numeric_columns,
    cast_fields,
)
from fareloom.plans.ingest import list_completed_loads, read_merged_tickets
from fareloom.schema import REQUIRED_HEADERS, require_columns, normalize_column_names
from fareloom.sources import storage
from fareloom.sources.csv_records import RECORD_NO, load_csv
from fareloom.sources.scratch import checkpoint_with_stats
from fareloom.sources.tables import TABLE_SCHEMAS, read_parquet


def load_ticket_csv(
    spark: SparkSession, path: str, required: Iterable[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Load a raw ticket CSV file or directory as string columns plus ``record_no``. Null markers become null."""
    return nullify_missing_markers(load_csv(spark, path, required).records)


def read_raw_tickets(
    spark: SparkSession,
    path: str,
    id_column: str = "row_id",
    required: Iterable[str] = REQUIRED_HEADERS,
) -> DataFrame:
    """Read raw tickets from CSV files, a Parquet table, or the output of an ingest or merge job.

    If ``id_column`` is missing, ids are generated in file and record order. CSV files need the ``required`` headers.
    """
    if _contains_csv_files(spark, path):
        records_df = load_ticket_csv(spark, path, required)
        if id_column in records_df.columns:
            return records_df.withColumn(
                id_column, F.col(id_column).cast("bigint")
            ).drop(RECORD_NO)
        return records_df.withColumnRenamed(RECORD_NO, id_column)
    records_df = (
        read_merged_tickets(spark, path)
        if list_completed_loads(spark, path)
        else read_parquet(spark, path)
    )
    if id_column not in records_df.columns and {"file_id", "record_no"} <= set(
        records_df.columns
    ):
        return _with_ordered_record_id(records_df, id_column)
    return require_columns(normalize_column_names(records_df), [id_column])


def read_pending_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read raw tickets to be scored. All ticket fields are optional."""
    return read_raw_tickets(spark, path, "input_id", required=())


def read_typed_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read clean tickets or fare history with typed numeric and timestamp columns."""
    if not _contains_csv_files(spark, path):
        return normalize_column_names(read_parquet(spark, path))
    raw_df = load_csv(spark, path).records.drop(RECORD_NO)
    schema = StructType.fromDDL(f"row_id bigint, {TABLE_SCHEMAS['fare_history']}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if field.name in raw_df.columns
    }
    return cast_fields(
        raw_df.withColumns(casts), ParseOptions(get_custom_numeric_columns(raw_df))
    )


def _contains_csv_files(spark: SparkSession, path: str) -> bool:
    return any(
        name.endswith((".csv", ".csv.gz"))
        for name in (path, *storage.list_names(spark, path))
    )


def _with_ordered_record_id(records_df: DataFrame, id_column: str) -> DataFrame:
    """Replace ``file_id`` and ``record_no`` with one id: file rank in the high bits, record number in the low bits."""
    file_counts_df = records_df.groupBy("file_id").agg(F.count("*").alias("_size"))
    file_ranks_df = checkpoint_with_stats(
        with_row_number(file_counts_df, ["file_id"], "_file_no", "bigint")
    )
    joined_df = join_lookup(records_df, file_ranks_df, ["file_id"], weight="_size")
    data_columns = records_df.drop("file_id", "record_no").columns
    return joined_df.select(
        F.expr("shiftleft(_file_no, 31) + record_no").alias(id_column), *data_columns
    )
