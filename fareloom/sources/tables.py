"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.parsing import finite_or_null
from fareloom.schema import TICKET_FIELDS, columns_of_type
from fareloom.sources import storage

# Explicit schemas for inputs that do not provide one: streams, which may have no files yet, and CSV files.
TABLE_SCHEMAS = {
    "raw_tickets": "row_id bigint, unnamed_0 string, "
    + ", ".join(f"{field} string" for field in TICKET_FIELDS),
    "fare_history": """
        fare_id bigint, airline string, source_code string, source_name string, destination_code string,
        destination_name string, departure_at timestamp_ntz, arrival_at timestamp_ntz, duration_hrs double,
        stopovers string, aircraft_type string, cabin_class string, booking_source string, total_fare_bdt double,
        seasonality string, days_before_departure double, is_test boolean""",
    "predict_requests": "request_id bigint, received_at timestamp_ntz, payload string",
}

# Minimum row counts at which repartitioning is worth the shuffle, for ticket and document tables respectively.
SPREAD_TICKETS, SPREAD_DOCUMENTS = 300_000, 500


def table_location(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, table_location(data_dir, name))


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table, replacing NaN and infinite values with null."""
    return nullify_non_finite(spark.read.parquet(location))


def write_parquet(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` and return a DataFrame that reads it back."""
    frame.write.mode("overwrite").parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving at ``location`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single file path but accepts a glob, which also matches a directory.
    parent_dir, name = posixpath.split(str(location).rstrip("/"))
    return nullify_non_finite(reader.parquet(storage.join(parent_dir, f"{{{name}}}")))


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so that they do not propagate through aggregations."""
    return frame.withColumns(
        {
            name: finite_or_null(name)
            for name in columns_of_type(frame, "double", "float")
        }
    )


def repartition_tickets(frame: DataFrame) -> DataFrame:
    """Repartition a newly read table by its first column, a unique ID, if row group skew would leave cores idle."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, frame.columns[0])
        if _has_row_group_skew(frame, cores, SPREAD_TICKETS)
        else frame
    )


def repartition_documents(frame: DataFrame) -> DataFrame:
    """Repartition a newly read table of files or requests round-robin if row group skew would leave cores idle."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores)
        if _has_row_group_skew(frame, cores, SPREAD_DOCUMENTS)
        else frame
    )


def _has_row_group_skew(frame: DataFrame, cores: int, min_rows: int) -> bool:
    """Check for a single Parquet file of at least ``min_rows`` rows with a row group over 3x the per-core average.

    DataFrame libraries write such files. A row group cannot be split across tasks, so expensive per-row work
    would leave most cores idle. Multi-file tables keep their default partitioning.
    """
    files = frame.inputFiles()
    if len(files) != 1:
        return False
    row_counts = storage.row_group_sizes(frame.sparkSession, files[0])
    return sum(row_counts) >= min_rows and max(row_counts) * cores > 3 * sum(row_counts)
