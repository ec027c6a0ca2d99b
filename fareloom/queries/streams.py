"""Streaming queries that process all available rows of a source table and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.queries import sql_parts as sql
from fareloom.queries.pricing import VALIDATED_REQUESTS_SQL, write_ridge_package
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import TABLE_SCHEMAS, stream_parquet, table_location
from fareloom.streaming import requests, tickets


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_location(data_dir, table), TABLE_SCHEMAS[table])


def clean_tickets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw ticket stream and return the cleaned table."""
    output_dir = new_scratch_path(spark, "clean-stream")
    tickets.start_cleaning(
        _read_table_stream(spark, data_dir, "raw_tickets"), output_dir
    ).awaitTermination()
    return tickets.read_clean_tickets(spark, output_dir)


CLEAN_TICKETS_STREAM_SQL = f"select * exclude (row_id) from {sql.CLEAN_TICKETS}"


def route_fare_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute fare statistics per route from the fare history stream."""
    output_dir = new_scratch_path(spark, "route-stream")
    tickets.start_route_statistics(
        _read_table_stream(spark, data_dir, "fare_history"), output_dir
    ).awaitTermination()
    return tickets.read_route_statistics(spark, output_dir)


ROUTE_FARE_STREAM_SQL = f"""
select * exclude (median_total_fare_bdt)
from (select route, count(*) as row_count, {sql.FARE_STATS} from {sql.PRICES} group by route)"""


def request_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count accepted and rejected requests per hour from the request stream."""
    output_dir = new_scratch_path(spark, "status-stream")
    requests.start_status_counts(
        _read_table_stream(spark, data_dir, "predict_requests"), output_dir
    ).awaitTermination()
    return requests.read_status_counts(spark, output_dir)


REQUEST_STATUS_STREAM_SQL = f"""
select date_trunc('hour', received_at) as hour_start, status, count(*) as request_count,
    cast(sum(len(records)) as bigint) as record_count
from {VALIDATED_REQUESTS_SQL} group by all"""


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the predictions."""
    output_dir = new_scratch_path(spark, "scoring-stream")
    package_dir = write_ridge_package(spark, data_dir)
    requests.start_scoring(
        package_dir, _read_table_stream(spark, data_dir, "predict_requests"), output_dir
    ).awaitTermination()
    return requests.read_predictions(spark, output_dir)
