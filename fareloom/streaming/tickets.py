"""Streaming jobs that clean tickets and maintain per-route fare statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.functions.text import row_digest
from fareloom.operators import prices
from fareloom.operators.cleaning import (
    clean_deduplicated,
    get_dedup_columns,
    nullify_missing_markers,
)
from fareloom.sources import storage
from fareloom.streaming import sinks, state

CLEAN_TABLE = "clean_tickets"
ROUTE_TABLE = "route_fares"
ROUTE_SHARDS = 16

_ROUTE_SCHEMA = f"""
    route string, row_count bigint, flight_count bigint, {prices.AVG_FARE} double, {prices.MIN_FARE} double,
    {prices.MAX_FARE} double, {prices.STDDEV_FARE} double"""


def start_cleaning(
    raw: DataFrame, folder: str, interval: str | None = None, id_column: str = "row_id"
) -> StreamingQuery:
    """Deduplicate and clean a raw ticket stream, appending valid tickets to ``clean_tickets``.

    The state holds a 32-byte digest per distinct ticket, so duplicates are dropped no matter how late they arrive.
    """
    dedup_columns = get_dedup_columns(raw, id_column)
    hashed_df = nullify_missing_markers(raw.select(dedup_columns)).withColumn(
        "digest", row_digest(dedup_columns)
    )
    clean_df = clean_deduplicated(
        state.deduplicate_stream(hashed_df, "digest").drop("digest")
    )
    writer = clean_df.writeStream.format("parquet").option(
        "path", storage.join(folder, CLEAN_TABLE)
    )
    return state.start(raw.sparkSession, writer, folder, interval)


def read_clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(storage.join(folder, CLEAN_TABLE))


def start_route_statistics(
    tickets: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update ``route_fares`` from a stream of typed tickets. The state holds a few running aggregates per route."""

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        shard = F.pmod(F.xxhash64("route"), F.lit(ROUTE_SHARDS))
        batch_key = state.get_batch_key(updates_df.sparkSession, folder, batch_id)
        sinks.upsert_batch(
            updates_df, batch_key, storage.join(folder, ROUTE_TABLE), ["route"], shard
        )

    stats_df = prices.compute_running_route_statistics(
        prices.with_price_dimensions(tickets)
    )
    writer = stats_df.writeStream.outputMode("update").foreachBatch(upsert)
    return state.start(tickets.sparkSession, writer, folder, interval)


def read_route_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_sink_table(
        spark, storage.join(folder, ROUTE_TABLE), _ROUTE_SCHEMA
    )
