"""Idempotent micro-batch writes to plain Parquet tables, safe to replay after a restart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.functions.literals import create_report_df
from fareloom.sources import storage
from fareloom.sources.scratch import checkpoint

SHARD_COLUMN = "shard"


def append_batch(rows: DataFrame, batch_id: int, table: str) -> None:
    """Write a batch to its own partition of ``table``. A replay overwrites only that partition."""
    rows.write.mode("overwrite").parquet(storage.join(table, f"batch_id={batch_id}"))


def upsert_batch(
    updates_df: DataFrame,
    batch_key: int | str,
    table: str,
    keys: Sequence[str],
    shard: Column,
) -> None:
    """Upsert rows by ``keys``, rewriting only the affected shards of ``table``.

    ``shard`` must be an integer expression determined by the keys. Merged shards are written to a staging
    directory before being copied into the table. If the copy is interrupted, the replay retries it from the
    complete staged data, so unchanged rows are never lost. Only a replay may reuse ``batch_key``.
    """
    spark = updates_df.sparkSession
    staging_dir = f"{table}_staging"
    marker_path = storage.join(staging_dir, f"_batch_{batch_key}")
    source_df = checkpoint(updates_df.withColumn(SHARD_COLUMN, shard.cast("int")))
    if not storage.exists(spark, marker_path):
        merged_df = source_df
        if storage.exists(spark, table):
            shard_ids = [
                row[SHARD_COLUMN]
                for row in source_df.select(SHARD_COLUMN).distinct().collect()
            ]
            target_df = (
                spark.read.schema(source_df.schema)
                .parquet(table)
                .where(F.col(SHARD_COLUMN).isin(shard_ids))
            )
            merged_df = source_df.unionByName(
                target_df.join(source_df, list(keys), "left_anti")
            )
        merged_df.hint("rebalance", SHARD_COLUMN).write.mode("overwrite").parquet(
            staging_dir
        )
        storage.write_text(spark, marker_path, "")

    writer = (
        spark.read.schema(source_df.schema)
        .parquet(staging_dir)
        .write.partitionBy(SHARD_COLUMN)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(table, mode="overwrite")


def read_sink_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a sink table without its partition columns. Return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, table):
        return create_report_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(table)
        .select(StructType.fromDDL(schema).names)
    )
