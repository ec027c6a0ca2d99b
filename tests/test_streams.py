"""Check that streaming output matches batch output after out-of-order input and restarts."""

import random

import pytest
from pyspark.sql import functions as F
from fareloom.operators.requests import model_inputs, validate
from fareloom.queries import streams
from fareloom.sources.tables import TABLE_SCHEMAS, read_table, stream_parquet
from fareloom.streaming import requests, sinks, state, tickets
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import frame, history, read_rows, write_with_source_schema


def run_stream_with_replay(spark, source_dir, table, start_query, tmp_path) -> str:
    """Stream a table as three files over two runs, deleting the first run's commit to force a batch replay."""
    rows = read_rows(source_dir, table)
    random.Random(1).shuffle(rows)
    output_dir = tmp_path / "output"

    def run_query() -> None:
        stream_df = stream_parquet(
            spark,
            str(tmp_path / f"{table}.parquet"),
            TABLE_SCHEMAS[table],
            files_per_batch=1,
        )
        start_query(stream_df, str(output_dir)).awaitTermination()

    write_with_source_schema(source_dir, table, rows[5::2], tmp_path, 0)
    run_query()
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_with_source_schema(source_dir, table, rows[6::2], tmp_path, 1)
    write_with_source_schema(source_dir, table, rows[:5], tmp_path, 2)
    run_query()
    return str(output_dir)


def test_cleaning_stream_matches_sql(spark, rough_dir, tmp_path):
    output_dir = run_stream_with_replay(
        spark, rough_dir, "raw_tickets", tickets.start_cleaning, tmp_path
    )
    assert_matches_sql(
        tickets.read_clean_tickets(spark, output_dir),
        streams.CLEAN_TICKETS_STREAM_SQL,
        rough_dir,
    )


def test_route_statistics_stream_matches_sql(spark, rough_dir, tmp_path):
    output_dir = run_stream_with_replay(
        spark, rough_dir, "fare_history", tickets.start_route_statistics, tmp_path
    )
    assert_matches_sql(
        tickets.read_route_statistics(spark, output_dir),
        streams.ROUTE_FARE_STREAM_SQL,
        rough_dir,
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/checkpoint/offsets/2").read_text()
    )
    assert not any(spark.conf.get(name, None) for name in state.STATE_SETTINGS)


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    output_dir = tmp_path / "output"
    for fare in (100.0, 200.0):
        history(spark, {"total_fare_bdt": fare}).write.parquet(
            str(tmp_path / f"input_{fare}")
        )
        stream_df = stream_parquet(
            spark, str(tmp_path / f"input_{fare}"), TABLE_SCHEMAS["fare_history"]
        )
        tickets.start_route_statistics(stream_df, str(output_dir)).awaitTermination()
        assert (
            tickets.read_route_statistics(spark, str(output_dir))
            .first()
            .max_total_fare_bdt
            == fare
        )
        (output_dir / "checkpoint").rename(tmp_path / f"checkpoint_{fare}")


def test_status_counts_stream_matches_sql(spark, rough_dir, tmp_path):
    output_dir = run_stream_with_replay(
        spark, rough_dir, "predict_requests", requests.start_status_counts, tmp_path
    )
    assert_matches_sql(
        requests.read_status_counts(spark, output_dir),
        streams.REQUEST_STATUS_STREAM_SQL,
        rough_dir,
    )


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    schema = "key int, value string"
    table_path = tmp_path / "table"

    def upsert(batch_id, *rows):
        sinks.upsert_batch(
            frame(spark, schema, list(rows)),
            batch_id,
            str(table_path),
            ["key"],
            F.col("key") % 2,
        )

    assert sinks.read_sink_table(spark, str(table_path), schema).isEmpty()
    upsert(0, (1, "a"), (2, "b"), (3, "c"))
    even_shard_files = set((table_path / "shard=0").iterdir())
    upsert(1, (3, "C"), (5, "e"))
    upsert(1, (3, "C"), (5, "e"))
    upsert(2)
    assert set((table_path / "shard=0").iterdir()) == even_shard_files
    assert_same_rows(
        sinks.read_sink_table(spark, str(table_path), schema),
        [(1, "a"), (2, "b"), (3, "C"), (5, "e")],
    )


def test_upsert_recovers_from_interrupted_shard_overwrite(spark, tmp_path):
    schema = "key int, value string"
    table_path = str(tmp_path / "table")
    # Simulate a crash mid-overwrite: the merged shard is staged and the old shard is already deleted.
    frame(spark, f"{schema}, shard int", [(2, "b", 0)]).write.partitionBy(
        "shard"
    ).parquet(table_path)
    frame(spark, f"{schema}, shard int", [(1, "a", 1), (3, "C", 1)]).write.parquet(
        f"{table_path}_staging"
    )
    (tmp_path / "table_staging" / "_batch_1").touch()
    sinks.upsert_batch(
        frame(spark, schema, [(3, "C")]), 1, table_path, ["key"], F.col("key") % 2
    )
    assert_same_rows(
        sinks.read_sink_table(spark, table_path, schema), [(1, "a"), (2, "b"), (3, "C")]
    )
