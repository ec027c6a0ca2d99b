"""Tests for the distributed quantiles, joins, row numbering and scratch storage that other operators depend on."""

import os
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareloom.operators import joins, quantiles
from fareloom.operators.ordering import with_row_number, take_top_n
from fareloom.operators.reshape import with_columns_evaluated_once
from fareloom.session import run_concurrently
from fareloom.sources import scratch, storage
from fareloom.sources.tables import read_table, repartition_documents
from tests.compare import assert_same_rows
from tests.samples import frame


@pytest.mark.parametrize("max_pieces", [quantiles.MAX_PIECES, 4])
def test_group_statistics_are_exact(spark, monkeypatch, max_pieces):
    monkeypatch.setattr(quantiles, "MAX_PIECES", max_pieces)
    rng = np.random.default_rng(1)
    groups = {
        "skewed": rng.lognormal(9, 1, 2001),
        "all in one slice": 1e6 + rng.random(500),
        "around zero": np.append(rng.normal(0, 1, 300), [0.0, -0.0] * 20),
        "few distinct": rng.integers(0, 3, 400).astype(float),
        "far apart": np.array([-1e100, 1e-100, 2.0, 1e100]),
        "flat": np.full(7, 0.1),
        "single": np.array([5.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("no values", None)] * 2
    expected = [("no values", 2, 0, *[None] * 7)]
    for key, values in groups.items():
        stddev = float(values.std(ddof=1)) if len(values) > 1 else None
        stats = map(
            float, (values.min(), values.max(), *np.quantile(values, [0.25, 0.5, 0.75]))
        )
        expected.append((key, len(values), len(values), fmean(values), stddev, *stats))
    values = frame(spark, "key string, value double", rows).repartition(5)
    assert_same_rows(
        quantiles.describe(values, ["key"], "value", quantiles.QUARTILES), expected
    )


def test_constant_group_has_exact_mean_and_median_and_zero_stddev(spark):
    df = frame(spark, "key string, value double", [("a", 4321.07)] * 1001).repartition(
        7
    )
    row = quantiles.describe(df, ["key"], "value").first()
    assert (row.mean_value, row.median_value, row.std_value) == (4321.07, 4321.07, 0.0)


def test_describe_columns_handles_empty_table(spark):
    stats_df = quantiles.describe_columns(
        frame(spark, "a double, b int", []), ["a", "b"]
    )
    assert_same_rows(
        stats_df.select("column_name", "value_count", "missing_count", "q1"),
        [("a", 0, 0, None), ("b", 0, 0, None)],
    )


@pytest.mark.parametrize("weight", ["size", None])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_hot_key(spark, configure, monkeypatch, how, weight):
    df = spark.range(6000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, null, id % 500) as key"
    )
    lookup = scratch.checkpoint_with_stats(
        df.groupBy("key")
        .agg(F.count("*").alias("size"))
        .where("key is null or key > 10")
    )
    broadcast_df = joins.join_lookup(df, lookup, ["key"], how)

    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "64")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", lookup.byte_count - 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    salted_df = joins.join_lookup(df, lookup, ["key"], how, weight)
    assert_same_rows(salted_df, broadcast_df)
    assert salted_df.where("key is null and size = 2000").count() == 2000
    assert (
        salted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_row_number(
        spark.range(0, 3000, 3).repartition(4), [F.desc("id")], "rank"
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        ranked_df, [(value, 1000 - value // 3) for value in range(0, 3000, 3)]
    )


def test_take_top_n(spark):
    assert_same_rows(
        take_top_n(spark.range(100), [F.desc("id")], 2, "rank"), [(99, 1), (98, 2)]
    )
    with pytest.raises(ValueError, match="at least one row"):
        take_top_n(spark.range(100), ["id"], 0, "rank")


def test_filter_does_not_recompute_columns_evaluated_once(spark, capsys):
    hashed_df = with_columns_evaluated_once(
        spark.range(50), {"id": F.expr("md5(string(id))")}
    ).where("id like 'a%' or id like 'b%'")
    hashed_df.explain()
    assert capsys.readouterr().out.count("md5(") == 1


def test_checkpoint_stats_count_string_bytes(spark):
    checkpoint = scratch.checkpoint_with_stats(
        spark.range(10).selectExpr("repeat('é', 500) as text"), last=F.max("text")
    )
    assert checkpoint.row_count == 10
    assert checkpoint.byte_count >= 10_000
    assert checkpoint.figures == {"last": "é" * 500}


def test_scratch_folders_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    with scratch.working_folder(spark, "trial") as scratch_dir:
        storage.write_text(spark, storage.join(scratch_dir, "note.txt"), "é")
        assert scratch_dir.startswith(str(tmp_path))
        assert storage.read_text(spark, storage.join(scratch_dir, "note.txt")) == "é"
    assert not os.path.exists(scratch_dir)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


@pytest.mark.parametrize(
    ("rows", "group_rows", "is_spread"),
    [(6400, 6400, True), (64, 64, False), (6400, 10, False)],
)
def test_repartitions_only_large_files_with_few_row_groups(
    spark, tmp_path, rows, group_rows, is_spread
):
    pq.write_table(
        pa.table({"id": range(rows)}),
        tmp_path / "one file.parquet",
        row_group_size=group_rows,
    )
    df = read_table(spark, str(tmp_path), "one file")
    assert (repartition_documents(df) is not df) == (
        is_spread and spark.sparkContext.defaultParallelism > 3
    )
