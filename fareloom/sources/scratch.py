"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareloom.schema import columns_of_type
from fareloom.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return storage.join(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def create_app_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, purpose)
    fs, path = storage.get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path and delete the directory when the context exits."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, path = storage.get_fs_and_path(spark, temp_dir)
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet to allow column pruning and predicate pushdown.

    The table is deleted when the application exits.
    """
    spark = df.sparkSession
    temp_dir = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(temp_dir, compression="zstd")
    fs, path = storage.get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(temp_dir)


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with observed size statistics, for choosing a plan without optimizer estimates."""

    frame: DataFrame
    row_count: int
    byte_count: int
    figures: Mapping[str, Any]

    def narrowed_to(self, subset_df: DataFrame) -> SizedCheckpoint:
        """Return a copy holding a subset of the rows and columns. The original sizes remain as upper bounds."""
        return replace(self, frame=subset_df)


def checkpoint_with_stats(df: DataFrame, **aggs: Column) -> SizedCheckpoint:
    """Checkpoint a DataFrame with a flat schema, collecting its size and any extra aggregates in the same pass."""
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name in columns_of_type(df, "string", "binary")
    ]
    row_bytes_expr = " + ".join(
        [f"{BYTES_PER_FIELD * len(df.columns)}L", *length_exprs]
    )
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(*) as row_count"),
        F.expr(f"sum({row_bytes_expr}) as byte_count"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    stored_df = checkpoint(observed_df)
    stats = observation.get
    return SizedCheckpoint(
        stored_df,
        stats["row_count"],
        stats["byte_count"] or 0,
        {key: stats[key] for key in aggs},
    )
