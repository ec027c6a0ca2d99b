"""Sequence packing: a genetic algorithm bin-packs document pieces to minimize the number of fixed-length sequences.

Pieces are hash-partitioned into *shards*. Each shard is a representative sample of the length distribution, so packing
shards independently wastes less than one sequence per shard. Each shard is searched by several *islands* in separate
tasks. Between epochs, a shuffle migrates each island's best packing to the next island in a ring topology. The search
uses only lengths, never token ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareloom.llm.arrays import flatten
from fareloom.llm.island import Island
from fareloom.sources.scratch import materialize_as_parquet

_ISLANDS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "places": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "packings": pa.list_(pa.list_(pa.int32())),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. ``generations`` is the number of offspring per island per epoch."""

    pieces_per_shard: int = 4000
    islands: int = 3
    epochs: int = 3
    generations: int = 25
    seed: int = 0


def pack(
    pieces: DataFrame, capacity: int = 2048, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` based on each row's ``length``, filling sequences contiguously from 0.

    Every row is packed exactly once, including duplicates. Rows of equal length are interchangeable, and the result is
    deterministic for the same input files. Both columns are null if the length is null or outside 1 to ``capacity``.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("place"), F.struct("*").alias("piece")
    )
    materialized = materialize_as_parquet(indexed, "pieces")

    length = F.col("piece.length").cast("bigint")
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    is_full = length == capacity
    short_pieces = materialized.where(is_short)
    placements = _compute_placements(
        short_pieces.select("place", length.alias("length")), capacity, config
    )
    packed = short_pieces.join(placements.hint("shuffle_hash"), "place").select(
        "piece", "sequence_id", "offset"
    )
    full_or_invalid = materialized.where(~is_short).select(
        "piece", F.when(is_full, F.col("place")), F.when(is_full, 0)
    )
    return packed.union(full_or_invalid).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``length``, concatenated ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(F.sum("length").alias("length"), parts).select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _compute_placements(
    pieces: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return ``place``, ``sequence_id`` and ``offset`` from each shard's best packing.

    A sequence's id is the ``place`` (row id) of its first piece.
    """
    num_shards = max(1, math.ceil(pieces.count() / config.pieces_per_shard))
    shards = pieces.groupBy(
        F.pmod(F.xxhash64("place"), F.lit(num_shards)).alias("shard")
    ).agg(F.sort_array(F.collect_list(F.struct("length", "place"))).alias("items"))
    populations = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.place").alias("places"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    # Set the partition count explicitly, or Spark would coalesce this small but CPU-heavy data into a few tasks.
    num_partitions = max(
        pieces.sparkSession.sparkContext.defaultParallelism,
        num_shards * config.islands // 256,
    )
    for epoch in range(config.epochs):
        grouped = populations.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        islands = grouped.applyInArrow(
            _make_epoch_function(capacity, config, epoch),
            from_arrow_schema(_ISLANDS_SCHEMA),
        )
        populations = _migrate_elites(islands, config.islands)

    items = F.arrays_zip(
        F.col("places").alias("place"),
        F.col("lengths").alias("length"),
        F.col("packings")[0],
    )
    best_packings = islands.groupBy("shard").agg(
        F.min_by(items, F.struct("cost", "island")).alias("items")
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy(F.desc("length"), "place")
    return best_packings.select(
        "shard", F.inline("items").alias("place", "length", "bin")
    ).select(
        "place",
        F.first("place").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )


def _migrate_elites(islands: DataFrame, num_islands: int) -> DataFrame:
    """Keep each island's population and add a row that copies its best packing to the next island."""
    is_same_island = F.col("step") == 0
    return islands.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "shard",
        ((F.col("island") + F.col("step")) % num_islands).alias("island"),
        F.when(is_same_island, F.col("places")).alias("places"),
        F.when(is_same_island, F.col("lengths")).alias("lengths"),
        F.when(is_same_island, F.col("packings"))
        .otherwise(F.slice("packings", 1, 1))
        .alias("packings"),
    )


def _make_epoch_function(
    capacity: int, config: SearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the function that evolves an island for one epoch.

    The function is deterministic and independent of input row order, so failed tasks can be retried safely.
    """

    def evolve(population: pa.Table) -> pa.Table:
        shard = population["shard"][0].as_py()
        island_id = population["island"][0].as_py()
        row_ids = flatten(population["places"])
        lengths = flatten(population["lengths"])
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        packings = (
            sorted(flatten(population["packings"]), key=np.ndarray.tobytes)
            or island.founders()
        )
        packings = island.evolve(packings, config.generations)
        row = [shard, island_id, row_ids, lengths, packings, island.cost(packings[0])]
        return pa.table([[value] for value in row], schema=_ISLANDS_SCHEMA)

    return evolve
