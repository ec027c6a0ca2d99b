"""Binned rows for tree training: one small integer code per input, packed into blocks that tasks process as arrays."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding
from fareloom.sources.scratch import checkpoint

# Maximum bins per numeric input, and the number of rows sampled to compute their quantile thresholds.
RANGES, THRESHOLD_ROWS = 32, 10_000
CELLS_PER_BLOCK = 2_000_000
CELLS_PER_PARTITION = 25_000_000
# Smaller partitions are not worth the overhead of a separate task.
MIN_PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class FeatureBins:
    """Bin thresholds for each numeric input, and the cardinality of each categorical input.

    A numeric value's bin code is the number of thresholds below it. A category's bin code is its index, or one past
    the last index if it is unseen.
    """

    thresholds: list[list[float]]
    categories: list[int]

    @cached_property
    def widths(self) -> list[int]:
        """The number of bins for each input."""
        return [count + 1 for count in (*map(len, self.thresholds), *self.categories)]

    @cached_property
    def first_cells(self) -> np.ndarray:
        """Each input's start offset in a flattened array of all bins, followed by the total bin count."""
        return np.cumsum([0, *self.widths])

    @property
    def cell_count(self) -> np.integer:
        return self.first_cells[-1]

    @cached_property
    def first_features(self) -> np.ndarray:
        """Each input's first feature index, followed by the total feature count."""
        return np.cumsum([0, *[1] * len(self.thresholds), *self.categories])

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths))

    def features(self, column: np.ndarray | int, code: np.ndarray) -> np.ndarray:
        """Return the feature index of each split, given its input column and bin code."""
        return self.first_features[column] + code * (column >= len(self.thresholds))

    def codes(self, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Convert encoded inputs to an array of bin codes with shape (inputs, rows)."""
        values = [array.fill_null(-1).to_numpy() for array in inputs]
        numeric_count = len(self.thresholds)
        categorical_inputs = zip(
            values[numeric_count:], self.first_features[numeric_count:], self.categories
        )
        numeric_codes = map(np.searchsorted, self.thresholds, values)
        category_codes = (
            np.where(indices < 0, count, indices - offset)
            for indices, offset, count in categorical_inputs
        )
        return np.array([*numeric_codes, *category_codes], self.code_type)


@dataclass(frozen=True)
class TrainRows:
    """Cached blocks of ``(codes, labels, keys)``. Row keys seed sampling, so it is independent of partitioning."""

    blocks: RDD
    bins: FeatureBins
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, size: int, id_column: str, encoding: Encoding, seed: int
    ) -> TrainRows:
        inputs = input_columns(encoding)
        numeric_columns = encoding.scaled_columns
        keyed_df = rows.select(
            *inputs, "label", F.hash(id_column, "label", F.lit(seed)).alias("key")
        )
        sample = (
            keyed_df.select("key", *numeric_columns)
            .orderBy("key", *numeric_columns)
            .limit(THRESHOLD_ROWS)
            .toArrow()
        )
        thresholds = [
            _compute_bin_thresholds(sample[name].to_numpy()) for name in numeric_columns
        ]
        bins = FeatureBins(
            thresholds, [entry.category_count for entry in encoding.one_hot_inputs]
        )
        parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(size / MIN_PARTITION_ROWS),
        )
        partition_count = max(
            1, parallelism, math.ceil(size * len(inputs) / CELLS_PER_PARTITION)
        )
        sorted_df = keyed_df.repartition(partition_count, "key").sortWithinPartitions(
            "key", "label"
        )
        blocks = build_binned_blocks(
            sorted_df, encoding, bins, label="float64", key="uint32"
        )
        return cls(blocks.persist(StorageLevel.MEMORY_AND_DISK), bins, size)


def input_columns(encoding: Encoding) -> list[str]:
    return [
        *encoding.scaled_columns,
        *(entry.column for entry in encoding.one_hot_inputs),
    ]


def build_binned_blocks(
    rows: DataFrame, encoding: Encoding, bins: FeatureBins, **passthrough_dtypes: str
) -> RDD:
    """Build checkpointed blocks holding bin codes and one array of the given dtype per passthrough column."""
    inputs = input_columns(encoding)
    output_columns = ["codes", *passthrough_dtypes]
    cells_per_block = CELLS_PER_BLOCK

    def serialize_block(chunks: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([np.hstack(arrays).tobytes()]) for arrays in zip(*chunks)],
            output_columns,
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            passthrough_arrays = (
                batch[name].to_numpy().astype(dtype)
                for name, dtype in passthrough_dtypes.items()
            )
            chunks.append(
                [bins.codes([batch[name] for name in inputs]), *passthrough_arrays]
            )
            if sum(chunk[0].size for chunk in chunks) >= cells_per_block:
                yield serialize_block(chunks)
                chunks = []
        if chunks:
            yield serialize_block(chunks)

    def deserialize_block(row: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        codes, *passthrough_arrays = map(
            np.frombuffer, row, [bins.code_type, *passthrough_dtypes.values()]
        )
        return codes.reshape(len(inputs), -1), *passthrough_arrays

    packed_df = rows.select(*inputs, *passthrough_dtypes).mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in output_columns)
    )
    return checkpoint(packed_df).rdd.map(deserialize_block)


def _compute_bin_thresholds(values: np.ndarray) -> list[float]:
    """Return midpoints of adjacent distinct values. If there are too many, keep those nearest evenly spaced quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    cumulative_counts = np.cumsum(counts).tolist()
    if len(midpoints) < RANGES:
        return midpoints
    thresholds = []
    for midpoint, rank, next_rank in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_rank = (len(thresholds) + 1) * len(values) / RANGES
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            thresholds.append(midpoint)
    return thresholds
