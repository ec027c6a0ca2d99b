"""Cross-product sums of the features, the label and a constant 1: the sufficient statistics for linear models.

They are stored as one sparse symmetric Gram matrix per group of rows (``part``), such as a fold. With ``n`` features,
index ``n`` is the label and ``n + 1`` is the constant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding
from fareloom.sources.scratch import checkpoint_with_stats

# Maximum entries (32 bytes each) to collect to the driver. Larger matrices stay distributed, which affects only runtime.
COLLECTED_CELLS = 4_000_000
# A task accumulates an input pair's products in a dense array if their block has at most this many entries.
ARRAY_CELLS = 2**16


class SparseEntries(NamedTuple):
    part: np.ndarray
    row: np.ndarray
    column: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> SparseEntries:
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def where(self, test: Test) -> SparseEntries:
        mask = test(self)
        return SparseEntries(*(values[mask] for values in self))

    def add_up(self, terms: TermFunction, size: int) -> np.ndarray:
        """Sum the values returned by ``terms`` by index into a vector of length ``size``."""
        return np.bincount(*terms(self), minlength=size)


Test = Callable[[SparseEntries], np.ndarray]
TermFunction = Callable[[SparseEntries], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class DistributedSparseEntries:
    """:class:`SparseEntries` backed by a checkpointed DataFrame. Each aggregation runs a Spark job."""

    frame: DataFrame
    tests: tuple[Test, ...] = ()

    def where(self, test: Test) -> DistributedSparseEntries:
        return DistributedSparseEntries(self.frame, (*self.tests, test))

    def add_up(self, terms: TermFunction, size: int) -> np.ndarray:
        predicates = self.tests

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = SparseEntries.of(batch)
                for predicate in predicates:
                    entries = entries.where(predicate)
                yield _sum_by_index(*terms(entries))

        totals = _aggregate_partial_sums(self.frame, sum_partition).toArrow()
        return np.bincount(totals["index"].to_numpy(), totals["total"].to_numpy(), size)


def compute_product_sums(
    rows: DataFrame, encoding: Encoding, num_groups: int
) -> SparseEntries | DistributedSparseEntries:
    """Compute the cross-product sums of the encoded ``rows``, grouped by the ``part`` column, in a single scan."""
    dim = encoding.feature_count + 2
    # (start index, index count) for each input, in ascending index order. Each row has one entry per input.
    one_hot_ranges = {
        entry.column: (entry.first_index, entry.category_count)
        for entry in encoding.one_hot_inputs
    }
    numeric_ranges = {
        name: (index, 1) for index, name in enumerate(encoding.scaled_columns)
    }
    index_ranges = (
        numeric_ranges | one_hot_ranges | {"label": (dim - 2, 1), "one": (dim - 1, 1)}
    )

    def get_offsets_and_values(
        batch: pa.RecordBatch, name: str
    ) -> tuple[np.ndarray | int, np.ndarray]:
        if name not in one_hot_ranges:
            return 0, batch[name].to_numpy()
        offsets = (
            batch[name].fill_null(-1).to_numpy().astype(np.int64)
            - index_ranges[name][0]
        )
        return np.maximum(offsets, 0), (offsets >= 0).astype(float)

    def sum_by_global_index(
        pair: tuple[str, str], block_indexes: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        (first_row, num_rows), (first_column, num_columns) = (
            index_ranges[pair[0]],
            index_ranges[pair[1]],
        )
        group_ids, row, column = np.unravel_index(
            block_indexes, (num_groups, num_rows, num_columns)
        )
        return _sum_by_index(
            (group_ids * dim + row + first_row) * dim + column + first_column, totals
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sizes = {
            (a, b): num_groups * index_ranges[a][1] * index_ranges[b][1]
            for a, b in combinations_with_replacement(index_ranges, 2)
        }
        dense_blocks = {
            pair: np.zeros(size)
            for pair, size in block_sizes.items()
            if size <= ARRAY_CELLS
        }
        for batch in batches:
            inputs = {
                name: get_offsets_and_values(batch, name) for name in index_ranges
            }
            group_ids = batch["part"].to_numpy().astype(np.int64)
            for a, b in block_sizes:
                block_indexes = (
                    group_ids * index_ranges[a][1] + inputs[a][0]
                ) * index_ranges[b][1] + inputs[b][0]
                if (a, b) in dense_blocks:
                    np.add.at(
                        dense_blocks[a, b], block_indexes, inputs[a][1] * inputs[b][1]
                    )
                else:
                    yield sum_by_global_index(
                        (a, b), block_indexes, inputs[a][1] * inputs[b][1]
                    )
        for pair, sums in dense_blocks.items():
            yield sum_by_global_index(pair, np.flatnonzero(sums), sums[sums != 0])

    upper_triangle_df = _aggregate_partial_sums(
        rows.withColumn("one", F.lit(1.0)).select("part", *index_ranges), sum_partition
    )
    row_sql = f"index div {dim} % {dim}"
    column_sql = f"index % {dim}"
    symmetric_indexes_sql = f"inline(array_distinct(array(({row_sql}, {column_sql}), ({column_sql}, {row_sql})))) as (row, column)"
    entries_df = upper_triangle_df.selectExpr(
        f"index div {dim * dim} as part", symmetric_indexes_sql, "total"
    )
    if num_groups * dim * dim <= COLLECTED_CELLS:
        return SparseEntries.of(entries_df.toArrow())
    checkpoint = checkpoint_with_stats(entries_df)
    return (
        SparseEntries.of(checkpoint.frame.toArrow())
        if checkpoint.row_count <= COLLECTED_CELLS
        else DistributedSparseEntries(checkpoint.frame)
    )


def _sum_by_index(indexes: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
    unique_indexes, inverse_indexes = np.unique(indexes, return_inverse=True)
    return pa.record_batch(
        {
            "index": unique_indexes,
            "total": np.bincount(inverse_indexes, terms).astype(float),
        }
    )


def _aggregate_partial_sums(frame: DataFrame, sum_partition: Callable) -> DataFrame:
    partial_sums_df = frame.mapInArrow(sum_partition, "index bigint, total double")
    return partial_sums_df.groupBy("index").agg(F.sum("total").alias("total"))
