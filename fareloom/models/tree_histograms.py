"""Dense histograms with one cell per bin, so a node's histogram is its parent's minus its sibling's.

A histogram has shape ``(2, nodes, cells)``: row counts and label sums, with the bins of all input columns concatenated.
Cells of numeric columns are cumulative, so each also includes all lower bins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from fareloom.models.tree_rows import FeatureBins
from fareloom.models.tree_splits import (
    NOISE_TOLERANCE,
    TIE_TOLERANCE_FACTOR,
    TreeConfig,
    feature_places,
)

# Maximum size of a dense histogram in any one process. Wider levels fall back to sparse histograms.
MAX_IN_MEMORY_CELLS = 4_000_000
# Number of cells processed per batch, chosen to fit in the CPU cache.
CACHED_CELLS = 32_000
# Limits for aggregating input columns jointly: minimum rows per bin combination and maximum number of combinations.
_ROWS_PER_COMBINATION, _COMBINATIONS = 6, 4096


def is_holdable(node_count: int, bins: FeatureBins) -> bool:
    return node_count * bins.cell_count <= MAX_IN_MEMORY_CELLS


def histogram(
    codes: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
    node_indices: np.ndarray,
    node_count: int,
    bins: FeatureBins,
) -> np.ndarray:
    """Build a dense histogram from each row's bin codes, weight, weighted label and zero-based node index."""
    bin_counts = bins.widths
    starts = bins.first_cells
    numeric_count = len(bins.thresholds)
    hist = np.empty((2, node_count, bins.cell_count))
    if codes.size <= 2 * CACHED_CELLS:
        cells = starts[:-1, None] + node_indices * bins.cell_count
        cells += codes
        for statistic, values in zip(hist, (weights, weighted_labels)):
            statistic.ravel()[:] = np.bincount(
                cells.ravel(), np.tile(values, len(codes)), statistic.size
            )
    else:
        # Pack the weight and weighted label into a complex number to accumulate both in one operation.
        values = np.empty(len(node_indices), complex)
        values.real, values.imag = weights, weighted_labels
        for columns in _group_inputs_by_cardinality(
            bin_counts,
            min(
                _COMBINATIONS, len(node_indices) // (node_count * _ROWS_PER_COMBINATION)
            ),
        ):
            joint = np.zeros(
                node_count * math.prod(bin_counts[column] for column in columns),
                complex,
            )
            cells = node_indices.astype(np.min_scalar_type(len(joint)))
            for column in columns:
                cells *= bin_counts[column]
                cells += codes[column]
            np.add.at(joint, cells.astype(np.intp), values)
            for column in columns:
                joint = joint.reshape(node_count, bin_counts[column], -1)
                marginal = joint.sum(axis=2)
                joint = joint.sum(axis=1)
                for statistic, component in zip(hist, (marginal.real, marginal.imag)):
                    statistic[:, starts[column] : starts[column + 1]] = component
    hist[:, :, starts[1:numeric_count]] -= hist[:, :, : bin_counts[0]].sum(
        axis=2, keepdims=True
    )
    np.cumsum(
        hist[:, :, : starts[numeric_count]],
        axis=2,
        out=hist[:, :, : starts[numeric_count]],
    )
    return hist


def smaller_children(sizes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the index of the smaller sibling in each of ``pairs``, given the node sizes of their level."""
    return 2 * pairs + (sizes[2 * pairs + 1] < sizes[2 * pairs])


class SplitFinder:
    """Finds the same splits as :func:`fareloom.models.tree_splits.find_best_splits`, using dense histograms."""

    def __init__(self, bins: FeatureBins, rule: TreeConfig):
        self._bins = bins
        self._rule = rule
        self._feature_count = int(bins.first_features[-1])
        self._columns = np.arange(len(bins.widths)).repeat(bins.widths)
        self._codes = np.arange(bins.cell_count) - bins.first_cells[self._columns]

    @cached_property
    def _places(self) -> np.ndarray:
        """The rank of each cell's feature in each random feature permutation."""
        ranks = feature_places(self._feature_count, self._rule.seed)
        features = self._bins.features(self._columns, self._codes)
        return ranks.astype(np.min_scalar_type(2 * self._feature_count)).take(
            features, axis=1, mode="clip"
        )

    def best(self, hist: np.ndarray, keys: np.ndarray) -> np.ndarray:
        bins = self._bins
        batch_size = max(1, CACHED_CELLS // self._bins.cell_count)
        first_column_hist = hist[:, :, : bins.widths[0]]
        size, total = (
            first_column_hist[:, :, -1]
            if bins.thresholds
            else first_column_hist.sum(axis=2)
        )
        mean = total / np.maximum(size, 1)
        cells = np.empty(len(keys), np.intp)
        gain = np.empty(len(keys))
        for start in range(0, len(keys), batch_size):
            batch = slice(start, start + batch_size)
            cells[batch], gain[batch] = self._winners(
                *hist[:, batch], size[batch, None], mean[batch, None], keys[batch]
            )
        (count, sums), column = (
            hist[:, np.arange(len(keys)), cells],
            self._columns[cells],
        )
        centered_sum = sums - count * mean
        is_numeric = column < len(bins.thresholds)
        left_stats = np.where(is_numeric, count, size - count), np.where(
            is_numeric, centered_sum, -centered_sum
        )
        column = np.where(
            gain > (NOISE_TOLERANCE * mean) ** 2 * TIE_TOLERANCE_FACTOR, column, -1
        )
        return np.array([size, mean, column, self._codes[cells], *left_stats])

    def _winners(
        self,
        counts: np.ndarray,
        sums: np.ndarray,
        size: np.ndarray,
        mean: np.ndarray,
        keys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split cell and that split's squared error reduction per row."""
        min_leaf_size = self._rule.smallest_leaf
        size_product = size - counts
        size_product *= counts
        is_valid = size_product >= min_leaf_size * np.maximum(
            size - min_leaf_size, min_leaf_size
        )
        if self._rule.features:
            offsets, permutation_ids = np.divmod(keys, len(self._places))
            ranks = self._places.take(permutation_ids, axis=0)
            ranks += (offsets % self._feature_count).astype(ranks.dtype)[:, None]
            # Unsigned subtraction wraps around, so the second comparison holds only past the end of the permutation.
            is_valid &= (ranks < self._rule.features) | (
                ranks - self._feature_count < self._rule.features
            )
        gain = counts * mean
        gain -= sums
        gain *= gain
        gain *= is_valid
        # This epsilon avoids division by zero when one side is empty and is too small to change a nonzero integer.
        size_product += 1e-30
        gain /= size_product
        max_gain = gain[np.arange(len(gain)), gain.argmax(axis=1)]
        return (gain >= (max_gain / TIE_TOLERANCE_FACTOR)[:, None]).argmax(
            axis=1
        ), max_gain


def _group_inputs_by_cardinality(
    bin_counts: Sequence[int], limit: int
) -> Iterator[range]:
    """Yield ranges of consecutive columns with at most ``limit`` bin combinations, or single columns that exceed it."""
    start, combinations = 0, bin_counts[0]
    for column, bin_count in enumerate(bin_counts[1:], start=1):
        combinations *= bin_count
        if combinations > limit:
            yield range(start, column)
            start, combinations = column, bin_count
    yield range(start, len(bin_counts))
