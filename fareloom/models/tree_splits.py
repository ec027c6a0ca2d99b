"""Split finding for one tree level: build histograms by node and bin code, then choose each node's best split."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

import numpy as np

from fareloom.models.tree_nodes import StoppingCriteria
from fareloom.models.tree_rows import FeatureBins

# Gains within this ratio are tied and the first feature is chosen, so summation order cannot change a split.
TIE_TOLERANCE_FACTOR = 1 + 1e-9
# Label differences below this fraction of the mean are treated as floating-point error.
NOISE_TOLERANCE = 1e-11
# Up to this many possible histogram cells per row, dense counting is faster than sorting the rows.
_DENSE_CELLS = 24
_FEATURE_ORDERS = 64
# Up to this many nodes, keeping a row bitmap per node is faster than looking up each row's node.
_SMALL_TREE_THRESHOLD = 2048
# Number of levels to descend before filtering out rows that have reached a leaf.
_STEPS = 4

NODE_TYPES = {
    "tree": "<i4",
    "depth": "<i1",
    "column": "<i4",
    "code": "<i4",
    "value": "<f8",
    "size": "<i8",
}

# For one input: the sorted non-empty cell indices (``node * width + code``), their row counts and their label sums.
Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]


class TreeConfig(NamedTuple):
    """Tree hyperparameters. ``features`` is the number of features sampled per split, or None to use all of them."""

    cut: StoppingCriteria
    smallest_leaf: int = 1
    features: int | None = None
    seed: int = 0


@dataclass
class Sprouts:
    """Trees or subtrees in breadth-first order: the roots, followed by the two children of each split node.

    A node splits on the input ``column``, which is -1 for a leaf. The right child receives numeric values with a bin
    code greater than ``code``, or the category whose bin code equals it.
    """

    tree: np.ndarray
    depth: np.ndarray
    column: np.ndarray
    code: np.ndarray
    value: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, **columns: Sequence | float) -> Sprouts:
        """Build nodes from columns, broadcasting scalar values. Nodes are leaves unless a split is given."""
        with_defaults = {"depth": 0, "column": -1, "code": 0, "value": 0} | columns
        node_count = len(columns["tree"])
        return cls(
            **{
                name: np.full(node_count, with_defaults[name], dtype)
                for name, dtype in NODE_TYPES.items()
            }
        )

    @classmethod
    def joined(cls, parts: Sequence[Sprouts]) -> Sprouts:
        return cls(
            **{
                name: np.concatenate([getattr(part, name) for part in parts])
                for name in NODE_TYPES
            }
        )

    @property
    def root_count(self) -> int:
        return len(self.column) - 2 * np.count_nonzero(self.column >= 0)

    @property
    def first_child(self) -> np.ndarray:
        return np.where(
            self.column >= 0, self.root_count + 2 * np.cumsum(self.column >= 0) - 2, -1
        )

    def stops(self, criteria: StoppingCriteria) -> np.ndarray:
        return (self.depth >= criteria.depth) | (self.size < criteria.smallest_split)

    def may_split(self, config: TreeConfig) -> np.ndarray:
        return ~self.stops(config.cut) & (self.size >= 2 * config.smallest_leaf)

    def children(self, node_ids: np.ndarray, best_splits: np.ndarray) -> Sprouts:
        """Update the given nodes in place with the result of :func:`find_best_splits` and return their children."""
        (
            self.size[node_ids],
            self.value[node_ids],
            self.column[node_ids],
            self.code[node_ids],
        ) = best_splits[:4]
        parents = node_ids[best_splits[2] >= 0]
        size, mean, _, _, left_size, residual_sum = best_splits[:, best_splits[2] >= 0]
        return Sprouts.of(
            tree=self.tree[parents].repeat(2),
            depth=self.depth[parents].repeat(2) + 1,
            value=np.column_stack(
                [
                    mean + residual_sum / left_size,
                    mean - residual_sum / (size - left_size),
                ]
            ).ravel(),
            size=np.column_stack([left_size, size - left_size]).ravel(),
        )

    def signposts(self, bins: FeatureBins) -> RoutingTable:
        next_node_ids = np.where(
            self.column >= 0, self.first_child, np.arange(len(self.column))
        )
        return RoutingTable.of(self.column, self.code, next_node_ids, bins)

    def cut_values(
        self, criteria: StoppingCriteria, inherited_values: np.ndarray
    ) -> np.ndarray:
        """For each node, return the value of the first node on its path that meets the stopping criteria, or NaN.

        ``inherited_values`` holds the corresponding values that the roots inherit from their ancestors.
        """
        values = np.where(self.stops(criteria), self.value, np.nan)
        first_child = self.first_child
        level = np.arange(self.root_count)
        while len(level):
            values[level] = np.where(
                np.isnan(inherited_values), values[level], inherited_values
            )
            parents = level[self.column[level] >= 0]
            level = (first_child[parents, None] + [0, 1]).ravel()
            inherited_values = values[parents].repeat(2)
        return values


class RoutingTable(NamedTuple):
    """Routes a row to node ``onward + 1`` if its bin code is in ``[start, start + span)``, otherwise to ``onward``."""

    column: np.ndarray
    start: np.ndarray
    span: np.ndarray
    onward: np.ndarray

    @classmethod
    def of(
        cls,
        column: np.ndarray,
        code: np.ndarray,
        next_node_ids: np.ndarray,
        bins: FeatureBins,
    ) -> RoutingTable:
        is_numeric = column < len(bins.thresholds)
        start = code + is_numeric
        span = np.where(is_numeric, np.take(bins.widths, column) - start, 1) * (
            column >= 0
        )
        return cls(
            column.clip(0).astype(np.intp),
            start.astype(bins.code_type),
            span.astype(bins.code_type),
            next_node_ids,
        )

    def step(
        self, codes: np.ndarray, row_indices: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        flat_indices = self.column.take(node_ids)
        flat_indices *= codes.shape[1]
        flat_indices += row_indices
        next_node_ids = self.onward.take(node_ids)
        # Codes are unsigned, so any code below the start wraps around and falls outside the span.
        next_node_ids += codes.take(flat_indices) - self.start.take(
            node_ids
        ) < self.span.take(node_ids)
        return next_node_ids

    def leaves(self, codes: np.ndarray, roots: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf that each row reaches from its root."""
        leaf_ids = np.full(codes.shape[1], roots, np.intp)
        row_indices = np.arange(codes.shape[1])
        node_ids = leaf_ids
        while len(active := np.flatnonzero(self.span.take(node_ids) > 0)):
            row_indices = row_indices.take(active)
            node_ids = node_ids.take(active)
            for _ in range(_STEPS):
                node_ids = self.step(codes, row_indices, node_ids)
            leaf_ids[row_indices] = node_ids
        return leaf_ids


class RowRouter:
    """Routes the same rows through many trees, caching the result of each split comparison."""

    def __init__(self, codes: np.ndarray, bins: FeatureBins):
        self._codes = codes
        self._bins = bins
        self._compared = {}

    def places(self, tree: Sprouts, leaf_ids: np.ndarray) -> np.ndarray:
        """Return the 1-based position of each row's leaf in ``leaf_ids``, or 0 if it is not listed."""
        row_count = self._codes.shape[1]
        dtype = np.min_scalar_type(len(leaf_ids))
        if len(tree.column) > _SMALL_TREE_THRESHOLD:
            positions = np.zeros(len(tree.column), dtype)
            positions[leaf_ids] = np.arange(1, len(leaf_ids) + 1)
            return positions.take(tree.signposts(self._bins).leaves(self._codes))
        node_bitmaps = [np.full((row_count + 7) // 8, 255, np.uint8)]
        for node, (column, code) in enumerate(
            zip(tree.column.tolist(), tree.code.tolist())
        ):
            if column >= 0:
                right_bitmap = node_bitmaps[node] & self._is_high(column, code)
                node_bitmaps += [node_bitmaps[node] ^ right_bitmap, right_bitmap]
        positions = np.zeros(row_count, dtype)
        indexed_leaves = list(enumerate(leaf_ids.tolist(), start=1))
        for bit in reversed(range(len(leaf_ids).bit_length())):
            has_bit = reduce(
                or_,
                (
                    node_bitmaps[leaf]
                    for position, leaf in indexed_leaves
                    if position >> bit & 1
                ),
            )
            positions += positions + np.unpackbits(has_bit, count=row_count)
        return positions

    def leaf_numbers(self, tree: Sprouts) -> np.ndarray:
        """Return the 0-based position of each row's leaf among all leaves of the tree."""
        return self.places(tree, np.flatnonzero(tree.column < 0)) - 1

    def _is_high(self, column: int, code: int) -> np.ndarray:
        if (column, code) not in self._compared:
            column_codes = self._codes[column]
            is_numeric = column < len(self._bins.thresholds)
            self._compared[column, code] = np.packbits(
                column_codes > code if is_numeric else column_codes == code
            )
        return self._compared[column, code]


def hash_keys(keys: np.ndarray, salt: int) -> np.ndarray:
    """Return uniformly distributed 32-bit hashes that depend only on the keys and the salt."""
    hashes = keys + np.uint32((salt + 1) * 0x9E3779B9 % 2**32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes = (hashes ^ (hashes >> shift)) * np.uint32(factor)
    return hashes ^ (hashes >> 16)


def derive_child_keys(keys: np.ndarray) -> np.ndarray:
    """Hash parent keys into child keys, so feature sampling depends on a node's path and not on where it is computed."""
    return np.column_stack([hash_keys(keys, side) for side in (0, 1)]).ravel()


@lru_cache(maxsize=1)
def feature_places(feature_count: int, seed: int) -> np.ndarray:
    """Return each feature's rank in several random permutations.

    A node samples features by taking a contiguous window of one permutation, starting at a random offset.
    """
    feature_indices = np.tile(np.arange(feature_count), (_FEATURE_ORDERS, 1))
    return np.random.default_rng(seed % 2**32).permuted(feature_indices, axis=1)


def tallies(
    codes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    node_ids: np.ndarray,
    bins: FeatureBins,
) -> Iterator[Histogram]:
    """Yield a weighted histogram for each input. ``node_ids`` holds each row's 0-based node index."""
    counts = weights.astype(float)
    sums = weights * labels
    node_count = node_ids.max(initial=0) + 1
    for column_codes, width in zip(codes, bins.widths):
        yield _aggregate_histogram(
            node_ids * width + column_codes, counts, sums, node_count * width
        )


def merged(partial_histograms: Iterable[Sequence[Histogram]]) -> list[Histogram]:
    """Merge partial histograms into one histogram per input."""
    concatenated = (
        list(map(np.concatenate, zip(*input_histograms)))
        for input_histograms in zip(*partial_histograms)
    )
    return [
        _aggregate_histogram(cells, counts, sums, cells.max(initial=0))
        for cells, counts, sums in concatenated
    ]


def find_best_splits(
    histograms: Iterable[Histogram],
    keys: np.ndarray,
    bins: FeatureBins,
    config: TreeConfig,
) -> np.ndarray:
    """Find the split that most reduces squared error for each node identified by ``keys``.

    The result has one column per node. Its rows are size, mean, split column (-1 if no split helps), bin code, the
    left child's size, and the left child's sum of residuals from the node mean.
    """
    histograms = iter(histograms)
    node_count = len(keys)
    widths = bins.widths
    first_histogram = next(histograms)
    size, label_sum = (
        np.bincount(first_histogram[0] // widths[0], values, node_count)
        for values in first_histogram[1:]
    )
    mean = label_sum / np.maximum(size, 1)
    best_splits = np.array(
        [size, mean, np.full(node_count, -1), *np.zeros((3, node_count))]
    )
    best_gain = size * (NOISE_TOLERANCE * mean) ** 2
    feature_count = int(bins.first_features[-1])
    if config.features:
        feature_ranks = feature_places(feature_count, config.seed)
        offset, permutation = np.divmod(keys.astype(np.intp), _FEATURE_ORDERS)
    for column, (cells, left_size, sums) in enumerate(
        chain([first_histogram], histograms)
    ):
        node_ids = cells // widths[column]
        residual_sum, node_size = sums - left_size * mean[node_ids], size[node_ids]
        if column < len(bins.thresholds):
            lengths = np.bincount(node_ids, minlength=node_count)
            left_size, residual_sum = _segmented_cumsum(
                left_size, lengths
            ), _segmented_cumsum(residual_sum, lengths)
        else:
            left_size, residual_sum = node_size - left_size, -residual_sum
        valid = np.flatnonzero(
            (left_size >= config.smallest_leaf)
            & (node_size - left_size >= config.smallest_leaf)
        )
        if config.features:
            valid_nodes = node_ids[valid]
            features = bins.features(
                column, cells[valid] - valid_nodes * widths[column]
            )
            valid = valid[
                (
                    feature_ranks[permutation[valid_nodes], features]
                    + offset[valid_nodes]
                )
                % feature_count
                < config.features
            ]
        cells, node_ids, left_size, residual_sum, node_size = (
            array[valid]
            for array in (cells, node_ids, left_size, residual_sum, node_size)
        )
        gain = residual_sum**2 * node_size / (left_size * (node_size - left_size))
        max_gain = np.zeros(node_count)
        np.maximum.at(max_gain, node_ids, gain)
        selected = np.flatnonzero(
            gain
            >= np.where(
                max_gain > best_gain * TIE_TOLERANCE_FACTOR,
                max_gain / TIE_TOLERANCE_FACTOR,
                np.nan,
            )[node_ids]
        )
        selected = selected[np.diff(node_ids[selected], prepend=-1) > 0]
        improved_nodes = node_ids[selected]
        best_splits[2, improved_nodes], best_gain[improved_nodes] = (
            column,
            gain[selected],
        )
        best_splits[3:, improved_nodes] = (
            cells[selected] - improved_nodes * widths[column],
            left_size[selected],
            residual_sum[selected],
        )
    return best_splits


def _aggregate_histogram(
    cells: np.ndarray, counts: np.ndarray, sums: np.ndarray, dense_size: int
) -> Histogram:
    if dense_size > _DENSE_CELLS * len(cells):
        nonempty_cells, inverse = np.unique(cells, return_inverse=True)
        return nonempty_cells, np.bincount(inverse, counts), np.bincount(inverse, sums)
    totals = np.bincount(cells, counts)
    nonempty_cells = np.flatnonzero(totals > 0)
    return (
        nonempty_cells,
        totals[nonempty_cells],
        np.bincount(cells, sums)[nonempty_cells],
    )


def _segmented_cumsum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets at the start of each segment."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[1:] - totals[np.cumsum(lengths) - lengths].repeat(lengths)
