"""Task-local training: grow one bundle's branches down to their leaves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from fareloom.models.tree_histograms import (
    CACHED_CELLS,
    SplitFinder,
    histogram,
    is_holdable,
    smaller_children,
)
from fareloom.models.tree_rows import FeatureBins
from fareloom.models.tree_splits import (
    TreeConfig,
    RoutingTable,
    Sprouts,
    Histogram,
    find_best_splits,
    derive_child_keys,
    tallies,
)

# A sparse histogram is faster when a node has more than this many cells per bin code in its rows.
_CELLS_PER_CODE = 0.6
# Rows that have reached a leaf are dropped once the fraction of active rows falls below this threshold.
_BUSY_SHARE = 0.7
# Requantize labels when a node's sum is under this many quantization steps, e.g. after splitting off a large outlier.
_FEWEST_UNITS = 2.0**27


@dataclass
class _LevelRows:
    """Rows and their node indices (``at``) in the current level; one past the last index marks rows in earlier leaves.

    ``rounded`` holds the weighted labels, quantized to roughly the floating-point precision of their node's sum. Sums
    of these values are exact, so histogram subtraction gives the same result as direct aggregation.
    """

    codes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    weighted: np.ndarray
    rounded: np.ndarray
    at: np.ndarray

    def within(
        self, nodes: np.ndarray, level_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows assigned to ``nodes`` and the position of each row's node in ``nodes``."""
        node_positions = np.full(level_size + 1, -1)
        node_positions[nodes] = np.arange(len(nodes))
        row_indices = np.flatnonzero((node_positions >= 0).take(self.at))
        return row_indices, node_positions.take(self.at.take(row_indices))

    def taken(self, row_indices: np.ndarray) -> _LevelRows:
        return _LevelRows(
            *(values.take(row_indices, axis=-1) for values in vars(self).values())
        )

    def round(self, level_size: int) -> np.ndarray:
        """Store the quantized, weighted labels in ``rounded`` and return each node's quantization step."""
        _, exponents = np.frexp(
            np.bincount(self.at, np.abs(self.weighted), level_size + 1)
        )
        scales = np.ldexp(1.0, np.maximum(exponents - 51, -1074))
        row_scales = scales.take(self.at)
        self.rounded = np.rint(self.labels / row_scales) * row_scales * self.weights
        return scales[:-1]

    def tallies(
        self, nodes: np.ndarray, level_size: int, bins: FeatureBins
    ) -> Iterator[Histogram]:
        row_indices, node_positions = self.within(nodes, level_size)
        return tallies(
            self.codes.take(row_indices, axis=1),
            self.labels.take(row_indices),
            self.weights.take(row_indices),
            node_positions,
            bins,
        )

    def histograms(
        self, nodes: np.ndarray, level_size: int, bins: FeatureBins
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice into ``nodes`` and a dense histogram for each batch of nodes."""
        (row_indices, node_positions), batch_size = self.within(nodes, level_size), max(
            1, CACHED_CELLS // bins.cell_count
        )
        batch_ids = (node_positions // batch_size).astype(
            np.min_scalar_type(len(nodes) // batch_size)
        )
        if len(nodes) > batch_size:
            order = np.argsort(batch_ids, kind="stable")
            row_indices = row_indices.take(order)
            node_positions = node_positions.take(order)
        ends = np.cumsum(np.bincount(batch_ids)).tolist()
        for offset, start, end in zip(
            range(0, len(nodes), batch_size), [0, *ends], ends
        ):
            batch_rows, node_count = row_indices[start:end], min(
                batch_size, len(nodes) - offset
            )
            columns = (
                values.take(batch_rows, axis=-1)
                for values in (self.codes, self.weights, self.rounded)
            )
            yield slice(offset, offset + node_count), histogram(
                *columns, node_positions[start:end] - offset, node_count, bins
            )


def grow_branches(
    roots: Sprouts,
    keys: np.ndarray,
    row_arrays: Sequence[np.ndarray],
    bins: FeatureBins,
    rule: TreeConfig,
) -> Sprouts:
    """Grow a complete subtree from each root, given the bin codes, labels, weights and root indices of all rows."""
    codes, labels, weights, root_indices = row_arrays
    rows = _LevelRows(
        codes,
        labels,
        weights.astype(float),
        weights * labels,
        np.zeros(len(root_indices)),
        root_indices.astype(np.intp),
    )
    sizes = np.bincount(rows.at, rows.weights, len(keys))
    has_rows, retained_count = sizes > 0, sizes.sum()
    roots.size[has_rows] = sizes[has_rows]
    finder, levels = SplitFinder(bins, rule), [roots]
    hist = parent_positions = scales = None
    while node_count := len(keys):
        level = levels[-1]
        sums = np.bincount(rows.at, rows.weighted, node_count)[:node_count]
        np.divide(sums, level.size, out=level.value, where=has_rows)
        if not len(nodes := np.flatnonzero(level.may_split(rule) & has_rows)):
            break
        is_dense = bins.cell_count <= _CELLS_PER_CODE * len(codes) * level.size[nodes]
        is_dense &= is_holdable(np.count_nonzero(is_dense), bins)
        dense_nodes, sparse_nodes, split_results = nodes[is_dense], nodes[~is_dense], []
        if not len(dense_nodes):
            hist = None
        elif (
            hist is None
            or (np.abs(sums[dense_nodes]) < _FEWEST_UNITS * scales[dense_nodes]).any()
        ):
            scales = rows.round(node_count)
            hist = np.concatenate(
                [
                    batch_hist
                    for _, batch_hist in rows.histograms(dense_nodes, node_count, bins)
                ],
                axis=1,
            )
        else:
            dense_nodes, hist = _histograms_by_subtraction(
                rows, level, dense_nodes, hist, parent_positions, bins
            )
        if len(dense_nodes):
            split_results.append(finder.best(hist, keys[dense_nodes]))
        if len(sparse_nodes):
            split_results.append(
                find_best_splits(
                    rows.tallies(sparse_nodes, node_count, bins),
                    keys[sparse_nodes],
                    bins,
                    rule,
                )
            )
        nodes = np.concatenate([dense_nodes, sparse_nodes])
        best_splits = np.hstack(split_results)
        best_splits[1], order = level.value[nodes], np.argsort(nodes)
        levels.append(level.children(nodes[order], best_splits[:, order]))
        parent_positions = order[best_splits[2, order] >= 0]
        parents = nodes[parent_positions]
        if (active_count := level.size[parents].sum()) < _BUSY_SHARE * retained_count:
            rows, retained_count = (
                rows.taken(rows.within(parents, node_count)[0]),
                active_count,
            )
        first_child = np.full(node_count + 1, 2 * len(parents))
        first_child[parents] = 2 * np.arange(len(parents))
        routing_table = RoutingTable.of(
            np.append(level.column, -1), np.append(level.code, 0), first_child, bins
        )
        rows.at = routing_table.step(rows.codes, np.arange(len(rows.at)), rows.at)
        keys = derive_child_keys(keys[parents])
        has_rows = True
        scales = None if hist is None else scales[parents].repeat(2)
    return Sprouts.joined(levels)


def _histograms_by_subtraction(
    rows: _LevelRows,
    level: Sprouts,
    nodes: np.ndarray,
    parent_hist: np.ndarray,
    parent_positions: np.ndarray,
    bins: FeatureBins,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reordered nodes and their histograms, aggregating only the smaller sibling of each pair."""
    pairs, sibling_counts = np.unique(nodes // 2, return_counts=True)
    smaller = smaller_children(level.size, pairs)
    parent_positions = parent_positions[pairs]
    needs_both = sibling_counts == 2
    hist = np.empty((2, len(nodes), bins.cell_count))
    offset = len(pairs)
    for batch, smaller_hist in rows.histograms(smaller, len(level.size), bins):
        np.subtract(
            parent_hist.take(parent_positions[batch], axis=1),
            smaller_hist,
            out=hist[:, batch],
        )
        selected_hist = smaller_hist.compress(needs_both[batch], axis=1)
        hist[:, offset : offset + selected_hist.shape[1]] = selected_hist
        offset += selected_hist.shape[1]
    return np.concatenate([smaller ^ 1, smaller[needs_both]]), hist
