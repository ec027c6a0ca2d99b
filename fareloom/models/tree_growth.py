"""Distributed tree training on Spark.

Large nodes are split level by level: each task aggregates its rows into histograms, which are merged to choose splits.
The rows of smaller nodes are shuffled to one task per bundle of nodes, which grows those branches to their leaves.
As a result, the number of passes does not grow with the node count, and the number of rows held per task is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Row, SparkSession

from fareloom.models.tree_branches import (
    BUNDLE_SCHEMA,
    MATERIAL,
    Branches,
    BranchBuilder,
    BranchScorer,
    ModelSpecs,
    Trunks,
    repartition_and_sort,
    serialize_bundle,
)
from fareloom.models.tree_finishing import grow_branches
from fareloom.models.tree_histograms import (
    MAX_IN_MEMORY_CELLS,
    SplitFinder,
    histogram,
    is_holdable,
    smaller_children,
)
from fareloom.models.tree_nodes import TreeNodes
from fareloom.models.tree_rows import FeatureBins, TrainRows
from fareloom.models.tree_splits import (
    RowRouter,
    TreeConfig,
    Sprouts,
    find_best_splits,
    derive_child_keys,
    merged,
    hash_keys,
    tallies,
)
from fareloom.sources import storage

# Maximum size of a node whose subtree is grown in a single task, in rows and in cells (rows times input columns).
TASK_ROWS, TASK_CELLS = 200_000, 16_000_000
# Limits on the replicated rows and cells per shuffle, raised if needed to fit the rows of WAVE_TREES trees.
WAVE_ROWS = 24_000_000
WAVE_CELLS = 256_000_000
WAVE_TREES = 3
# Minimum batch size for trunks that share passes over the data. Batches are larger if their histograms fit in memory.
TRUNKS_AT_ONCE = 20
# Models with up to this many nodes are collected and broadcast; larger ones stay in a table.
BROADCAST_NODES = 500_000
# Histograms with up to this many cells across all tasks are merged on the driver, which saves a stage.
DRIVER_CELLS = 1_000_000
# Aggregate a node directly if its sibling's label sum exceeds its own by this factor; subtraction would lose precision.
_SIBLING_RATIO = 1e5


class TreeTargets(NamedTuple):
    """Callbacks for a tree's sample weights (from row keys) and labels (from a block, row indices and bin codes)."""

    weights: Callable[[int, np.ndarray], np.ndarray]
    labels: Callable[[int, tuple, np.ndarray | slice, np.ndarray], np.ndarray]


class HistogramRequest(NamedTuple):
    """The tree nodes to aggregate in one pass. The result is their histogram, or their splits if ``keys`` is set."""

    tree: Sprouts
    nodes: np.ndarray
    rule: TreeConfig
    keys: np.ndarray | None = None


LevelRequests = Mapping[int, HistogramRequest]


def max_rows_per_task(bins: FeatureBins) -> int:
    return min(TASK_ROWS, TASK_CELLS // len(bins.widths))


def max_rows_per_wave(bins: FeatureBins, train_rows: int) -> int:
    return max(min(WAVE_ROWS, WAVE_CELLS // len(bins.widths)), WAVE_TREES * train_rows)


def grow_trees(
    spark: SparkSession,
    rows: TrainRows,
    rule: TreeConfig,
    tree_count: int,
    bootstrap: bool,
    folder: str,
) -> TreeNodes | Branches:
    """Train independent trees, each on all rows or a bootstrap sample, and write their branches to a new ``folder``."""
    trunks, get_wave_rows, build = _prepare_tree_growth(
        rows, rule, tree_count, bootstrap
    )

    def grow_partition_bundles(parts: Iterable[tuple]) -> Iterator[tuple]:
        for bundle, group in groupby(parts, lambda part: part[0][0]):
            yield serialize_bundle(bundle, build(bundle, (part for _, part in group)))

    for wave_index, wave in enumerate(trunks.waves):
        bundles_rdd = repartition_and_sort(
            get_wave_rows(wave_index), len(wave)
        ).mapPartitions(grow_partition_bundles)
        path = storage.join(folder, f"wave={wave_index}")
        spark.createDataFrame(bundles_rdd, BUNDLE_SCHEMA).write.parquet(
            path, compression="zstd"
        )
        bundles_rdd.cleanShuffleDependencies(blocking=True)
    branches = Branches.read(spark, trunks, folder)
    (node_count,) = branches.table.selectExpr("sum(node_count)").first()
    return branches.gathered() if node_count <= BROADCAST_NODES else branches


def evaluate_trees(
    spark: SparkSession,
    rows: TrainRows,
    rule: TreeConfig,
    bootstrap: bool,
    held_out: RDD,
    models: ModelSpecs,
    folder: str,
) -> dict[str, float]:
    """Return the MSE of each model pruned from :func:`grow_trees`, on blocks of bin codes, row IDs and labels.

    Held-out rows are shuffled to the task that grows their branch, so the trees are never stored or collected.
    """

    def sum_squared_errors(block: Row) -> np.ndarray:
        labels = np.frombuffer(block.carried)
        errors = np.frombuffer(block.totals).reshape(-1, len(labels)) - labels
        return np.append(len(labels), np.square(errors).sum(axis=1))

    sums_df = BranchScorer(
        *_prepare_tree_growth(rows, rule, rule.cut.trees, bootstrap), models
    ).sums(spark, held_out, folder)
    row_count, *totals = sums_df.rdd.map(sum_squared_errors).sum().tolist()
    return {name: total / row_count for name, total in zip(models, totals)}


def _prepare_tree_growth(
    rows: TrainRows, rule: TreeConfig, tree_count: int, bootstrap: bool
) -> tuple[Trunks, Callable, BranchBuilder]:
    """Grow the trunks and return them with callbacks to get a wave's training rows and to grow a bundle from them."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    poisson_lookup = (
        np.searchsorted(poisson_cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
        if bootstrap
        else None
    )

    def compute_sample_weights(tree_id: int, keys: np.ndarray) -> np.ndarray:
        return (
            poisson_lookup.take(hash_keys(keys, tree_id) >> 16)
            if bootstrap
            else np.ones(len(keys), np.uint8)
        )

    targets = TreeTargets(
        compute_sample_weights, lambda tree_id, block, indices, codes: block[1][indices]
    )
    max_task_rows = max_rows_per_task(rows.bins)
    run, trees, keys = partial(splits_on_spark, rows.blocks, targets, rows.bins), {}, {}
    batch_size = max(
        TRUNKS_AT_ONCE,
        MAX_IN_MEMORY_CELLS
        // (rows.bins.cell_count * (rows.size // max_task_rows + 1)),
    )
    for tree_ids in batched(range(tree_count), batch_size):
        batch_trees, batch_keys = grow_trunks(
            run, dict.fromkeys(tree_ids, rule), rows.bins, rows.size, max_task_rows
        )
        trees, keys = trees | batch_trees, keys | batch_keys
    bundle_rows = max_task_rows // 2
    wave_bundles = math.ceil(max_rows_per_wave(rows.bins, rows.size) / max_task_rows)
    trunks = Trunks(list(trees.values()), rows.bins, bundle_rows, wave_bundles)
    is_open = (trunks.roots.may_split(rule) | (trunks.roots.depth == 0)) & (
        trunks.roots.size <= max_task_rows
    )

    def get_wave_rows(wave_index: int) -> RDD:
        return rows.blocks.mapPartitionsWithIndex(
            partial(
                _route_training_rows, trunks, is_open, targets, trunks.waves[wave_index]
            )
        )

    return (
        trunks,
        get_wave_rows,
        partial(_grow_bundle, trunks, trunks.at_leaves(list(keys.values())), rule),
    )


class _TrunkBuilder:
    """Builds a trunk level by level, splitting nodes with more than ``row_threshold`` rows."""

    def __init__(self, number: int, size: int, row_threshold: int, rule: TreeConfig):
        self.tree = Sprouts.of(tree=[number], size=size)
        self._above = row_threshold
        self.rule = rule
        self.keys = hash_keys(np.array([number], np.uint32), rule.seed)
        self.waiting = np.flatnonzero([size > row_threshold])
        self._first, self._of_parents = 0, None

    def count(self, fits_in_memory: bool) -> HistogramRequest:
        """Build the request for the next pass, covering only the smaller siblings when parent histograms are known."""
        if not fits_in_memory:
            return HistogramRequest(
                self.tree, self.waiting, self.rule, self.keys[self.waiting]
            )
        if self._of_parents is not None:
            nodes = self.waiting - self._first
            sizes = self.tree.size[self._first :]
            sums = abs(sizes * self.tree.value[self._first :])
            smaller = smaller_children(sizes, np.unique(nodes // 2))
            if (sums[smaller] <= _SIBLING_RATIO * sums[smaller ^ 1]).all():
                return HistogramRequest(self.tree, self._first + smaller, self.rule)
            self._of_parents = None
        return HistogramRequest(self.tree, self.waiting, self.rule)

    def completed(self, aggregated_nodes: np.ndarray, hist: np.ndarray) -> np.ndarray:
        """Return histograms for all pending nodes, using subtraction for those that were not aggregated."""
        if self._of_parents is None:
            return hist
        pairs = (self.waiting - self._first) // 2
        pair_positions = np.unique(pairs, return_inverse=True)[1]
        hist = hist.take(pair_positions, axis=1)
        is_larger = self.waiting != aggregated_nodes[pair_positions]
        hist[:, is_larger] = self._of_parents[:, pairs[is_larger]] - hist[:, is_larger]
        return hist

    def split(self, best_splits: np.ndarray, hist: np.ndarray | None = None) -> None:
        # A root's sample size is not known until now and may be too small to split.
        best_splits[2, best_splits[0] < self.rule.cut.smallest_split] = -1
        children = self.tree.children(self.waiting, best_splits)
        is_split = best_splits[2] >= 0
        self._first, self._of_parents = len(self.keys), (
            None if hist is None else hist[:, is_split]
        )
        self.tree = Sprouts.joined([self.tree, children])
        self.keys = np.append(
            self.keys, derive_child_keys(self.keys[self.waiting[is_split]])
        )
        self.waiting = self._first + np.flatnonzero(
            children.may_split(self.rule) & (children.size > self._above)
        )


def grow_trunks(
    run: Callable[[LevelRequests], Mapping[int, np.ndarray]],
    rules: Mapping[int, TreeConfig],
    bins: FeatureBins,
    size: int,
    row_threshold: int = 0,
) -> tuple[dict[int, Sprouts], dict[int, np.ndarray]]:
    """Grow one tree per config, splitting nodes above ``row_threshold`` rows. Return the trees and their node keys."""
    builders = {
        tree_id: _TrunkBuilder(tree_id, size, row_threshold, rule)
        for tree_id, rule in rules.items()
    }
    finders = {rule: SplitFinder(bins, rule) for rule in set(rules.values())}
    while active_builders := {
        tree_id: builder
        for tree_id, builder in builders.items()
        if len(builder.waiting)
    }:
        fits_in_memory = is_holdable(
            sum(len(builder.waiting) for builder in active_builders.values()), bins
        )
        level = {
            tree_id: builder.count(fits_in_memory)
            for tree_id, builder in active_builders.items()
        }
        for tree_id, result in run(level).items():
            builder = builders[tree_id]
            if fits_in_memory:
                hist = builder.completed(level[tree_id].nodes, result)
                builder.split(
                    finders[builder.rule].best(hist, builder.keys[builder.waiting]),
                    hist,
                )
            else:
                builder.split(result)
    return {i: builder.tree for i, builder in builders.items()}, {
        i: builder.keys for i, builder in builders.items()
    }


def splits_on_spark(
    blocks: RDD, targets: TreeTargets, bins: FeatureBins, level: LevelRequests
) -> dict[int, np.ndarray]:
    """Compute the histograms or splits requested for a level in one pass over the blocks."""
    parts = blocks.mapPartitionsWithIndex(
        partial(_compute_partition_histograms, targets, bins, level)
    )
    total_cells = (
        sum(len(request.nodes) for request in level.values())
        * bins.cell_count
        * blocks.getNumPartitions()
    )
    if total_cells <= DRIVER_CELLS:
        return dict(
            _merge_histograms(
                bins, level, sorted(parts.collect(), key=lambda part: part[0])
            )
        )
    merged_rdd = repartition_and_sort(parts, len(level)).mapPartitions(
        partial(_merge_histograms, bins, level)
    )
    results = merged_rdd.collectAsMap()
    merged_rdd.cleanShuffleDependencies(blocking=True)
    return results


def splits_in_task(
    blocks: Sequence[tuple],
    targets: TreeTargets,
    bins: FeatureBins,
    level: LevelRequests,
) -> dict[int, np.ndarray]:
    """Run the equivalent of :func:`splits_on_spark` on a single task's in-memory blocks."""
    return dict(
        _merge_histograms(
            bins, level, _compute_partition_histograms(targets, bins, level, 0, blocks)
        )
    )


def _compute_partition_histograms(
    targets: TreeTargets,
    bins: FeatureBins,
    level: LevelRequests,
    partition: int,
    blocks: Iterable[tuple],
) -> list[tuple]:
    histograms = {}
    for block in blocks:
        router = RowRouter(block[0], bins)
        for tree_id, request in level.items():
            if len(request.tree.column) == 1 and request.keys is None:
                # Most rows contribute to the root, so giving the rest zero weight is faster than filtering them out.
                rows = slice(None)
                codes = block[0]
                weights = targets.weights(tree_id, block[2])
                node_indices = np.zeros(len(weights), np.uint8)
            else:
                node_positions = router.places(request.tree, request.nodes)
                rows = np.flatnonzero(node_positions > 0)
                weights = targets.weights(tree_id, block[2].take(rows))
                sampled = np.flatnonzero(weights > 0)
                rows = rows.take(sampled)
                weights = weights.take(sampled)
                codes = block[0].take(rows, axis=1)
                node_indices = node_positions.take(rows).astype(np.intp) - 1
            labels = targets.labels(tree_id, block, rows, codes)
            if request.keys is None:
                hist = histogram(
                    codes,
                    weights,
                    weights * labels,
                    node_indices,
                    len(request.nodes),
                    bins,
                )
                histograms[tree_id] = histograms.get(tree_id, 0) + hist
            else:
                hist = list(tallies(codes, labels, weights, node_indices, bins))
                histograms[tree_id] = (
                    merged([histograms[tree_id], hist])
                    if tree_id in histograms
                    else hist
                )
    return [((tree_id, partition), hist) for tree_id, hist in histograms.items()]


def _merge_histograms(
    bins: FeatureBins, level: LevelRequests, parts: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    for tree_id, group in groupby(parts, lambda part: part[0][0]):
        request = level[tree_id]
        histograms = (hist for _, hist in group)
        yield tree_id, (
            sum(histograms)
            if request.keys is None
            else find_best_splits(merged(histograms), request.keys, bins, request.rule)
        )


def _route_training_rows(
    trunks: Trunks,
    is_open: np.ndarray,
    targets: TreeTargets,
    wave: range,
    partition: int,
    blocks: Iterable[tuple],
) -> Iterator[tuple]:
    if partition == 0:
        # Emit a placeholder per bundle so that bundles with no rows still output their roots.
        yield from (((bundle, MATERIAL), None) for bundle in wave)
    for codes, labels, keys in blocks:
        for tree_id, bundle, rows, branches in trunks.dealt(codes, wave):
            weights = targets.weights(tree_id, keys.take(rows))
            selected = np.flatnonzero(is_open.take(branches) & (weights > 0))
            rows = rows.take(selected)
            root_indices = branches.take(selected) - trunks.branches_of(bundle).start
            columns = (
                codes.take(rows, axis=1),
                labels.take(rows),
                weights.take(selected),
                root_indices,
            )
            yield (bundle, MATERIAL, tree_id, int(keys[0])), columns


def _grow_bundle(
    trunks: Trunks,
    keys: np.ndarray,
    rule: TreeConfig,
    bundle: int,
    parts: Iterable[tuple | None],
) -> Sprouts:
    branch_slice = trunks.branches_of(bundle)
    roots = Sprouts.of(
        **{name: values[branch_slice] for name, values in vars(trunks.roots).items()}
    )
    rows = [np.hstack(arrays) for arrays in zip(*filter(None, parts))]
    return (
        grow_branches(roots, keys[branch_slice], rows, trunks.bins, rule)
        if rows
        else roots
    )
