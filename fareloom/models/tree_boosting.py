"""Gradient boosting on Spark. Several models train in lockstep, sharing one pass over the data per tree level."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel

from fareloom.models.tree_branches import assemble_trees, repartition_and_sort
from fareloom.models.tree_growth import (
    TreeTargets,
    grow_trunks,
    splits_in_task,
    splits_on_spark,
    max_rows_per_task,
)
from fareloom.models.tree_nodes import TreeNodes
from fareloom.models.tree_rows import FeatureBins, TrainRows
from fareloom.models.tree_splits import RowRouter, TreeConfig, Sprouts, hash_keys

# Intervals, in rounds, for applying new trees to the cached residuals and for checkpointing to truncate their lineage.
ROUNDS_PER_UPDATE, ROUNDS_PER_CHECKPOINT = 8, 200
# Training makes hundreds of passes, and below this many rows per task, startup takes longer than the aggregation.
ROWS_PER_TASK = 500_000


class BoostingConfig(NamedTuple):
    """Settings for one boosted model: the tree config, per-tree weights and row subsampling rate."""

    rule: TreeConfig
    weights: Sequence[float]
    share: float


def fit_boosted_trees(
    rows: TrainRows, fits: Sequence[BoostingConfig]
) -> list[TreeNodes]:
    """Train one ensemble per config. The first tree fits the labels; later trees fit the squared error gradient."""
    if not all(
        0 < rate <= 1 for config in fits for rate in (config.share, *config.weights)
    ):
        raise ValueError(
            "The subsample must be above 0 and at most 1, and the learning rate above 0 and at most 2"
        )
    if rows.size > max_rows_per_task(rows.bins):
        return _boost_distributed(rows, fits)
    # Data that fits in a single task does not justify a Spark job per level, so train each model in its own task.
    replicated = rows.blocks.flatMap(
        lambda block: [
            ((model_id, int(block[2][0])), block) for model_id in range(len(fits))
        ]
    )
    trained = repartition_and_sort(replicated, len(fits)).mapPartitions(
        partial(_boost_in_task, fits, rows.bins, rows.size)
    )
    return [
        TreeNodes(**columns) for _, columns in sorted(trained.collectAsMap().items())
    ]


def _boost_distributed(
    rows: TrainRows, fits: Sequence[BoostingConfig]
) -> list[TreeNodes]:
    trees = [[] for _ in fits]
    bins = rows.bins
    round_count = max(len(config.weights) for config in fits)
    blocks = rows.blocks.coalesce(max(2, math.ceil(rows.size / ROWS_PER_TASK))).map(
        partial(_init_block_residuals, len(fits))
    )
    for start_round in range(0, round_count, ROUNDS_PER_UPDATE):
        pending_trees = {model_id: [] for model_id in range(len(fits))}
        for round_index in range(
            start_round, min(start_round + ROUNDS_PER_UPDATE, round_count)
        ):
            _run_boosting_round(
                partial(splits_on_spark, blocks),
                fits,
                bins,
                rows.size,
                round_index,
                pending_trees,
            )
        for model_id, new_trees in pending_trees.items():
            trees[model_id] += new_trees
        if round_index + 1 < round_count:
            previous_blocks = blocks
            blocks = blocks.map(
                partial(_update_block_residuals, fits, bins, pending_trees)
            )
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if (round_index + 1) % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            blocks.count()
            previous_blocks.unpersist()
    blocks.unpersist()
    return [assemble_trees(model_trees, [], bins) for model_trees in trees]


def _boost_in_task(
    fits: Sequence[BoostingConfig], bins: FeatureBins, size: int, parts: Iterable[tuple]
) -> Iterator[tuple]:
    for model_id, group in groupby(parts, lambda part: part[0][0]):
        config, trees, blocks = (
            fits[model_id],
            [],
            [_init_block_residuals(1, block) for _, block in group],
        )
        for round_index in range(len(config.weights)):
            pending_trees = {0: []}
            _run_boosting_round(
                partial(splits_in_task, blocks),
                [config],
                bins,
                size,
                round_index,
                pending_trees,
            )
            trees, blocks = trees + pending_trees[0], [
                _update_block_residuals([config], bins, pending_trees, block)
                for block in blocks
            ]
        yield model_id, vars(assemble_trees(trees, [], bins))


def _run_boosting_round(
    split_fn: Callable,
    fits: Sequence[BoostingConfig],
    bins: FeatureBins,
    size: int,
    round_index: int,
    newest: dict[int, list[Sprouts]],
) -> None:
    """Append one tree per unfinished model to ``newest``, which holds the trees not yet applied to the residuals."""

    def compute_sample_weights(model_id: int, keys: np.ndarray) -> np.ndarray:
        return (
            hash_keys(keys, round_index)
            <= np.uint32(fits[model_id].share * (2**32 - 1))
        ).view(np.uint8)

    def compute_targets(
        model_id: int, block: tuple, rows: np.ndarray | slice, codes: np.ndarray
    ) -> np.ndarray:
        residuals = _compute_residuals(
            fits[model_id], bins, newest[model_id], codes, block[1][model_id][rows]
        )
        return 2 * residuals if round_index else residuals

    tree_configs = {
        model_id: config.rule
        for model_id, config in enumerate(fits)
        if round_index < len(config.weights)
    }
    for model_id, tree in grow_trunks(
        partial(split_fn, TreeTargets(compute_sample_weights, compute_targets), bins),
        tree_configs,
        bins,
        size,
    )[0].items():
        tree.tree[:] = round_index
        newest[model_id].append(tree)


def _init_block_residuals(fit_count: int, block: tuple) -> tuple:
    """Return the block with its labels replaced by each model's initial residuals."""
    codes, labels, keys = block
    return codes, [labels] * fit_count, keys


def _update_block_residuals(
    fits: Sequence[BoostingConfig],
    bins: FeatureBins,
    newest: Mapping[int, Sequence[Sprouts]],
    block: tuple,
) -> tuple:
    codes, residuals, keys = block
    return (
        codes,
        [
            _compute_residuals(fits[i], bins, trees, codes, residuals[i])
            for i, trees in newest.items()
        ],
        keys,
    )


def _compute_residuals(
    config: BoostingConfig,
    bins: FeatureBins,
    trees: Sequence[Sprouts],
    codes: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    router = RowRouter(codes, bins)
    for tree in trees:
        residuals = residuals - (
            config.weights[tree.tree[0]] * tree.value[tree.column < 0]
        ).take(router.leaf_numbers(tree))
    return residuals
