"""Fitted trees stored as one node table, which can be pruned to any smaller model without refitting or reloading."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from fareloom.models.encoding import Encoding

# Depth limit used when max_depth is not set.
MAX_TREE_DEPTH = 30


class StoppingCriteria(NamedTuple):
    """Limits on tree growth. A split never depends on later splits, so stopping early is equivalent to pruning."""

    trees: int | None = None
    depth: int = MAX_TREE_DEPTH
    smallest_split: int = 0

    @classmethod
    def of(cls, params: Mapping[str, Any]) -> StoppingCriteria:
        return cls(
            params.get("n_estimators"),
            params.get("max_depth") or MAX_TREE_DEPTH,
            params.get("min_samples_split", 0),
        )


@dataclass(frozen=True)
class TreeNodes:
    """Parallel arrays with one entry per node, ordered by tree.

    A row goes to the left child ``low`` if its ``feature`` is at most ``threshold``, and otherwise to the right child
    ``high``; both are -1 for a leaf. ``size`` is the node's training row count, and ``gain`` is the reduction in
    squared error from its split.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    size: np.ndarray
    gain: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.searchsorted(
            self.tree, np.arange(self.tree[-1] + 1, dtype=self.tree.dtype)
        )

    def within(self, criteria: StoppingCriteria) -> TreeNodes:
        """Return the nodes that remain after pruning to the stopping criteria."""
        is_retained, is_split = np.zeros((2, len(self.tree)), bool)
        level = self.roots[: criteria.trees]
        for depth in range(criteria.depth + 1):
            is_retained[level] = True
            level = level[self._splits(level, criteria) & (depth < criteria.depth)]
            is_split[level] = True
            level = np.concatenate([self.low[level], self.high[level]])
        new_ids = np.cumsum(is_retained, dtype=np.int32) - 1
        children = {
            side: np.where(is_split, new_ids[getattr(self, side)], -1)
            for side in ("low", "high")
        }
        columns = vars(self) | children | {"gain": self.gain * is_split}
        return TreeNodes(
            **{name: values[is_retained] for name, values in columns.items()}
        )

    def outcomes(
        self, inputs: np.ndarray, feature_to_input: np.ndarray, numeric_count: int
    ) -> Iterator[np.ndarray]:
        """Yield each tree's predictions for ``inputs``, an array of shape (encoded inputs, rows).

        ``feature_to_input`` maps each feature index to its input index.
        """
        row_count = inputs.shape[1]
        roots = self.roots.tolist()

        @cache
        def goes_left(feature: int, threshold: float) -> np.ndarray:
            input_values = inputs[feature_to_input[feature]]
            return (
                (input_values if feature < numeric_count else input_values == feature)
                <= threshold
            ).view(np.uint8)

        for root, end in zip(roots, [*roots[1:], len(self.tree)]):
            if end - root > 2**8:
                yield self.value.take(
                    self._leaves(root, inputs, feature_to_input, numeric_count)
                )
                continue
            # In a small tree, comparing all rows at every node is faster than looking up each row's node.
            node_ids, columns = np.zeros(row_count, np.uint8), (
                self.feature,
                self.threshold,
                self.low,
                self.high,
            )
            for node, (feature, threshold, left, right) in enumerate(
                zip(*(column[root:end].tolist() for column in columns))
            ):
                if left >= 0:
                    offsets = goes_left(feature, threshold) * (
                        (left - right) % 2**8
                    ) + (right - root - node)
                    node_ids += (node_ids == node).view(np.uint8) * offsets
            yield self.value[root:end].take(node_ids)

    def _leaves(
        self,
        root: int,
        inputs: np.ndarray,
        feature_to_input: np.ndarray,
        numeric_count: int,
    ) -> np.ndarray:
        leaf_ids = np.full(inputs.shape[1], root)
        row_indices = np.arange(inputs.shape[1])
        node_ids = leaf_ids
        while len(active := np.flatnonzero(self.low.take(node_ids) >= 0)):
            row_indices = row_indices.take(active)
            node_ids = node_ids.take(active).astype(np.intp)
            features = self.feature.take(node_ids)
            input_values = inputs.take(
                feature_to_input.take(features) * inputs.shape[1] + row_indices
            )
            values = np.where(
                features < numeric_count, input_values, input_values == features
            )
            leaf_ids[row_indices] = node_ids = np.where(
                values <= self.threshold.take(node_ids),
                self.low.take(node_ids),
                self.high.take(node_ids),
            )
        return leaf_ids

    def _splits(self, node_ids: np.ndarray, criteria: StoppingCriteria) -> np.ndarray:
        return (self.low[node_ids] >= 0) & (
            self.size[node_ids] >= criteria.smallest_split
        )


def with_predictions(
    encoded_df: DataFrame,
    encoding: Encoding,
    nodes: TreeNodes,
    models: Mapping[str, tuple[StoppingCriteria, Sequence[float]]],
) -> DataFrame:
    """Add a prediction column per model in a single pass. Each model is a pair of stopping criteria and tree weights."""
    broadcast_nodes = encoded_df.sparkSession.sparkContext.broadcast(vars(nodes))
    numeric_columns = encoding.scaled_columns
    one_hot_inputs = encoding.one_hot_inputs
    columns = [*numeric_columns, *(entry.column for entry in one_hot_inputs)]
    widths = [1] * len(numeric_columns) + [
        entry.category_count for entry in one_hot_inputs
    ]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = TreeNodes(**broadcast_nodes.value)
        feature_to_input = np.repeat(np.arange(len(widths)), widths)
        pruned_trees = {
            criteria: trees.within(criteria) for criteria, _ in models.values()
        }
        for batch in batches:
            inputs = np.array(
                [batch[name].fill_null(-1).to_numpy() for name in columns]
            )
            for name, (criteria, weights) in models.items():
                tree_predictions = pruned_trees[criteria].outcomes(
                    inputs, feature_to_input, len(numeric_columns)
                )
                batch = batch.append_column(
                    name, pa.array(sum(map(np.multiply, weights, tree_predictions)))
                )
            yield batch

    return encoded_df.mapInArrow(
        predict,
        StructType(
            [*encoded_df.schema, *(StructField(n, DoubleType()) for n in models)]
        ),
    )
