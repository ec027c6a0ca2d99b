"""A prefix tree over ordered, weighted sets that supports batched Jaccard similarity probes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Probes are batched so that each token-by-probe weight table has at most this many cells.
TABLE_CELLS = 4_000_000

Match = tuple[int, np.ndarray]


class OrderedSet(NamedTuple):
    """Ascending ``tokens`` and their ``weights``. ``size`` also includes elements unique to this set."""

    size: int
    tokens: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    """A radix tree node. ``edge`` holds the run of tokens shared by all sets in its subtree."""

    edge: np.ndarray
    smallest: int
    most_left: int = 0
    children: dict[int, _Node] = field(default_factory=dict)
    ends: list[int] = field(default_factory=list)


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check for Jaccard similarity >= ``threshold`` using integer arithmetic. Accepts scalars, arrays or columns."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= (size + other_size) * threshold.numerator
    )


class PrefixTree:
    """An index over the sets at ``stored_indices`` (ascending) in ``sets``, which must be sorted by size."""

    def __init__(
        self, sets: Sequence[OrderedSet], stored_indices: Sequence[int]
    ) -> None:
        self._sets = sets
        self._sizes = np.array([ordered_set.size for ordered_set in sets])
        self._tokens = np.unique(
            np.concatenate([sets[set_index].tokens for set_index in stored_indices])
        )
        self._root = _Node(self._tokens[:0], stored_indices[0])
        for set_index in stored_indices:
            self._insert(set_index)

    def matches(
        self, probes: np.ndarray, anchors: np.ndarray, threshold: Fraction
    ) -> Iterator[Match]:
        """Yield stored set indices, each with the similar higher-index probes whose first shared token is an anchor."""
        batch_size = max(1, TABLE_CELLS // len(self._tokens))
        is_anchor = np.isin(self._tokens, anchors)
        for start in range(0, len(probes), batch_size):
            yield from self._descend(
                probes[start : start + batch_size], is_anchor, threshold
            )

    def _insert(self, number: int) -> None:
        path = np.searchsorted(self._tokens, self._sets[number].tokens)
        suffix_weights = np.cumsum(self._sets[number].weights[::-1])[::-1]
        node, depth = self._root, 0
        while depth < len(path):
            node = node.children.setdefault(path[depth], _Node(path[depth:], number))
            segment = path[depth : depth + len(node.edge)]
            mismatches = np.flatnonzero(segment != node.edge[: len(segment)])
            prefix_len = mismatches[0] if len(mismatches) else len(segment)
            if prefix_len < len(node.edge):
                prefix_weight = (
                    self._sets[number].weights[depth : depth + prefix_len].sum()
                )
                child = _Node(
                    node.edge[prefix_len:],
                    node.smallest,
                    node.most_left - prefix_weight,
                    node.children,
                    node.ends,
                )
                node.edge, node.children, node.ends = (
                    node.edge[:prefix_len],
                    {child.edge[0]: child},
                    [],
                )
            node.most_left = max(node.most_left, suffix_weights[depth])
            depth += prefix_len
        node.ends.append(number)

    def _descend(
        self, probes: np.ndarray, is_anchor: np.ndarray, threshold: Fraction
    ) -> Iterator[Match]:
        """Traverse the tree with a batch of probes, computing each edge's overlap once for its whole subtree.

        A subtree is pruned for a probe if the maximum possible overlap cannot reach the threshold against the
        subtree's smallest set. Further overlap is bounded by both the probe's remaining weight and the largest
        remaining weight of any set in the subtree.
        """
        weight_table = self._weight_table(probes)
        suffix_weights = np.cumsum(weight_table[::-1], axis=0)[::-1]
        sizes = self._sizes[probes]
        all_active = np.arange(len(probes))
        zero_overlap = np.zeros(len(probes), np.int64)
        stack = [
            (child, all_active, zero_overlap) for child in self._root.children.values()
        ]
        while stack:
            node, active, overlap = stack.pop()
            max_overlap = overlap + np.minimum(
                suffix_weights[node.edge[0], active], node.most_left
            )
            is_candidate = is_similar(
                max_overlap, sizes[active], self._sizes[node.smallest], threshold
            )
            is_candidate &= probes[active] > node.smallest
            if (unmatched := is_candidate & (overlap == 0)).any():
                has_token = weight_table[node.edge][:, active[unmatched]] > 0
                is_candidate[unmatched] = is_anchor[
                    node.edge[has_token.argmax(axis=0)]
                ] | ~has_token.any(axis=0)
            if not is_candidate.any():
                continue
            active = active[is_candidate]
            overlap = (
                overlap[is_candidate]
                + weight_table[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            for set_index in node.ends:
                is_match = is_similar(
                    overlap, sizes[active], self._sizes[set_index], threshold
                ) & (probes[active] > set_index)
                if is_match.any():
                    yield set_index, probes[active[is_match]]
            stack.extend((child, active, overlap) for child in node.children.values())

    def _weight_table(self, probes: np.ndarray) -> np.ndarray:
        """Build a matrix of tree tokens by probes, holding the token's weight if the probe contains it, else 0."""
        weight_table = np.zeros((len(self._tokens), len(probes)), np.int32)
        for column, set_index in enumerate(probes):
            _, tokens, weights = self._sets[set_index]
            rows = np.searchsorted(self._tokens, tokens)
            in_tree = self._tokens.take(rows, mode="clip") == tokens
            weight_table[rows[in_tree], column] = weights[in_tree]
        return weight_table
