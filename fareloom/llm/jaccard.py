"""Near-duplicate detection using an exact Jaccard self-join of word shingles over prefix trees.

``shingles`` orders the sets, ``tiles`` partitions them, and each task joins its tiles in a ``PrefixTree``. Tiles emit
link counts and spanning stars instead of all matching pairs, so the output shuffle does not grow with the pair count.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareloom.llm.components import connected_components
from fareloom.llm.prefix_tree import OrderedSet, PrefixTree, is_similar
from fareloom.llm.shingles import build_ordered_sets
from fareloom.llm.tiles import (
    build_exhaustive_tiles,
    build_sampled_tiles,
    build_residual_tiles,
    assign_sets_to_trees,
)
from fareloom.operators.joins import join_lookup
from fareloom.sources.scratch import checkpoint, checkpoint_with_stats

_LINKS = pa.schema(
    {
        "set_key": pa.binary(),
        "node": pa.int64(),
        "other": pa.int64(),
        "n_links": pa.int64(),
    }
)


class _TileMember(NamedTuple):
    tree: int
    tile: int
    set_key: bytes
    node: int
    copies: int
    is_stored: bool
    is_probing: bool
    anchors: list[int]
    content: OrderedSet


def jaccard_join(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected
    component. ``count_links`` adds ``n_links``, which requires comparing all pairs within each near-duplicate cluster.
    ASCII letters are lower-cased, and shingles are compared by 64-bit hash.

    A text with fewer than ``width`` words has one shingle. Null texts and texts with no words have none and never
    match. Texts are not truncated, and the threshold is inclusive. Rows with a null id are dropped. Repeated rows are
    treated like any other duplicate, and rows with the same id share a component. Other columns are ignored.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            f"Expected a positive width and a similarity in (0, 1], got {width} and {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    sets = checkpoint(_with_set_keys(build_ordered_sets(valid_docs, width), threshold))
    candidates = sets.where(F.col("set_key").isNotNull())
    distinct_sets = checkpoint(
        candidates.groupBy(
            "set_key", "n_shingles", "n_shared", "tokens", "weights"
        ).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    tree_assignments = checkpoint(assign_sets_to_trees(distinct_sets, threshold))
    # Sets with the same key may overlap too little to match each other, yet both still match a smaller set.
    matches_within_group = is_similar(
        F.col("n_shared"), F.col("n_shingles"), F.col("n_shingles"), threshold
    )
    set_groups = distinct_sets.select(
        "set_key",
        "node",
        F.when(matches_within_group, F.col("copies") - 1).otherwise(0).alias("n_links"),
    )
    if count_links:
        links = _links(
            distinct_sets, build_exhaustive_tiles(tree_assignments), threshold
        )
        set_groups = (
            set_groups.union(links.drop("other"))
            .groupBy("set_key", "node")
            .agg(F.sum("n_links").alias("n_links"))
        )
    else:
        links = _find_spanning_edges(distinct_sets, tree_assignments, threshold)
    labelled_groups = join_lookup(
        set_groups, connected_components(links), ["node"], "left"
    ).where("least is not null or n_links > 0")

    labelled_docs = join_lookup(
        candidates.select("doc_id", "n_shingles", "set_key"),
        checkpoint_with_stats(labelled_groups),
        ["set_key"],
        "left",
    )
    singletons = sets.where(F.col("set_key").isNull()).select("doc_id", "n_shingles")
    result = labelled_docs.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, node, doc_id) as component_id",
        "coalesce(n_links, 0L) as n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the documents with the minimum id in their component, plus those with a null id, preserving all columns."""
    duplicates = (
        jaccard_join(docs, width, similarity)
        .where("doc_id != component_id")
        .drop("n_shingles")
    )
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return (
        join_lookup(keyed_docs, checkpoint_with_stats(duplicates), ["doc_id"], "left")
        .where("component_id is null")
        .select("row.*")
    )


def _with_set_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign one ``set_key`` to sets with the same size and tokens, since they overlap any other set equally.

    Sets with too few shared shingles to match anything get a null key, tokens and weights.
    """
    sets = sets.withColumn(
        "n_shared",
        F.aggregate("weights", F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )
    n_shared = F.col("n_shared")
    can_link = (n_shared > 0) & is_similar(
        n_shared, n_shared, F.col("n_shingles"), threshold
    )
    key = F.unhex(F.sha2(F.to_json(F.struct("n_shingles", "tokens", "weights")), 256))
    candidate_columns = {
        "set_key": key,
        "tokens": F.col("tokens"),
        "weights": F.col("weights"),
    }
    return sets.withColumns(
        {name: F.when(can_link, value) for name, value in candidate_columns.items()}
    )


def _find_spanning_edges(
    twins: DataFrame, tree_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find enough edges to recover the full graph's components, at a cost linear in the near-duplicate cluster size."""
    tiles, oversized = build_sampled_tiles(tree_assignments)
    links = _links(twins, tiles, threshold)
    if oversized is None:
        return links
    partial_components = connected_components(links)
    return (
        _links(twins, build_residual_tiles(oversized, partial_components), threshold)
        .select("node", "other")
        .union(partial_components.frame)
    )


def _links(twins: DataFrame, tiles: DataFrame, threshold: Fraction) -> DataFrame:
    members = tiles.join(twins.drop("node"), "set_key").select(
        *_TileMember._fields[:-1], "n_shingles", "tokens", "weights"
    )
    sorted_members = members.repartition("tree", "tile").sortWithinPartitions(
        "tree", "tile", "n_shingles", "set_key"
    )
    return checkpoint(
        sorted_members.mapInArrow(
            partial(_join_tiles, threshold=threshold), from_arrow_schema(_LINKS)
        )
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(
        _iter_tile_members(batches), key=lambda member: (member.tree, member.tile)
    )
    links = (
        link for _, members in tiles for link in _join_tile(list(members), threshold)
    )
    for rows in batched(links, 10_000):
        yield pa.RecordBatch.from_pylist(rows, _LINKS)


def _iter_tile_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
    for batch in batches:
        *fields, sizes, tokens, weights = batch.columns
        ordered_sets = (
            OrderedSet(
                size, row_tokens.values.to_numpy(), row_weights.values.to_numpy()
            )
            for size, row_tokens, row_weights in zip(sizes.to_pylist(), tokens, weights)
        )
        yield from map(
            _TileMember, *(column.to_pylist() for column in fields), ordered_sets
        )


def _join_tile(members: list[_TileMember], threshold: Fraction) -> Iterator[dict]:
    """Yield each matched member with its linked document count and minimum reachable node id within this tile."""
    stored_indices = [idx for idx, member in enumerate(members) if member.is_stored]
    if not stored_indices:
        return
    tree = PrefixTree([member.content for member in members], stored_indices)
    probe_indices = np.flatnonzero([member.is_probing for member in members])
    anchors = np.concatenate([members[idx].anchors for idx in stored_indices])
    copies = np.array([member.copies for member in members])
    component_ids = np.array([member.node for member in members])
    n_links = np.zeros(len(members), np.int64)
    for idx, match_indices in tree.matches(probe_indices, anchors, threshold):
        n_links[idx] += copies[match_indices].sum()
        n_links[match_indices] += copies[idx]
        ids_to_merge = np.unique(component_ids[np.append(match_indices, idx)])
        for old_id in ids_to_merge[1:]:
            component_ids[component_ids == old_id] = ids_to_merge[0]
    for member, component_id, count in zip(
        members, component_ids.tolist(), n_links.tolist()
    ):
        if count:
            yield {
                "set_key": member.set_key,
                "node": member.node,
                "other": component_id,
                "n_links": count,
            }
