"""Assign sets to prefix trees, and partition oversized trees into tiles of bounded size.

Prefix filtering: two similar sets must share one of their rarest few tokens, called *anchors*. Anchors that occur in
mostly the same sets share a tree, so each set is replicated to few trees. A pair is compared only in the tree of its
first common token.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.columns import prefix_scan
from fareloom.llm.prefix_tree import is_similar
from fareloom.operators.joins import join_lookup
from fareloom.sources.scratch import SizedCheckpoint, checkpoint_with_stats

# Small blocks balance load well. Once a tree would need too many, use larger blocks to limit replication.
SETS_PER_SMALL_BLOCK, SMALL_BLOCKS = 64, 32
SETS_PER_BLOCK, TOKENS_PER_BLOCK = 2048, 2_000_000


def assign_sets_to_trees(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and assigned ``tree``, with the set's ``anchors`` and ``is_stored`` flag for that tree.

    A set probes at tokens whose suffix weight is high enough to match a subset of itself. It is stored, as the smaller
    set of a pair, only where the suffix weight is high enough to match a set of equal size. An anchor's tree id is the
    MinHash of its sets, so the more two anchors' sets overlap, the more likely they are to share a tree.
    """
    set_size = F.col("n_shingles")
    suffix_weights = F.reverse(prefix_scan(F.reverse("weights"), lambda a, b: a + b))
    prefix = F.filter(
        suffix_weights,
        lambda weight: is_similar(weight.cast("bigint"), weight, set_size, threshold),
    )
    set_anchors = sets.select(
        "*", F.posexplode_outer(prefix).alias("position", "left")
    ).select(
        "set_key",
        "node",
        F.size("tokens").alias("n_tokens"),
        F.get("tokens", "position").alias("anchor"),
        is_similar(F.col("left").cast("bigint"), set_size, set_size, threshold).alias(
            "is_stored"
        ),
    )
    anchor_stats = set_anchors.groupBy("anchor").agg(
        F.count("*").alias("members"),
        F.bool_or("is_stored").alias("stores"),
        F.min(F.xxhash64("set_key")).alias("tree"),
    )
    candidate_anchors = checkpoint_with_stats(
        anchor_stats.where("members > 1 and stores").drop("stores")
    )
    by_set_and_tree = join_lookup(
        set_anchors, candidate_anchors, ["anchor"], weight="members"
    ).groupBy("set_key", "node", "n_tokens", "tree")
    return by_set_and_tree.agg(
        F.collect_list("anchor").alias("anchors"),
        F.bool_or("is_stored").alias("is_stored"),
    )


def build_exhaustive_tiles(assignments: DataFrame) -> DataFrame:
    """Build tiles that pair each stored set with every set in its tree exactly once, as required for counting edges."""
    role_columns = {"is_stored": F.col("in_row"), "is_probing": F.col("in_column")}
    return _assign_grid_tiles(assignments, F.col("is_stored")).withColumns(role_columns)


def build_sampled_tiles(assignments: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return tiles from two random partitionings of each tree, and the assignments of multi-tile trees (or None).

    This compares only a small fraction of an oversized tree's pairs, but enough to connect almost all members of a
    near-duplicate cluster.
    """
    tree_sizes = assignments.groupBy("tree").agg(
        F.count("*").alias("members"), _block_count(F.lit(True)).alias("blocks")
    )
    tree_stats = checkpoint_with_stats(
        tree_sizes, crowded=F.count_if(F.col("blocks") > 1)
    )
    with_tree_stats = join_lookup(assignments, tree_stats, ["tree"], weight="members")
    num_blocks = F.col("blocks")
    tile_ids = F.array(
        *(
            F.pmod(F.xxhash64("set_key", F.lit(salt)), num_blocks) + salt * num_blocks
            for salt in range(2)
        )
    )
    tiled = with_tree_stats.withColumn(
        "tile",
        F.explode(F.when(num_blocks > 1, tile_ids).otherwise(F.slice(tile_ids, 1, 1))),
    )
    oversized = (
        with_tree_stats.where(num_blocks > 1).select(assignments.columns)
        if tree_stats.figures["crowded"]
        else None
    )
    return tiled.withColumn("is_probing", F.lit(True)), oversized


def build_residual_tiles(
    assignments: DataFrame, components: SizedCheckpoint
) -> DataFrame:
    """Build tiles that pair each set outside its tree's current largest component with every set in that tree.

    All other pairs are already connected, so these tiles cover every edge that could still change a component.
    """
    with_component = join_lookup(assignments, components, ["node"], "left").withColumn(
        "least", F.coalesce("least", "node")
    )
    component_sizes = with_component.groupBy("tree", "least").count().groupBy("tree")
    largest = component_sizes.agg(
        F.max(F.struct("count", "least"))["least"].alias("largest"),
        F.sum("count").alias("count"),
    )
    with_largest = join_lookup(
        with_component, checkpoint_with_stats(largest), ["tree"], weight="count"
    )
    return _assign_grid_tiles(
        with_largest, F.col("least") != F.col("largest")
    ).withColumn("is_probing", F.lit(True))


def _block_count(condition: Column) -> Column:
    num_sets = F.count_if(condition)
    num_tokens = F.sum(F.when(condition, F.col("n_tokens")))
    num_small_blocks = F.least(num_sets / SETS_PER_SMALL_BLOCK, F.lit(SMALL_BLOCKS))
    return F.ceil(
        F.greatest(
            num_small_blocks, num_sets / SETS_PER_BLOCK, num_tokens / TOKENS_PER_BLOCK
        )
    )


def _assign_grid_tiles(assignments: DataFrame, has_row: Column) -> DataFrame:
    """Hash each set to a grid column in its tree, plus a row if ``has_row``, and replicate it to all their tiles."""
    grid_shapes = assignments.groupBy("tree").agg(
        F.count("*").alias("members"),
        _block_count(has_row).alias("rows"),
        _block_count(F.lit(True)).alias("columns"),
    )
    with_grid_shape = join_lookup(
        assignments,
        checkpoint_with_stats(grid_shapes.where("rows > 0")),
        ["tree"],
        weight="members",
    )
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    row = F.pmod(F.xxhash64("set_key"), num_rows)
    column = F.pmod(F.xxhash64("set_key"), num_columns)
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiled = with_grid_shape.withColumn(
        "tile",
        F.explode(
            F.when(has_row, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    return tiled.withColumns(
        {
            "in_row": has_row & (F.expr("tile div columns") == row),
            "in_column": F.col("tile") % num_columns == column,
        }
    )
