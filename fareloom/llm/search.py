"""Exact top-k maximum inner product search (based on Li et al., "FEXIPRO", 2017).

Vectors are sorted by descending norm and split into blocks. Each query searches the first block to get a score
threshold, and is then shuffled only to blocks whose norms are large enough to reach it. Within a block, partial inner
products are computed over the leading coordinates of the SVD basis, and the Cauchy-Schwarz inequality bounds the
remainder. Exact integer products are computed only for pairs whose upper bound reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.literals import constant
from fareloom.llm.arrays import flatten, expand_group_indices
from fareloom.operators.ordering import with_row_number
from fareloom.sources.scratch import checkpoint

# Fraction of the vectors' total squared norm captured by the leading coordinates.
HEAD_ENERGY = 0.8
VECTORS_PER_STRIP = 256
# Maximum number of block norms each query is compared against to select its candidate blocks.
LENGTH_MARKS = 1024
# Bounds are widened by this fraction of the product of the norms, well above any floating-point rounding error.
_SLACK = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_HITS = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    vectors_per_block: int = 8192,
    queries_per_block: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` vectors, excluding its own id, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id,
    and a query returns fewer than ``k`` rows if there are too few vectors. Short and empty vectors are zero-padded.
    Rows are dropped if the id, the vector or any component is null, or if the norm is at least 2^31, where scores
    could overflow. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError(f"Expected at least one result per query, got {k}")
    ranked = with_row_number(
        _filter_valid_vectors(vectors), [F.desc("norm"), "vec_id"], "position", "bigint"
    )
    items = ranked.withColumn(
        "block", F.expr(f"(position - 1) div {vectors_per_block}")
    )
    num_items, width = items.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = math.ceil(num_items / vectors_per_block)
    valid_queries = checkpoint(
        _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    num_groups = max(1, math.ceil(valid_queries.count() / queries_per_block))
    search_tile = partial(
        _search_tile, k=k, basis=_compute_svd_basis(items, width or 1)
    )

    def search_blocks(block_queries: DataFrame, block_items: DataFrame) -> DataFrame:
        grouped = block_queries.withColumn(
            "group", F.pmod(F.xxhash64("query_id"), F.lit(num_groups)).cast("int")
        )
        replicated = block_items.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
        )
        return (
            grouped.groupBy("block", "group")
            .cogroup(replicated.groupBy("block", "group"))
            .applyInArrow(search_tile, _HITS)
        )

    initial_queries = valid_queries.withColumns(
        {"block": F.lit(0).cast("bigint"), "to_beat": F.lit(_NO_SCORE)}
    )
    hits = search_blocks(initial_queries, items.where("block = 0"))
    if num_blocks > 1:
        hits = checkpoint(hits)
        thresholds = hits.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("to_beat")
        )
        with_thresholds = valid_queries.join(thresholds, "query_id", "left").withColumn(
            "to_beat", F.coalesce("to_beat", F.lit(_NO_SCORE))
        )
        routed_queries = with_thresholds.withColumn(
            "block", F.explode(_candidate_blocks(items, num_blocks))
        )
        hits = hits.union(search_blocks(routed_queries, items.where("block > 0")))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(frame: DataFrame) -> DataFrame:
    typed = frame.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    deduplicated = (
        typed.where(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return deduplicated.withColumn("norm", norm).where(F.col("norm") < 2.0**31)


def _compute_svd_basis(items: DataFrame, width: int) -> np.ndarray:
    """Return the items' leading right singular vectors as columns, computed from the Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            rows = _to_matrix(batch["vector"], width).astype(float)
            partial_gram += rows.T @ rows
        cells = np.flatnonzero(partial_gram)
        yield pa.record_batch({"cell": cells, "total": partial_gram.flat[cells]})

    partial_sums = items.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, total double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    gram_matrix = np.zeros((width, width))
    gram_matrix.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    basis, energies, _ = np.linalg.svd(gram_matrix, hermitian=True)
    return basis[
        :, : np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum()) + 1
    ]


def _candidate_blocks(items: DataFrame, num_blocks: int) -> Column:
    """Return the blocks after the first whose maximum norm could reach the query's score threshold."""
    stride = math.ceil(num_blocks / LENGTH_MARKS)
    max_norms = (
        items.where("block > 0")
        .groupBy(F.expr(f"(block - 1) div {stride}"))
        .agg(F.max("norm"))
    )
    norm_bounds = constant(
        [norm * (1 + _SLACK) for _, norm in max_norms.collect()], "array<double>"
    )
    last_block = (
        F.size(
            F.filter(
                norm_bounds, lambda bound: bound * F.col("norm") >= F.col("to_beat")
            )
        ).cast("bigint")
        * stride
    )
    return F.when(
        last_block > 0, F.sequence(F.lit(1), F.least(last_block, F.lit(num_blocks - 1)))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows, columns = expand_group_indices(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), max(width, columns.max(initial=0) + 1)), np.int64)
    matrix[rows, columns] = flatten(vectors)
    return matrix[:, :width]


class _ProjectedVectors:
    """Vectors with their ids, norms, leading SVD coordinates and an upper bound on each residual norm."""

    def __init__(self, table: pa.Table, id_column: str, basis: np.ndarray) -> None:
        self.ids = table[id_column].to_numpy()
        self.norms = table["norm"].to_numpy()
        self.exact = _to_matrix(table["vector"], len(basis))
        self.heads = self.exact @ basis
        self.tails = np.sqrt(
            np.maximum(self.norms**2 - (self.heads**2).sum(axis=1), 0)
            + _SLACK * self.norms**2
        )


def _search_tile(
    asked: pa.Table, block: pa.Table, *, k: int, basis: np.ndarray
) -> pa.Table:
    queries = _ProjectedVectors(asked, "query_id", basis)
    items = _ProjectedVectors(block.sort_by("position"), "vec_id", basis)
    thresholds = asked["to_beat"].to_numpy()
    scores = np.full((len(thresholds), k), _NO_SCORE)
    ids = np.zeros((len(thresholds), k), np.int64)
    for start in range(0, len(items.ids), VECTORS_PER_STRIP):
        thresholds = np.maximum(thresholds, scores[:, -1])
        active = np.flatnonzero(
            queries.norms * items.norms[start] * (1 + _SLACK) >= thresholds
        )
        if not len(active):
            break
        strip = slice(start, start + VECTORS_PER_STRIP)
        bounds = queries.heads[active] @ items.heads[strip].T + np.outer(
            queries.tails[active], items.tails[strip]
        )
        rows, columns = np.nonzero(
            (bounds >= thresholds[active, None])
            & (queries.ids[active, None] != items.ids[strip])
        )
        rows, columns = active[rows], columns + start
        _merge_top_k(
            scores,
            ids,
            rows,
            _products(queries.exact, items.exact, rows, columns),
            items.ids[columns],
        )
    has_score = scores != _NO_SCORE
    return pa.table(
        {
            "query_id": queries.ids[np.nonzero(has_score)[0]],
            "vec_id": ids[has_score],
            "score": scores[has_score],
        }
    )


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given index pairs in batches of up to 4096."""
    batches = zip(
        *(np.array_split(indices, len(rows) // 4096 + 1) for indices in (rows, columns))
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    candidate_scores: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    """Merge candidates into their rows of ``scores`` and ``ids`` in place, keeping descending score order."""
    meets_threshold = candidate_scores >= scores[rows, -1]
    affected_rows = np.unique(rows[meets_threshold])
    k = scores.shape[1]
    rows = np.concatenate([np.repeat(affected_rows, k), rows[meets_threshold]])
    candidate_scores = np.concatenate(
        [scores[affected_rows].ravel(), candidate_scores[meets_threshold]]
    )
    candidate_ids = np.concatenate(
        [ids[affected_rows].ravel(), candidate_ids[meets_threshold]]
    )
    order = np.lexsort((candidate_ids, ~candidate_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    scores[affected_rows], ids[affected_rows] = (
        candidate_scores[top_indices],
        candidate_ids[top_indices],
    )
