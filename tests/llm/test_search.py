from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareloom.llm import queries, search
from tests.llm import by_hand

SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(
    query_vectors: dict[int, list[int]], vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(rows)


def anisotropic_vectors(count: int) -> np.ndarray:
    """Generate vectors with widely varying norms and variance concentrated in a few directions."""
    rng = np.random.default_rng(0)
    rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    samples = rng.normal(size=(count, 16)) * 0.6 ** np.arange(16) @ rotation
    return (samples * rng.lognormal(4, 1, (count, 1))).astype(np.int64)


def test_sample_embeddings_match_brute_force(spark, medium_dir, table):
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]]
        for row in table("embeddings")
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    assert sorted(
        queries.exact_top_k_search(spark, medium_dir).collect()
    ) == reference_top_k(query_vectors, vectors, 10)


@pytest.mark.parametrize("kind", ["uneven", "tied"])
def test_multi_block_search_matches_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(search, "LENGTH_MARKS", 3)
    matrix = (
        anisotropic_vectors(2400)
        if kind == "uneven"
        else np.random.default_rng(0).integers(0, 2, (2400, 4))
    )
    vectors = dict(enumerate(matrix.tolist()))
    query_vectors = {
        vec_id: [x * (-1) ** vec_id for x in vectors[vec_id]]
        for vec_id in range(0, 2400, 61)
    }
    input_dfs = (
        spark.createDataFrame(list(by_id.items()), SCHEMA)
        for by_id in (query_vectors, vectors)
    )
    result_df = search.top_k_inner_products(
        *input_dfs, k=5, vectors_per_block=300, queries_per_block=16
    )
    assert sorted(result_df.collect()) == reference_top_k(query_vectors, vectors, 5)


def test_bounds_prune_most_inner_products(monkeypatch):
    matrix = anisotropic_vectors(8000)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    ids = np.arange(len(matrix))
    block = pa.table(
        {
            "vec_id": ids,
            "position": ids,
            "vector": list(matrix),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    query_block = (
        block.slice(4000, 50)
        .rename_columns({"vec_id": "query_id"})
        .append_column("to_beat", [[-(2**62)] * 50])
    )
    product_counts = []
    original_products = search._products
    monkeypatch.setattr(
        search,
        "_products",
        lambda *args: product_counts.append(len(args[2])) or original_products(*args),
    )
    search._search_tile(
        query_block,
        block,
        k=10,
        basis=np.linalg.svd(matrix, full_matrices=False)[2][:3].T,
    )
    assert sum(product_counts) < 0.05 * 50 * 8000


def test_edge_case_vectors(spark):
    valid = {1: [1.0, -0.3], 2: [1.0, -0.3], 3: [0.5], 4: [], 5: [-1.0, 0.0, 2.0]}
    invalid = [(6, None), (7, [None, 1.0]), (8, [math.nan]), (9, [-math.inf])]
    invalid += [(10, [1e300]), (11, [1e7]), (None, [1.0])]
    raw_df = spark.createDataFrame(
        [*valid.items(), (1, valid[1]), *invalid], "vec_id int, embedding array<double>"
    )
    df = by_hand.with_conflicting_columns(
        raw_df.withColumn("vector", search.quantize(F.col("embedding"))),
        "norm block score rank",
    )
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid.items()
    }
    assert sorted(search.top_k_inner_products(df, df).collect()) == reference_top_k(
        vectors, vectors, 10
    )


def test_empty_queries_or_vectors(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [2, 3])], SCHEMA)
    assert (
        search.top_k_inner_products(empty_df, single_row_df).collect()
        == search.top_k_inner_products(single_row_df, empty_df).collect()
        == []
    )
