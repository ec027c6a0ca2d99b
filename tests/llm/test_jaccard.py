from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import jaccard, prefix_tree, queries, tiles
from fareloom.llm.components import connected_components
from fareloom.llm.prefix_tree import OrderedSet, PrefixTree
from fareloom.operators import joins
from tests.llm import by_hand


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = by_hand.random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


@pytest.fixture(params=[False, True], ids=["components", "link counts"])
def assert_joins_to(request):
    def check(docs, expected: list[tuple], **join_options) -> None:
        result_df = jaccard.jaccard_join(
            docs, count_links=request.param, **join_options
        )
        assert sorted(result_df.collect()) == [
            row if request.param else row[:3] for row in expected
        ]

    return check


def test_sample_documents_match_brute_force(spark, medium_dir, table):
    expected = by_hand.near_duplicates(
        {row["doc_id"]: row["text"] for row in table("documents")}
    )
    assert sorted(queries.ngram_jaccard_join(spark, medium_dir).collect()) == [
        row[:3] for row in expected
    ]
    assert any(doc_id != component for doc_id, _, component, _ in expected)


def test_edge_case_texts_and_similarity_at_threshold(documents, assert_joins_to):
    rng = Random(1)
    long_text = by_hand.random_text(rng, 150_000)
    letters = "a b c d e f g h i j k l m n o".split()
    texts = [None, None, "", " \t\n", "one", "ONE", "É", "é"]
    texts += ["x y", "x\xa0y", "x\ny\r", "x y x y x y x y", "x y x y x y"]
    texts += [" ".join(letters[:count]) for count in (8, 9, 11, 15)] + [
        long_text,
        apply_random_edits(rng, long_text, 200),
    ]
    docs = by_hand.with_conflicting_columns(
        documents(texts), "place tokens node n_shingles component_id"
    )
    expected = by_hand.near_duplicates(dict(enumerate(texts)))
    assert_joins_to(docs, expected)
    assert [row[2] for row in expected[13:]] == [13, 13, 15, 16, 17, 17]


def test_large_trees_are_tiled_without_missing_or_duplicate_links(
    documents, assert_joins_to, monkeypatch
):
    monkeypatch.setattr(tiles, "SETS_PER_SMALL_BLOCK", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = Random(2)
    base_text = by_hand.random_text(rng, 120)
    passage = by_hand.random_text(rng, 60)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(200)]
    texts += [
        f"{by_hand.random_text(rng, rng.randint(0, 20))} {passage}" for _ in range(150)
    ]
    texts.append(by_hand.random_text(rng, 80))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    assert_joins_to(documents(texts), by_hand.near_duplicates(dict(enumerate(texts))))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    documents, monkeypatch
):
    rng = Random(5)
    row_counts = []
    original_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda *args: row_counts.append(args[1].count()) or original_links(*args),
    )
    base_text = by_hand.random_text(rng, 300)
    result_df = jaccard.jaccard_join(
        documents([apply_random_edits(rng, base_text, 2) for _ in range(3000)])
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(row_counts) <= 8 * 3000


def test_custom_shingle_width_and_threshold(documents, assert_joins_to):
    rng = Random(3)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 14))) for _ in range(200)]
    assert_joins_to(
        documents(texts),
        by_hand.near_duplicates(dict(enumerate(texts)), 2, 60),
        width=2,
        similarity=0.6,
    )


def test_duplicate_rows_and_null_ids(spark, assert_joins_to):
    rows = [("x", 5, "a b"), ("x", 5, "a b"), ("y", None, "a b"), ("z", 7, "A B")]
    docs = spark.createDataFrame(rows, "component_id string, doc_id int, text string")
    assert_joins_to(docs, [(5, 1, 5, 2), (5, 1, 5, 2), (7, 1, 5, 2)])
    assert sorted(jaccard.drop_near_duplicates(docs).collect()) == rows[:3]


def test_handles_empty_table_and_rejects_invalid_similarity(documents):
    assert jaccard.jaccard_join(documents([])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        jaccard.jaccard_join(documents([]), similarity=0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(1, 9), min_size=1), min_size=1, max_size=20),
    st.sampled_from([9, 10**6]),
)
def test_prefix_tree_reports_each_similar_pair_at_exactly_one_anchor(
    token_sets, table_cells
):
    token_sets = sorted(token_sets, key=sum)
    sets = [
        OrderedSet(sum(tokens), np.array(sorted(tokens)), np.array(sorted(tokens)))
        for tokens in token_sets
    ]
    tree = PrefixTree(sets, range(len(sets)))
    set_ids = np.arange(len(sets))
    actual = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "TABLE_CELLS", table_cells)
        for anchors in ([1, 4, 5], [2], [3, 6, 7, 8, 9]):
            for a, matched_ids in tree.matches(
                set_ids, np.array(anchors), Fraction(3, 5)
            ):
                actual.update((a, b) for b in matched_ids)
    pairs = combinations(set_ids, 2)
    assert actual == Counter(
        (a, b)
        for a, b in pairs
        if 5 * sum(token_sets[a] & token_sets[b])
        >= 3 * sum(token_sets[a] | token_sets[b])
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (1000, 1000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    ).frame
    assert dict(result_df.collect()) == dict.fromkeys(range(200), 0) | dict.fromkeys(
        [*range(500, 600), 900], 500
    )
