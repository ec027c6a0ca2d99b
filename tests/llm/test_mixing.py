from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from fareloom.llm import mixing, queries
from fareloom.operators import joins
from tests.llm import by_hand

SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def check_plan(plan: list, input_rows: list[tuple]) -> dict[str | None, float]:
    """Validate sizes, targets, exponential tilts and rounding, and return each source's absolute word count error."""
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        (doc_id, source, len(by_hand.words(text)))
        for doc_id, source, text in input_rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    errors = {}
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4, abs=0.5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-300 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        errors[source] = abs(sum(row.copies * row.size for row in source_rows) - target)
    return errors


def test_sample_documents_meet_source_targets_within_tolerance(
    spark, medium_dir, table
):
    plan = queries.source_mixing(spark, medium_dir).collect()
    errors = check_plan(
        plan,
        [(row["doc_id"], row["source"], row["text"]) for row in table("documents")],
    )
    assert all(
        row.taken == row.copies * row.size and errors[row.source] <= 0.02 * row.target
        for row in plan
    )


def test_skewed_group_is_split_and_plan_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_LANE", 200)
    rng = Random(0)
    rows = [(n, "b", "same size here") for n in range(1500)]
    rows += [
        (n, rng.choice("abcd"), "w " * rng.randint(1, 9)) for n in range(1500, 3000)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = sorted(mixing.plan_mix(docs, queries.MIX_CONFIG).collect())
    assert max(check_plan(plan, rows).values()) <= 3 * 8
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert (
        sorted(mixing.plan_mix(docs.repartition(3), queries.MIX_CONFIG).collect())
        == plan
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a b c"),
        (2, None, None),
        (3, "", ""),
        (4, "Z", "a"),
        (4, "Z", "a"),
        (None, "é", "a b"),
    ]
    rows += [
        (5, "long", "w " * 300_000),
        (6, "long", "w"),
        (7, "long", None),
        (8, "a", "w " * 200_000),
    ]
    docs = by_hand.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size row copies weight"
    )
    plan = mixing.plan_mix(docs, queries.MIX_CONFIG).collect()
    for source, error in check_plan(plan, rows).items():
        assert error <= max(row.size for row in plan if row.source == source)
    mixed_df = mixing.mix(docs, queries.MIX_CONFIG)
    assert mixed_df.columns == docs.columns
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_weights_by_name(spark):
    docs = spark.createDataFrame(
        [(n, ("a", "b", "c", None)[n % 4], "x y") for n in range(400)], SCHEMA
    )
    mixed_df = mixing.mix(
        docs, mixing.MixConfig(mixing.weights_by_name({"a": 7, "b": 1}), max_copies=4)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 350, "b": 50}


def test_empty_table(spark):
    assert (
        mixing.plan_mix(spark.createDataFrame([], SCHEMA), queries.MIX_CONFIG).collect()
        == []
    )
