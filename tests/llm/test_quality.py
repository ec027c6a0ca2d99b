from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from fareloom.llm import quality, queries
from tests.llm import by_hand


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = by_hand.words(text)
    lines = [line for line in (text or "").split("\n") if by_hand.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_sample_documents_match_reference_metrics_and_quality_labels(
    spark, medium_dir, table
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, medium_dir).collect()
    }
    assert len(rows_by_id) == len(table("documents"))
    for document in table("documents"):
        row = rows_by_id[document["doc_id"]]
        assert row[1:6] == reference_metrics(document["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_labels = [
        label
        for label in table("labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) >= 0.98 * len(eval_labels)


def test_metrics_on_edge_case_texts(documents):
    rng = Random(0)
    texts = [None, "", " \n\n \n", "a", "a a", "a a a", "a a a a", "a b c x a b c"]
    texts += ["😀\xa0b\x0b<é>", "x\nx\r\nx\n \n \nx"]
    texts += [
        "a b c A b c",
        " ".join(rng.choices(by_hand.random_text(rng, 60).split(), k=100_000)),
        "w " * 50_000,
    ]
    metrics_df = (
        documents(texts).orderBy("doc_id").select(*quality.text_metrics().values())
    )
    assert metrics_df.collect() == [reference_metrics(text) for text in texts]


def test_each_default_rule_rejects_matching_low_quality_text(spark):
    rng = Random(1)
    valid_text = by_hand.random_text(rng, 80)
    # Synthetic texts, deliberately corrupted for this test.
    expected = {
        valid_text: None,
        None: "too_short",
        "": "too_short",
        f"{valid_text} {valid_text}": "repeated_words",
        valid_text + "\nmenu" * 4: "repeated_lines",
        valid_text.replace(" ", "# "): "symbols",
        valid_text.upper(): "shouting",
        valid_text + "x" * 2000: "word_length",
    }
    rows = [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs = by_hand.with_conflicting_columns(docs, "kept rejected_by rule n_words")
    actual = (
        quality.apply_quality_rules(docs)
        .select("text", "rejected_by", "kept", "rule")
        .collect()
    )
    assert Counter(actual) == {
        (text, rule, rule is None, "clash"): 3 for text, rule in expected.items()
    }


def test_rules_are_ordered_by_rejection_per_cost(spark):
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    slow_predicate = F.sha2(F.repeat("text", 500_000), 512) != ""
    rules = {
        "never": F.col("doc_id") < 0,
        "slow": slow_predicate & (F.col("doc_id") < 300),
        "fast": F.col("doc_id") < 200,
    }
    estimates = quality.profile_rules(docs, rules)
    assert [(estimate.rule, estimate.rejected_share) for estimate in estimates] == [
        ("fast", 0.5),
        ("slow", 0.75),
        ("never", 0),
    ]


def test_rules_short_circuit_on_first_rejection(documents):
    rules = {
        "empty": F.col("text") == "",
        "fails_on_empty": F.lit(1) / F.length("text") < 0.5,
    }
    result_df = quality.apply_quality_rules(
        documents(["", "a", "abc", None]), rules, sample_size=0
    ).orderBy("doc_id")
    assert [row.rejected_by for row in result_df.collect()] == [
        "empty",
        None,
        "fails_on_empty",
        None,
    ]


def test_empty_table_and_no_rules(documents):
    assert quality.apply_quality_rules(documents([])).collect() == []
    assert quality.apply_quality_rules(documents(["a"]), {}).first().kept
