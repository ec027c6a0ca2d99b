"""All addresses, numbers and identifiers in this module are synthetic test data."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from fareloom.llm import pii, queries
from fareloom.operators import joins
from tests.llm import by_hand

PII_TYPES = ["email", "ip", "card", "phone"]


def test_sample_documents_match_reference_and_clean_ones_are_not_flagged(
    spark, medium_dir, table
):
    actual = sorted(queries.personal_data_scan(spark, medium_dir).collect())
    expected = {
        row["doc_id"]: by_hand.find_pii_spans(row["text"]) for row in table("documents")
    }
    assert [row[:6] for row in actual] == sorted(
        (doc_id, *by_hand.span_report(spans, PII_TYPES))
        for doc_id, spans in expected.items()
    )
    assert (
        {row.doc_id for row in actual if row.spans}
        == {doc_id for doc_id, spans in expected.items() if spans}
        != set()
    )


def test_format_detection_on_edge_case_and_long_texts(documents):
    rng = Random(0)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        *"- 😀_+",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "1.2.3.99999999999",
        "1.2.3.4@a.b",
    ]
    texts += [
        "1 " * 100_000,
        "x@" + "a." * 50_000,
        "a@b.c " * 20_000,
        "+1" + " " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(400)]
    for row in pii.detect_pii(
        documents(texts), pii.BootstrapConfig(iterations=0)
    ).collect():
        assert [span[:3] for span in row.spans] == sorted(
            by_hand.find_pii_spans(row.text), key=lambda span: span[1]
        )


def test_long_tokens_do_not_take_quadratic_time(documents):
    texts = ["a" * 500_000 + " a@b.c", "7" * 500_000 + " x 1.2.3.4"]
    actual = pii.detect_pii(documents(texts)).orderBy("doc_id").collect()
    assert [[span.kind for span in row.spans] for row in actual] == [["email"], ["ip"]]


@pytest.mark.parametrize(
    ("iterations", "broadcast_bytes"), [(1, joins.BROADCAST_BYTES), (3, 0)]
)
def test_bootstrapping_learns_new_patterns_from_discovered_values(
    documents, monkeypatch, iterations, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    local_numbers = [f"0170 5550{n:03}" for n in range(60)]
    texts = [f"please call: +1 (555) 010-{n:04} soon" for n in range(400)]
    texts += [f"😀 Call {number}" for number in local_numbers] + [
        f"fax {number}" for number in [*local_numbers, "FX-77120"]
    ]
    texts += [f"order {n:08}" for n in range(50)] + ["order +1 (555) 010-0001"] * 500
    actual = pii.detect_pii(documents(texts), pii.BootstrapConfig(iterations)).collect()
    spans = [(row.text, span) for row in actual for span in row.spans if span.learned]
    learned = Counter((span.kind, text[span.start : span.end]) for text, span in spans)
    transitive_matches = {("phone", "FX-77120"): 1} if iterations > 1 else {}
    assert (
        learned
        == {("phone", number): 2 for number in local_numbers} | transitive_matches
    )


def test_redaction_preserves_all_rows_and_columns(spark):
    expected = {
        None: None,
        "": "",
        "version 2.0": "version 2.0",
        "\ufeff😀 a@b.example\ufeff, 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "1.2.3.4@host.example!": "[EMAIL]!",
        "4111-1111-1111-1111 or 4111-1111-1111-1112": "[CARD] or 4111-1111-1111-1112",
    }
    ids = (None, 1, 1)
    docs = spark.createDataFrame(
        [(doc_id, text) for text in expected for doc_id in ids],
        "doc_id int, text string",
    )
    docs = by_hand.with_conflicting_columns(docs, "spans row text_hash value")
    redacted_df = pii.redact_pii(docs)
    assert redacted_df.columns == docs.columns
    assert Counter(redacted_df.collect()) == Counter(
        (n, text, *["clash"] * 4) for text in expected.values() for n in ids
    )


def test_redaction_distributes_skewed_rows_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(800, numPartitions=8).selectExpr(
        "1 as doc_id", "'write to a@b.example' as text"
    )
    redacted_df = pii.redact_pii(docs, pii.BootstrapConfig(iterations=0)).selectExpr(
        "text", "spark_partition_id()"
    )
    texts, partition_ids = zip(*redacted_df.collect())
    assert Counter(texts) == {"write to [EMAIL]": 800} and len(set(partition_ids)) > 1


def test_empty_table(documents):
    assert pii.detect_pii(documents([])).collect() == []
