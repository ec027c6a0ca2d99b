"""All conversations defined in this module are synthetic test data."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from fareloom.llm import chat, queries
from fareloom.sources.tables import read_table
from tests.llm import by_hand

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_report(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    report = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        report[conv_id] = (
            len(turns),
            by_hand.sha256(full_text),
            len(loss_text),
            by_hand.sha256(loss_text),
        )
    return report


def test_sample_conversations_round_trip(spark, medium_dir):
    turns = read_table(spark, medium_dir, "conversations")
    assert {
        row[0]: row[1:5] for row in queries.chat_report(turns).collect()
    } == reference_report(turns.collect())


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "s"),
        ("user", "q"),
        ("assistant", "😀</s>"),
        ("user", "r"),
        ("assistant", "b"),
        ("user", "bye"),
    ]
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)] + [(2, 0, "user", "alone")],
        SCHEMA,
    )
    first, second = chat.build_chat_examples(turns).orderBy("example").collect()
    assert (
        first.text
        == "<s>system<sep>s</s><s>user<sep>q</s><s>assistant<sep>😀&#60;/s></s>"
    )
    assert second.text == first.text + "<s>user<sep>r</s><s>assistant<sep>b</s>"
    actual = [
        (row.n_turns, row.is_last, row.text[row.loss_start : row.loss_end])
        for row in (first, second)
    ]
    assert actual == [(3, False, "😀&#60;/s>"), (5, True, "b")]


@pytest.mark.parametrize("chars_per_task", [chat.CHARS_PER_TASK, 500_000, 1])
@pytest.mark.parametrize(
    "template",
    [
        chat.ChatTemplate(),
        chat.ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ()),
    ],
)
def test_edge_case_and_long_conversations_round_trip(
    spark, monkeypatch, template, chars_per_task
):
    monkeypatch.setattr(chat, "CHARS_PER_TASK", chars_per_task)
    rng = Random(0)
    fragments = [
        "<s>",
        "</s>",
        "<sep>",
        "[INST]",
        "<|im_end|>",
        "&",
        "&#60;",
        "&#38;",
        "#38;",
        "<",
        "s>",
        "\n",
        "é",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "</s>", None]),
            "".join(rng.choices(fragments, k=5)),
        )
        for conv_id, length in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 600])
        for turn in range(length)
    ]
    rows += [
        (20, None, "assistant", None),
        (20, 0, "user", ""),
        (20, 0, "assistant", "x"),
        (20, 0, "assistant", "x"),
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, 1, "assistant", "b" * 1_000_000),
        (21, None, None, None),
    ]
    turns = by_hand.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "turns parts first example"
    )
    assert {
        row[0]: row[1:5] for row in queries.chat_report(turns, template).collect()
    } == reference_report(rows)


def test_only_long_conversations_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHARS_PER_TASK", 10_000)
    rows = [
        (conv_id, turn, "assistant", "yes")
        for conv_id, length in enumerate([3, 200])
        for turn in range(length)
    ]
    short_df, long_df = chat.build_chat_examples_by_length(
        spark.createDataFrame(rows, SCHEMA)
    )
    for examples, spans_partitions, expected in (
        (short_df, False, (0, 3)),
        (long_df, True, (1, 200)),
    ):
        grouped = examples.withColumn("task", F.spark_partition_id()).groupBy("conv_id")
        (actual,) = grouped.agg(F.count("*"), F.min("task") < F.max("task")).collect()
        assert tuple(actual) == (*expected, spans_partitions)


def test_regrouping_short_conversations_adds_no_shuffle(spark, capsys):
    short_df, _ = chat.build_chat_examples_by_length(
        spark.createDataFrame([(1, 0, "assistant", "yes")], SCHEMA)
    )
    short_df.groupBy("conv_id").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_empty_table_and_rejects_unsafe_template(spark):
    assert chat.build_chat_examples(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(turn_end="<<end>>")
