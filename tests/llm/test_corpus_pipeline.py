from __future__ import annotations

from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm import by_hand

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline_on_docs(spark, data_dir, docs, labels: list[tuple]) -> dict[str, list]:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return stage_results(spark, str(data_dir), f"{data_dir}/out")


def stage_results(spark, data_dir: str, output_dir: str) -> dict[str, list]:
    corpus_pipeline.run(spark, data_dir, output_dir)
    stage_dfs = {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    for df in list(stage_dfs.values())[:-1]:
        assert df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    return {name: df.collect() for name, df in stage_dfs.items()}


def test_each_stage_transforms_previous_stage_output(
    spark, medium_dir, table, tmp_path
):
    non_toxic, deduplicated, redacted, mixed, packed = stage_results(
        spark, medium_dir, str(tmp_path)
    ).values()
    texts = {row.doc_id: row.text for row in non_toxic}
    label_matches = [
        (label["doc_id"] in texts) != label["toxic"] for label in table("labels")
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)

    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in by_hand.near_duplicates(texts)}
    )
    assert len(redacted) == len(deduplicated) < len(non_toxic)
    for row in redacted:
        assert (row.text != texts[row.doc_id]) == bool(
            by_hand.find_pii_spans(texts[row.doc_id])
        )
        assert not by_hand.find_pii_spans(row.text) and row.n_chars == len(row.text)

    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(by_hand.words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after / words_before - 1.5) < 0.01
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert (
        sum(by_hand.sequence_lengths(packed, 2048))
        == sum(len(row.ids) for row in packed) // 4
    )


def test_edge_case_documents_pass_through_all_stages(spark, tmp_path):
    # The email address is synthetic.
    texts = [
        None,
        "",
        "mail a@b.example",
        "same words",
        "Same words",
        by_hand.random_text(Random(0), 50_000),
    ]
    rows = [
        (n, text, None, None if n % 2 else "s", None) for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    docs = by_hand.with_conflicting_columns(
        docs, "toxic component_id spans size length row"
    )
    outputs = run_pipeline_on_docs(spark, tmp_path, docs, [(0, None), (2, 0)])
    assert sorted(row.doc_id for row in outputs["pii"]) == [0, 1, 2, 3, 3, 5]
    assert {row.text for row in outputs["source_mixing"]} >= {None, "", "mail [EMAIL]"}
    assert sum(row.piece == 0 for row in outputs["best_fit_packing"]) == len(
        outputs["source_mixing"]
    )


def test_empty_table(spark, tmp_path):
    assert not any(
        run_pipeline_on_docs(
            spark, tmp_path, spark.createDataFrame([], SCHEMA), []
        ).values()
    )
