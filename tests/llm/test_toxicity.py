"""The texts generated in this module are synthetic, with nonsense words as placeholders for insults."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from fareloom.llm import ordinal, queries, toxicity
from fareloom.sources.tables import read_table
from tests.llm import by_hand

LABEL_SCHEMA = "doc_id bigint, grade int"
INSULTS = [[""], ["grump", "snark"], ["blarg", "fnord"], ["zorch", "kraxx"]]
UNCAPPED_TRAINING = toxicity.TrainingConfig(copies_per_text=10**9)


def graded_texts(seed: int, count: int) -> list[str]:
    """Generate ``count`` texts, where text ``n`` has toxicity grade ``n % 4``."""
    rng = Random(seed)
    vocabulary = by_hand.random_text(Random(0), 200).split()
    return [
        " ".join([*rng.choices(vocabulary, k=60), rng.choice(INSULTS[n % 4])])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(n, n % 4) for n in range(400)] + [
        (None, 1),
        (0, None),
        (4, -1),
        (3, 0),
        (9999, 7),
    ]
    input_dfs = documents([*graded_texts(1, 399), None]), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )
    return toxicity.fit_toxicity(
        *(by_hand.with_conflicting_columns(df, "weight slots") for df in input_dfs)
    )


def test_derivatives_match_finite_differences():
    rng = np.random.default_rng(0)
    batch = rng.normal(size=(30, 3)), rng.integers(3, size=30), rng.uniform(1, 2, 30)

    def evaluate(params: np.ndarray):
        return ordinal.compute_loss_and_derivatives(
            ordinal.OrdinalModel(params[:3], params[3:], np.arange(3)), *batch
        )

    params = np.array([0.3, -0.2, 0.5, -0.4, 0.9])
    _, gradient, hessian = evaluate(params)
    for index, step in enumerate(np.eye(5) * 1e-6):
        forward = evaluate(params + step)
        backward = evaluate(params - step)
        assert gradient[index] == pytest.approx(
            (forward[0] - backward[0]) / 2e-6, abs=1e-5
        )
        assert hessian[index] == pytest.approx(
            (forward[1] - backward[1]) / 2e-6, abs=1e-5
        )


def test_fit_recovers_shared_weights_and_ordered_thresholds(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(30_000, 2))
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ [1.5, -0.7] + rng.logistic(size=30_000)
    )
    rows = [
        (int(grade), 1.0, [0, 1], values)
        for grade, values in zip(grades, features.tolist())
    ]
    train_df = spark.createDataFrame(
        rows, "grade int, weight double, slots array<int>, values array<double>"
    )
    fitted = ordinal.fit_ordinal(train_df, 2, penalty=0.01)
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(
        [1.5, -0.7, -1.0, 0.5, 2.0], abs=0.1
    )


def test_predicts_grades_for_held_out_texts(documents, model):
    predictions = toxicity.score_toxicity(
        documents(graded_texts(2, 200)), model
    ).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in predictions]) >= 0.97
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in predictions])
        <= 0.2
    )


def test_detects_unseen_inflections_by_stem(documents, model):
    benign_text = graded_texts(4, 1)[0]
    texts = [
        f"{benign_text} {word}"
        for word in ("zorching", "Blargest", "kraxxköpfe", "gardening")
    ]
    predictions = toxicity.score_toxicity(documents(texts), model).collect()
    assert {row.doc_id for row in predictions if row.toxic} == {0, 1, 2}


@pytest.mark.parametrize(
    ("training", "is_spoilt"),
    [(toxicity.TrainingConfig(), False), (UNCAPPED_TRAINING, True)],
)
def test_duplicated_toxic_text_degrades_model_only_when_uncapped(
    spark, documents, training, is_spoilt
):
    words = [*by_hand.random_text(Random(5), 600).split(), "grump"]
    duplicates = [
        " ".join([*words[:n], f"edit{n}", *words[n:]] if n % 2 else words)
        for n in range(200)
    ]
    labels = [(n, n % 4 if n < 400 else 1) for n in range(600)]
    docs = documents([*graded_texts(1, 400), *duplicates])
    fitted = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), training
    )
    predictions = toxicity.score_toxicity(
        documents(graded_texts(2, 200)), fitted
    ).collect()
    accuracy = np.mean([row.grade == row.doc_id % 4 for row in predictions])
    assert accuracy < 0.6 if is_spoilt else accuracy >= 0.97


def test_predicts_held_out_sample_labels(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = queries.toxicity_labels(spark, large_dir)
    fitted = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    eval_df = (
        toxicity.score_toxicity(docs, fitted)
        .drop("grade")
        .join(labels.where("doc_id % 5 = 0"), "doc_id")
    )
    confusion_matrix = Counter((row.toxic, row.grade) for row in eval_df.collect())
    assert confusion_matrix[True, 1] >= 0.9 * (
        confusion_matrix[True, 1] + confusion_matrix[False, 1]
    )
    assert confusion_matrix[True, 0] <= 0.01 * (
        confusion_matrix[True, 0] + confusion_matrix[False, 0]
    )
    assert fitted.regression.grades.tolist() == [0, 1, 2]


def test_training_on_ten_percent_of_labels_detects_most_toxic_documents(
    spark, large_dir
):
    docs = read_table(spark, large_dir, "documents")
    labels = queries.toxicity_labels(spark, large_dir)
    fitted = toxicity.fit_toxicity(docs, labels.where("doc_id % 10 = 0"))
    eval_df = (
        toxicity.score_toxicity(docs, fitted)
        .drop("grade")
        .join(labels.where("doc_id % 10 != 0"), "doc_id")
    )
    confusion_matrix = Counter((row.toxic, row.grade) for row in eval_df.collect())
    assert confusion_matrix[True, 1] >= 0.8 * (
        confusion_matrix[True, 1] + confusion_matrix[False, 1]
    )
    assert confusion_matrix[True, 0] <= 0.01 * (
        confusion_matrix[True, 0] + confusion_matrix[False, 0]
    )


def test_scores_all_sample_documents(spark, medium_dir, table):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_severity(spark, medium_dir).collect()
    }
    assert sorted(predictions) == sorted(row["doc_id"] for row in table("documents"))
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].toxic == label["toxic"]
                for label in table("labels")
            ]
        )
        >= 0.95
    )


def test_edge_case_rows(spark, model):
    benign_text, toxic_text = graded_texts(3, 4)[::3]
    benign_rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, f"{benign_text} " * 5000),
        (5, benign_text),
        (5, benign_text),
        (None, benign_text),
    ]
    docs = spark.createDataFrame(
        [*benign_rows, (6, toxic_text.upper()), (7, f"{toxic_text} " * 5000)],
        "doc_id int, text string",
    )
    docs = by_hand.with_conflicting_columns(docs, "toxic grade")
    predictions = toxicity.score_toxicity(docs, model).collect()
    assert len(predictions) == 9 and {
        row.doc_id for row in predictions if row.toxic
    } == {6, 7}
    assert {row[1:] for row in predictions if row.doc_id in (1, 2, 3)} == {
        (0.0, 0, 0.0, False)
    }
    assert Counter(toxicity.drop_toxic(docs, model).collect()) == Counter(
        (*row, "clash", "clash") for row in benign_rows
    )


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a"], []), (["a", "b"], [(0, 0)])]
)
def test_drops_no_documents_when_trained_without_toxic_labels(
    spark, documents, texts, labels
):
    fitted = toxicity.fit_toxicity(
        documents(texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert toxicity.drop_toxic(documents(texts), fitted).count() == len(texts)
