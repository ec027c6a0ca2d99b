"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from fareloom.llm import queries, secrets
from fareloom.llm.crf import INSIDE, OUTSIDE, Crf
from fareloom.llm.decoy_secrets import generate_benign_line, generate_secret_line
from fareloom.sources.tables import read_table
from tests.llm import by_hand

SECRET_TYPES = ["assign", "access", "hex"]


def reference_matches(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    return [
        *(
            ("assign", *match.span())
            for match in re.finditer(assign_pattern, by_hand.lower(text))
            if len(match[2]) >= 8
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 16
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 32
        ),
    ]


def make_random_crf(
    seed: int, outside_bias: float
) -> tuple[Crf, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(3, 8)) * 2
    transitions = rng.normal(size=(3, 3)) * 0.7
    weights[OUTSIDE] += outside_bias
    transitions[OUTSIDE, INSIDE] = -np.inf
    return (
        Crf(weights, transitions),
        rng.integers(8, size=(2, 10)),
        np.array([0, 5, 5, 6, 10]),
    )


def path_scores(model: Crf, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: sum(
            model.weights[tag, token_features].sum()
            for tag, token_features in zip(path, features.T)
        )
        + sum(
            model.transitions[transition]
            for transition in pairwise((OUTSIDE, *path, OUTSIDE))
        )
        for path in product(range(3), repeat=features.shape[1])
    }


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return secrets.fit_tagger(read_table(spark, small_dir, "documents"))


@pytest.mark.parametrize("lean", [0, 2, 4, 50])
def test_decode_returns_highest_scoring_path(lean):
    for seed in range(40):
        model, features, bounds = make_random_crf(seed, lean)
        sequence_scores = [
            path_scores(model, features[:, a:b]) for a, b in pairwise(bounds)
        ]
        assert model.decode(features, bounds).tolist() == [
            tag for scores in sequence_scores for tag in max(scores, key=scores.get)
        ]


def test_log_likelihood_gradient_matches_finite_differences():
    model, features, bounds = make_random_crf(0, 0)
    tags = np.array([1, 2, 0, 1, 1, 0, 0, 1, 2, 2])
    direction = np.random.default_rng(1).normal(size=33)

    def log_likelihood(step: float) -> float:
        weight_delta, transition_delta = (
            part.reshape(3, -1) for part in np.split(step * direction, [24])
        )
        perturbed_model = Crf(
            model.weights + weight_delta, model.transitions + transition_delta
        )
        sequences = [
            (path_scores(perturbed_model, features[:, a:b]), tuple(tags[a:b]))
            for a, b in pairwise(bounds)
        ]
        return sum(
            scores[path] - np.logaddexp.reduce(list(scores.values()))
            for scores, path in sequences
        )

    slope = (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5
    assert model.gradient(features, bounds, tags) @ direction == pytest.approx(
        slope, rel=1e-5
    )


def test_sample_documents_match_reference_and_clean_ones_are_not_flagged(
    spark, medium_dir, table
):
    actual = sorted(queries.secret_scan(spark, medium_dir).collect())
    expected = {
        row["doc_id"]: reference_matches(row["text"]) for row in table("documents")
    }
    assert [row[:5] for row in actual] == sorted(
        (doc_id, *by_hand.span_report(spans, SECRET_TYPES))
        for doc_id, spans in expected.items()
    )
    assert any(row.n_assign for row in actual)
    assert not [row for row in actual if row.spans and not row.n_assign + row.n_hex]


def test_tagger_detects_held_out_secrets_with_few_false_positives(
    documents, tagger, table
):
    rng = Random(99)
    contexts = [
        (row["text"][:150] + " ", " " + row["text"][-150:])
        for row in table("documents")
    ]
    contexts = [
        context for context in contexts if not re.search("[0-9]", "".join(context))
    ][:300]
    lines = [generate_secret_line(rng) for _ in contexts]
    texts = [
        prefix + "".join(line) + suffix
        for (prefix, suffix), line in zip(contexts, lines)
    ]
    texts += [
        prefix + generate_benign_line(rng) + suffix for prefix, suffix in contexts
    ]
    detected_spans = [
        row.spans
        for row in secrets.scan_secrets(documents(texts), tagger)
        .orderBy("doc_id")
        .collect()
    ]
    scan_hits = [
        any(secret in text[span.start : span.end] for span in spans)
        for (_, secret, _), text, spans in zip(lines, texts, detected_spans)
    ]
    regex_hits = [bool(reference_matches(text)) for text in texts[: len(lines)]]
    assert np.mean(scan_hits) >= 0.9 and np.mean(regex_hits) < 0.6
    assert np.mean([bool(spans) for spans in detected_spans[len(lines) :]]) <= 0.03


def test_edge_case_rows(spark, tagger):
    key = "ghp_" + "x7Kq2LmZ9vB4" * 3
    texts = [
        None,
        "",
        "😀é PassWord' :  \"abcdefgh",
        "toKen=abcdefgh",
        "token=secret = 12345678",
        "apikey=1234567",
    ]
    texts += [
        "AKIA" + "A" * 11,
        "xAKIA" + "A1" * 6,
        "secret=" + "ab" * 16,
        "f" * 31,
        "word " * 200_000 + "a" * 100_000,
    ]
    texts.append(f"😀 é use {key} here")
    rows = [
        *((n, text, None) for n, text in enumerate(texts)),
        (2, texts[2], "a"),
        (None, texts[2], "b"),
    ]
    docs = by_hand.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string, source string"), "spans"
    )
    actual = secrets.scan_secrets(docs, tagger).collect()
    assert len(actual) == len(rows)
    for doc_id, spans in actual:
        expected = sorted(
            reference_matches(texts[2 if doc_id is None else doc_id]),
            key=lambda span: span[1],
        )
        assert [span[:3] for span in spans if not span.learned] == expected
    assert dict(actual)[len(texts) - 1] == [("tagged", 8, 8 + len(key), True)]


def test_empty_table(documents):
    assert (
        secrets.scan_secrets(
            documents([]), secrets.fit_tagger(documents([]), examples=20)
        ).collect()
        == []
    )
