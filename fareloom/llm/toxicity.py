"""Score document toxicity using ordinal regression on terms selected from labelled documents.

A document's *terms* are its words (alphanumeric runs with A-Z lower-cased) and their stems (the first few bytes).
Stems let the model generalize to inflections and compounds, which matters most in languages with few labels. A term's
feature value is the cube root of its percentage of the document's words, so presence matters more than frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import (
    TextBuffer,
    to_list_array,
    byte_class,
    find_run_starts,
    splitmix64,
    iter_text_chunks,
)
from fareloom.llm.columns import drawn
from fareloom.llm.ordinal import OrdinalModel, fit_ordinal
from fareloom.llm.shingles import hash_shingles
from fareloom.operators.joins import join_lookup
from fareloom.sources.scratch import checkpoint, checkpoint_with_stats

STEM_BYTES = (3, 5, 7)
# Added to every document's word count so that a single word cannot dominate the score of a very short document.
SMOOTHING_WORDS = 100
# Shingle width and number of MinHash functions. Two examples are near-duplicates if any of their MinHashes match.
SHINGLE_WORDS, MIN_HASHES = 5, 3

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_SCORES_SCHEMA = "doc_id bigint, expected_severity double, grade int, toxic_probability double, toxic boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularization settings for the toxicity model.

    Up to roughly ``examples_per_grade`` documents are sampled per grade and reweighted to that grade's true proportion.
    Each group of duplicates or near-duplicates in the sample is downsampled to about ``copies_per_text``. Otherwise,
    ordinary words from one heavily duplicated toxic text would displace the predictive terms.

    The model uses the ``max_terms`` terms most significantly overrepresented in toxic documents. Each must be at least
    ``min_lift`` times as common there and have a likelihood-ratio statistic of at least ``min_evidence``. ``penalty``
    is the regularization strength for a term at that threshold, and scales inversely with the statistic above it.
    """

    examples_per_grade: int = 20_000
    copies_per_text: int = 8
    max_terms: int = 512
    min_lift: float = 4.0
    min_evidence: float = 7.0
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``terms`` holds the 64-bit term ids, aligned with the weights of ``regression``."""

    terms: np.ndarray
    regression: OrdinalModel


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents with a severity in ``labels`` (``doc_id``, ``grade``), where 0 is non-toxic.

    If the only grades are 0 and 1, toxic documents with an above-median density of selected terms are promoted to
    grade 2, so binary labels still produce a severity scale. Labels with a null, a negative grade or no matching
    document are ignored. A document with multiple labels gets the highest. Duplicate rows count as one example. With
    no toxic labels, the model classifies everything as non-toxic.
    """
    examples = _downsample_near_duplicates(
        _sample_training_examples(docs, labels, config), config.copies_per_text
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())
    terms, g_statistics = _select_top_terms(examples, grade_counts, config)
    schema = "grade int, weight double, slots array<int>, values array<double>"
    featurized = checkpoint(
        examples.mapInArrow(partial(_featurize_examples, terms=terms), schema)
    )
    if set(grade_counts) == {0, 1}:
        density = F.aggregate(
            "values", F.lit(0.0), lambda total, value: total + value * value
        )
        median_density = featurized.where("grade = 1").agg(F.median(density)).first()[0]
        featurized = featurized.withColumn(
            "grade", F.col("grade") * F.when(density > median_density, 2).otherwise(1)
        )
    return ToxicityModel(
        terms,
        fit_ordinal(
            featurized, len(terms), config.penalty * config.min_evidence / g_statistics
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic`` for each input row.

    ``grade`` is the most probable grade, with ties resolved to the lower one. ``toxic_probability`` is P(grade > 0),
    and ``toxic`` is true if it exceeds ``min_probability``. Texts are not truncated. Text that is null or has no words
    gets grade 0 with probability 1. Rows are scored independently, regardless of id. Other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_score_texts(texts, model, min_probability),
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            yield chunk.filter(~_score_texts(texts, model, min_probability)["toxic"])

    return docs.mapInArrow(filter_batches, docs.schema)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    doc_grades = (
        labels.where("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    doc_grades = checkpoint(
        doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    weight = F.greatest(F.count("*") / config.examples_per_grade, F.lit(1.0)).alias(
        "weight"
    )
    weighted = join_lookup(
        doc_grades,
        checkpoint_with_stats(doc_grades.groupBy("grade").agg(weight)),
        ["grade"],
    )
    sample = checkpoint_with_stats(
        weighted.where(drawn(1 / F.col("weight"), config.seed, "doc_id"))
    )
    return join_lookup(docs.select("doc_id", "text"), sample, ["doc_id"])


def _downsample_near_duplicates(examples: DataFrame, num_buckets: int) -> DataFrame:
    """Bucket each grade's examples by id hash, keeping those that rank first in their bucket for every MinHash."""
    sort_keys = F.xxhash64("doc_id").alias(
        "draw"
    ), F.monotonically_increasing_id().alias("place")
    indexed_examples = checkpoint(
        examples.select(*sort_keys, "grade", "weight", "text")
    )
    min_hashes = indexed_examples.mapInArrow(
        _compute_min_hashes,
        "draw bigint, place bigint, grade int, number bigint, least bigint",
    )
    duplicate_groups = min_hashes.groupBy(
        "grade", F.pmod("draw", F.lit(num_buckets)), "number", "least"
    )
    first_row_ids = duplicate_groups.agg(
        F.min(F.struct("draw", "place"))["place"].alias("place")
    )
    retained_row_ids = (
        first_row_ids.groupBy("place").count().where(F.col("count") == MIN_HASHES)
    )
    return join_lookup(
        indexed_examples, checkpoint_with_stats(retained_row_ids), ["place"]
    ).select("grade", "weight", "text")


def _compute_min_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the minimum shingle hash (``least``) for each example and hash function index (``number``)."""
    for examples, texts in iter_text_chunks(batches):
        rows, hashes = hash_shingles(texts, SHINGLE_WORDS)
        key_columns = {name: examples[name] for name in ("draw", "place", "grade")}
        for hash_idx in range(MIN_HASHES):
            hashes = splitmix64(hashes)
            min_hashes = np.full(len(examples), np.iinfo(np.int64).max)
            np.minimum.at(min_hashes, rows, hashes.view(np.int64))
            yield pa.record_batch(
                {
                    **key_columns,
                    "number": np.full(len(examples), hash_idx),
                    "least": min_hashes,
                }
            )


def _select_top_terms(
    examples: DataFrame, grade_counts: dict[int, int], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms and their G-test statistics for the association between term presence and toxicity."""
    n_clean = grade_counts.get(0, 0)
    n_toxic = sum(count for grade, count in grade_counts.items() if grade)
    if not n_clean or not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            F.coalesce(count * F.log(count / trials), F.lit(0.0))
            for count in (successes, trials - successes)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    alt_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    partial_sums = examples.mapInArrow(
        _sum_term_presence, "term bigint, toxic bigint, clean bigint"
    )
    totals = partial_sums.groupBy("term").agg(
        *((F.sum(label) / 100).alias(label) for label in ("toxic", "clean"))
    )
    meets_min_lift = toxic / n_toxic >= config.min_lift * clean / n_clean
    candidates = totals.where(
        meets_min_lift & (g_statistic >= config.min_evidence)
    ).select("term", g_statistic.alias("evidence"))
    top_terms = (
        candidates.orderBy(F.desc("evidence"), "term").limit(config.max_terms).collect()
    )
    return np.array([row["term"] for row in top_terms], np.int64), np.array(
        [row["evidence"] for row in top_terms]
    )


def _extract_term_occurrences(
    texts: TextBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and term id of every word and stem occurrence, plus each text's word count."""
    starts, ends = texts.tokens(_WORD_BYTES)
    word_counts = np.diff(np.searchsorted(starts, texts.offsets))
    rows = np.repeat(np.arange(len(word_counts)), word_counts)
    prefixes = texts.eight_bytes(starts)
    term_rows = [rows]
    term_ids = [texts.hashes(starts, ends)]
    for length in STEM_BYTES:
        is_long_enough = ends - starts >= length
        term_rows.append(rows[is_long_enough])
        term_ids.append(prefixes[is_long_enough] & np.uint64(256**length - 1))
    return (
        np.concatenate(term_rows),
        np.concatenate(term_ids).view(np.int64),
        word_counts,
    )


def _term_frequency_percentages(
    term_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    return 100 * term_counts / (word_counts + SMOOTHING_WORDS)


def _sum_term_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each term's presence in toxic and clean documents, as integer percentages so sums are order-independent.

    A term with a frequency below 1% counts as only partly present, so rare words in long documents do not dominate.
    """
    for examples, texts in iter_text_chunks(batches):
        rows, term_ids, word_counts = _extract_term_occurrences(texts)
        order = np.argsort(term_ids, kind="stable")
        term_doc_starts = find_run_starts(term_ids[order], rows[order])
        rows = rows[order[term_doc_starts]]
        term_ids = term_ids[order[term_doc_starts]]
        percentages = _term_frequency_percentages(
            np.diff(term_doc_starts, append=len(order)), word_counts[rows]
        )
        presence = np.rint(100 * np.sqrt(np.minimum(percentages, 1))).astype(np.int64)
        term_starts, is_toxic = (
            find_run_starts(term_ids),
            examples["grade"].to_numpy()[rows] > 0,
        )
        toxic, clean = (
            np.add.reduceat(presence * mask, term_starts)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": term_ids[term_starts], "toxic": toxic, "clean": clean}
        )


def _build_sparse_features(
    texts: TextBuffer, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the document-term matrix for ``terms`` in COO format: ascending row indices, feature indices and values."""
    rows, term_ids, word_counts = _extract_term_occurrences(texts)
    feature_indices = pc.index_in(term_ids, pa.array(terms)).fill_null(-1).to_numpy()
    in_vocabulary = feature_indices >= 0
    flat_indices, term_counts = np.unique(
        rows[in_vocabulary] * len(terms) + feature_indices[in_vocabulary],
        return_counts=True,
    )
    row_indices, column_indices = np.divmod(flat_indices, max(len(terms), 1))
    return (
        row_indices,
        column_indices.astype(np.int32),
        np.cbrt(_term_frequency_percentages(term_counts, word_counts[row_indices])),
    )


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for examples, texts in iter_text_chunks(batches):
        rows, feature_indices, values = _build_sparse_features(texts, terms)
        sparse_columns = {
            "slots": to_list_array(feature_indices, rows, len(examples)),
            "values": to_list_array(values, rows, len(examples)),
        }
        yield pa.record_batch(
            {"grade": examples["grade"], "weight": examples["weight"], **sparse_columns}
        )


def _score_texts(
    texts: TextBuffer, model: ToxicityModel, min_probability: float
) -> dict[str, np.ndarray]:
    rows, feature_indices, values = _build_sparse_features(texts, model.terms)
    regression = model.regression
    scores = np.bincount(
        rows, values * regression.weights[feature_indices], len(texts.offsets) - 1
    )
    cumulative_word_bytes = np.concatenate(
        [[0], np.cumsum(texts.translated(_WORD_BYTES), dtype=np.int32)]
    )
    has_words = np.diff(cumulative_word_bytes[texts.offsets]) > 0
    grade_probabilities = regression.chances(scores) * has_words[:, None]
    toxic_probability = grade_probabilities[:, regression.grades > 0].sum(axis=1)
    return {
        "expected_severity": grade_probabilities @ regression.grades,
        "grade": (
            regression.grades[grade_probabilities.argmax(axis=1)] * has_words
        ).astype(np.int32),
        "toxic_probability": toxic_probability,
        "toxic": toxic_probability > min_probability,
    }
