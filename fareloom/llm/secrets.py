"""Detect credentials in text using regex patterns, plus a conditional random field (CRF) for those they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.arrays import TextBuffer, iter_text_chunks
from fareloom.llm.columns import SPANS_TYPE, drawn, null_to_empty
from fareloom.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from fareloom.llm.decoy_secrets import generate_benign_line, generate_secret_line
from fareloom.llm.token_features import FEATURE_COUNT, extract_token_features

TAGGED_KIND = "tagged"
EXCERPT_CHARS = 160
# Tagging makes many passes over its arrays, so it is fastest when they fit in the CPU cache.
TEXT_BYTES_PER_CHUNK = 2**18


class SecretPattern(NamedTuple):
    """A regex whose matches are accepted only if the ``value`` group has at least ``min_length`` characters."""

    regex: re.Pattern[str]
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": SecretPattern(re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": SecretPattern(re.compile(r"(?P<value>[0-9a-f]{32,})"), 32),
}
# Any text that matches SECRET_PATTERNS also matches this prefilter, which Arrow evaluates much faster.
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    learned: bool


def scan_secrets(docs: DataFrame, tagger: Crf | None = None) -> DataFrame:
    """Scan each full text for secrets, returning ``doc_id`` and ``spans`` (kind, start, end, learned) per input row.

    Reports all leftmost, non-overlapping matches of each pattern in ``SECRET_PATTERNS``. Spans predicted by ``tagger``
    (fitted on ``docs`` by default) are added with ``learned=True`` unless a pattern match contains them. Spans are
    sorted by start, with ties in ``SECRET_PATTERNS`` order. Null or empty text has no spans. Rows are scanned
    independently, regardless of id. The optional, nullable ``source`` column is used as a feature; other columns are
    ignored.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        vars(tagger or fit_tagger(docs))
    )
    return _select_scan_columns(docs).mapInArrow(
        partial(_scan_batches, tagger=broadcast_tagger),
        f"doc_id bigint, spans {SPANS_TYPE}",
    )


def fit_tagger(docs: DataFrame, examples: int = 3000, seed: int = 0) -> Crf:
    """Fit the tagger on ``examples`` excerpts of ``EXCERPT_CHARS`` characters, sampled at arbitrary text offsets.

    The corpus is unlabelled, so a synthetic secret, a benign look-alike or both are injected into each excerpt.
    Matches of ``SECRET_PATTERNS`` are also labelled as secrets.
    """
    rng = Random(seed)
    excerpts = _sample_excerpts(docs, examples, seed) or [("", 0)]
    texts, source_hashes, secret_spans = [], [], []
    for example_idx in range(examples):
        excerpt, source_hash = excerpts[example_idx % len(excerpts)]
        text, injected_spans = _inject_synthetic_lines(excerpt, rng)
        pattern_spans = [
            match.span("value") for _, match in _iter_pattern_matches(text)
        ]
        secret_spans += [
            (example_idx, len(text[:start].encode()), len(text[:end].encode()))
            for start, end in pattern_spans + injected_spans
        ]
        texts.append(text)
        source_hashes.append(source_hash)

    text_buffer = TextBuffer.of(pa.array(texts))
    tokens = extract_token_features(text_buffer, np.array(source_hashes))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for example_idx, start, end in secret_spans:
        first_token = np.searchsorted(
            tokens.ends, text_buffer.offsets[example_idx] + start, side="right"
        )
        tags[
            first_token : np.searchsorted(
                tokens.starts, text_buffer.offsets[example_idx] + end
            )
        ] = INSIDE
        tags[first_token] = BEGIN
    return Crf.fit(tokens.features, tokens.bounds, tags, FEATURE_COUNT)


def _select_scan_columns(docs: DataFrame) -> DataFrame:
    source_hash = F.xxhash64("source" if "source" in docs.columns else F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        source_hash.alias("source"),
    )


def _sample_excerpts(
    docs: DataFrame, sample_size: int, seed: int
) -> list[tuple[str, int]]:
    sampled_docs = _select_scan_columns(docs).where(
        drawn(2 * sample_size / max(docs.count(), 1), seed, "doc_id")
    )
    start = (
        F.pmod(
            F.xxhash64("doc_id"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))
        )
        + 1
    )
    excerpts = sampled_docs.select(
        F.substr("text", start.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"),
        "source",
    )
    return excerpts.orderBy(F.xxhash64("text", "source")).limit(sample_size).collect()


def _inject_synthetic_lines(
    excerpt: str, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Insert synthetic lines between the excerpt's words. Return the text and the injected secret's span, if any."""
    words = excerpt.split(" ")
    kind = rng.choice(("secret", "harmless", "both"))
    if kind != "secret":
        words.insert(rng.randint(0, len(words)), generate_benign_line(rng))
    if kind == "harmless":
        return " ".join(words), []
    insert_idx, (prefix, secret, suffix) = rng.randint(
        0, len(words)
    ), generate_secret_line(rng)
    head = " ".join([*words[:insert_idx], prefix])
    tail = " ".join([suffix + rng.choice(("", "", ".", ",")), *words[insert_idx:]])
    return head + secret + tail, [(len(head), len(head) + len(secret))]


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match[str]]]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.regex.finditer(text):
            if len(match["value"]) >= pattern.min_length:
                yield kind, match


def _scan_batches(
    batches: Iterator[pa.RecordBatch], tagger: Broadcast
) -> Iterator[pa.RecordBatch]:
    for docs, texts in iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK):
        spans_by_row = _predict_spans(
            texts, docs["source"].to_numpy(), Crf(**tagger.value)
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(docs["text"], _PREFILTER_PATTERN)
        ).to_pylist():
            pattern_spans = [
                Span(kind, *match.span(), False)
                for kind, match in _iter_pattern_matches(docs["text"][row].as_py())
            ]
            spans_by_row[row] = _merge_spans(pattern_spans, spans_by_row[row])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "spans": pa.array(spans_by_row, _SPANS_ARROW_TYPE),
            }
        )


def _predict_spans(
    texts: TextBuffer, source_hashes: np.ndarray, tagger: Crf
) -> list[list[Span]]:
    tokens = extract_token_features(texts, source_hashes)
    tags = tagger.decode(tokens.features, tokens.bounds)
    starts = tokens.starts[tags == BEGIN]
    ends = tokens.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    byte_offsets = np.stack([starts, ends, texts.offsets[rows]])
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(texts.data & 0xC0 == 0x80), byte_offsets
    )
    spans_by_row = [[] for _ in source_hashes]
    for row, (start, end, text_start) in zip(rows, char_offsets.T.tolist()):
        spans_by_row[row].append(
            Span(TAGGED_KIND, start - text_start, end - text_start, True)
        )
    return spans_by_row


def _merge_spans(pattern_spans: list[Span], predicted_spans: list[Span]) -> list[Span]:
    merged, max_end = [], 0
    for span in sorted(pattern_spans + predicted_spans, key=lambda span: span.start):
        if not span.learned or span.end > max_end:
            merged.append(span)
        max_end = max(max_end, span.end)
    return merged
