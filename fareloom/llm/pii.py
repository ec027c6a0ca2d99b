"""PII detection and redaction, extended with context patterns bootstrapped from the corpus.

Values that match a known format are the *seeds*. The words around a value are its context *patterns*, and patterns and
values form a bipartite graph. A pattern is trusted for a kind of PII if most of its values are known to be of that
kind. That label then propagates to the pattern's other values, which support more patterns in the next iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.literals import string_array_literal
from fareloom.llm.columns import SPANS_TYPE, evaluate_once, null_to_empty, prefix_scan
from fareloom.llm.pii_patterns import (
    PII_PREFILTER_PATTERN,
    PII_FORMATS,
    IDENTIFIER_FORMAT,
    extract_mentions,
)
from fareloom.operators.joins import join_lookup
from fareloom.sources.scratch import SizedCheckpoint, checkpoint, checkpoint_with_stats

_JOIN_KEYS = ("id_hash", "text_hash")
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern bootstrapping settings.

    A pattern's confidence is the Wilson lower bound, with z-score ``z``, on the fraction of its values of one kind.
    """

    iterations: int = 3
    min_confidence: float = 0.5
    z: float = 2.58


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Scan each text in full and add its PII ``spans`` (kind, start, end, learned), replacing any existing column.

    Reports all valid ``PII_FORMATS`` matches, plus every mention of a discovered value as a learned span. Spans may
    overlap and are sorted by start, with ties in ``PII_FORMATS`` order. Null or empty texts have no spans. Each
    (value, pattern) pair counts once, so duplicate texts and rows do not affect scores. Ids may be null or duplicated.
    """
    return _with_spans(docs.drop("spans"), config).select("row.*", "spans")


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace the spans found by ``detect_pii`` with placeholders such as ``[EMAIL]``, keeping all rows and columns."""
    annotated = _with_spans(docs, config)
    text = F.col("row.text")
    redacted = F.when(
        F.size("spans") > 0, redact_spans(text, F.col("spans"))
    ).otherwise(text)
    return annotated.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans, sorted by start, with ``[KIND]`` placeholders. Overlapping spans share the first placeholder."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            with_bom = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.coalesce(F.array_max(max_ends), F.lit(0)), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # UTF-32 is fixed-width (four bytes per code point), so offsets can be located without scanning the text.
    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: evaluate_once(
            running_max_ends,
            lambda max_ends: build_redacted_text(utf32_bytes, max_ends),
        ),
    )


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> SizedCheckpoint:
    """Return the ``value``, ``kind`` and ``confidence`` of identifiers whose mentions match trusted patterns.

    When scoring patterns, a seed has weight 1 and a discovered value is weighted by its best pattern's confidence.
    """
    edges = checkpoint(
        mentions.select(
            "value", F.explode(_context_patterns()).alias("pattern")
        ).distinct()
    )
    seeds = (
        mentions.where(F.col("kind").isNotNull())
        .groupBy("value")
        .agg(F.min("kind").alias("kind"))
    )
    labels = checkpoint_with_stats(
        seeds.withColumns({"confidence": F.lit(1.0), "learned": F.lit(False)})
    )
    for _ in range(config.iterations):
        graph = join_lookup(edges, labels, ["value"], "left")
        trusted_patterns = checkpoint_with_stats(
            _score_patterns(graph, config.z).where(
                F.col("confidence") >= config.min_confidence
            )
        )
        if not trusted_patterns.row_count:
            break
        candidates = join_lookup(
            graph.where(F.col("kind").isNull()).select("value", "pattern"),
            trusted_patterns,
            ["pattern"],
        )
        new_labels = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        updated_labels = checkpoint_with_stats(
            labels.frame.unionByName(
                new_labels.select("value", "best.*", F.lit(True).alias("learned"))
            )
        )
        if updated_labels.row_count == labels.row_count:
            break
        labels = updated_labels
    return checkpoint_with_stats(labels.frame.where("learned").drop("learned"))


def _context_patterns() -> Column:
    """Build a mention's patterns: the previous word, the previous two words, and the word on each side.

    Punctuation between words is ignored.
    """
    word, separator = r"\p{L}++", r"[^\p{L}\p{N}\n]"
    before = F.lower("before")
    after = F.lower("after")

    def extract_or_null(text: Column, regex: str) -> Column:
        return F.nullif(F.regexp_extract(text, regex, 1), F.lit(""))

    prev_word = extract_or_null(before, rf"({word}){separator}*+\z")
    second_prev_word = extract_or_null(
        before, rf"({word}){separator}++{word}{separator}*+\z"
    )
    next_word = extract_or_null(after, rf"\A{separator}*+({word})")
    left = F.concat(prev_word, F.lit(" _"))
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            left,
            F.concat(second_prev_word, space, left),
            F.concat(left, space, next_word),
        )
    )


def _score_patterns(graph: DataFrame, z: float) -> DataFrame:
    """Return each pattern's most likely ``kind`` and its ``confidence`` (Wilson lower bound)."""
    by_kind = graph.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), F.count("*").alias("values")
    )
    best = F.max(F.struct("support", "kind"))
    totals = by_kind.groupBy("pattern").agg(
        best.alias("best"), F.sum("values").alias("n")
    )
    support, n = F.col("best.support"), F.col("n")
    lower_bound = (
        support + z * z / 2 - z * F.sqrt(support * (n - support) / n + z * z / 4)
    ) / (n + z * z)
    return totals.select(
        "pattern", "best.kind", F.round(lower_bound, 9).alias("confidence")
    )


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``spans``. Texts that fail the prefilter bypass the join."""
    text = F.col("text")
    is_candidate = null_to_empty("text").rlike(PII_PREFILTER_PATTERN)
    keys = [
        F.xxhash64(column).alias(key)
        for column, key in zip(("doc_id", "text"), _JOIN_KEYS)
    ]
    all_mentions = F.concat(
        *(
            extract_mentions(text, *entry)
            for entry in [*PII_FORMATS.items(), (None, IDENTIFIER_FORMAT)]
        )
    )
    exploded = docs.where(is_candidate).select(*keys, F.inline_outer(all_mentions))
    mentions = checkpoint(exploded.where(F.col("value").isNotNull()))

    matched = mentions.where(F.col("kind").isNotNull()).withColumn(
        "learned", F.lit(False)
    )
    learned = join_lookup(
        mentions.where(F.col("kind").isNull()).drop("kind"),
        discover_identifiers(mentions, config),
        ["value"],
    )
    spans = matched.unionByName(
        learned.withColumn("learned", F.lit(True)).drop("confidence")
    )
    sort_key = F.struct(
        "start",
        "learned",
        F.array_position(string_array_literal(PII_FORMATS), F.col("kind")),
        "kind",
        "end",
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_set(sort_key)),
        lambda span: F.struct(span.kind, span.start, span.end, span.learned),
    )
    # Serialize the spans to JSON so that their size can be measured.
    spans_by_doc = checkpoint_with_stats(
        spans.groupBy(*_JOIN_KEYS).agg(
            F.to_json(sorted_spans.cast(SPANS_TYPE)).alias("spans")
        )
    )
    candidate_docs, clean_docs = (
        docs.where(condition).select(*keys, F.struct("*").alias("row"))
        for condition in (is_candidate, ~is_candidate)
    )
    joined = join_lookup(candidate_docs, spans_by_doc, _JOIN_KEYS, "left").unionByName(
        clean_docs, allowMissingColumns=True
    )
    return joined.select(
        "row",
        F.coalesce(F.from_json("spans", SPANS_TYPE), F.array().cast(SPANS_TYPE)).alias(
            "spans"
        ),
    )
