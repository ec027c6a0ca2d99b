"""Queries that run the text operators with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. Long outputs are
reported as counts and digests, so that runs can be compared.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.literals import create_report_df
from fareloom.llm import (
    chat,
    jaccard,
    mixing,
    packing,
    pii,
    quality,
    search,
    secrets,
    tokenizing,
    toxicity,
    urls,
)
from fareloom.llm.columns import WORD_PATTERN
from fareloom.llm.pii_patterns import PII_FORMATS
from fareloom.sources.tables import read_table, repartition_documents

SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "byte_bpe_50k.json"
QUERY_SAMPLE_INTERVAL = 100
MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights((3, 1, 2)), scale=1.5, max_copies=2
)
URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard.jaccard_join(_read_documents(spark, data_dir))


NGRAM_JACCARD_JOIN_SQL = f"""
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{WORD_PATTERN}') as words
    from documents),
shingles as (
    select distinct doc_id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') for i in range(greatest(len(words) - 4, least(len(words), 1)))]
    ) as shingle
    from texts),
sizes as (select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id),
links as (
    select x, y
    from (select a.doc_id x, b.doc_id y, count(*) common from shingles a join shingles b using (shingle) group by all)
    join sizes a on a.doc_id = x join sizes b on b.doc_id = y
    where 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, other) as (select doc_id, doc_id from sizes union select doc_id, y from reached join links on other = x)
select doc_id, n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = quality.text_metrics()
    rules = quality.standard_rules({name: F.col(name) for name in metrics})
    evaluated = quality.apply_quality_rules(
        _read_documents(spark, data_dir).select("doc_id", "text").withColumns(metrics),
        rules,
    )
    base_failed = rules["too_short"] | rules["repeated_words"]
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and its position in a training sequence."""
    return packing.pack(
        token_pieces(_read_documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document by regex patterns and by the tagger."""
    return span_report(
        secrets.scan_secrets(_read_documents(spark, data_dir)), secrets.SECRET_PATTERNS
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by integer inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding")).alias("vector")
    )
    return search.top_k_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


EXACT_TOP_K_SEARCH_SQL = f"""
with vectors as (
    select vec_id, [cast(floor(1024 * cast(x as double)) as bigint) for x in embedding if isfinite(x)] as vector
    from embeddings where len(vector) = len(embedding)),
scores as (
    select q.vec_id as query_id, v.vec_id,
        cast(coalesce(list_sum([pair[1] * pair[2] for pair in list_zip(q.vector, v.vector)]), 0) as bigint) as score
    from vectors q join vectors v on q.vec_id <> v.vec_id where q.vec_id % {QUERY_SAMPLE_INTERVAL} = 0)
select query_id, cast(row_number() over (partition by query_id order by score desc, vec_id) as int) as rank,
    vec_id, score
from scores qualify rank <= 10"""


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document by known formats and by context patterns learned from the corpus."""
    return span_report(
        pii.detect_pii(_read_documents(spark, data_dir).select("doc_id", "text")),
        PII_FORMATS,
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with its longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_report_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


URL_FILTER_SQL = f"""
with located as (
    select page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) as parts,
        translate(parts['host'], '{string.ascii_uppercase}', '{string.ascii_lowercase}') as host,
        parts['path'] as path
    from pages),
rules as (select unnest({list(URL_RULES)}, recursive := true))
select page_id, p.host, p.path, r.host || r.path as rule, coalesce(r.verdict, 'allow') as verdict
from located p left join rules r on ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) in a 150% mix with round-robin source weights 3, 1, 2."""
    mix_plan = mixing.plan_mix(_read_documents(spark, data_dir), MIX_CONFIG).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity with a model fitted on the labelled documents."""
    docs = _read_documents(spark, data_dir)
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, toxicity_labels(spark, data_dir))
    )


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenizing.tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def span_report(annotated_docs: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Report per document: pattern match counts by kind, the matches' digest, and all spans as ``kind:start:end,...``."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return annotated_docs.select(
        "doc_id", *map(count_kind, kinds), digest, format_spans("spans").alias("spans")
    )


def chat_report(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Expand conversations into examples, then reconstruct them from the examples alone as a round-trip check.

    Turns are parsed from each conversation's last example, and trainable text is extracted using the loss masks of
    all its examples.
    """
    short_examples, long_examples = chat.build_chat_examples_by_length(
        turns, template, keep_unanswered=True
    )
    return _reconstruct_conversations(short_examples, template).union(
        _reconstruct_conversations(long_examples, template)
    )


def _reconstruct_conversations(
    examples: DataFrame, template: chat.ChatTemplate
) -> DataFrame:
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_last"), template.parse(F.col("text")))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    example_summaries = parsed.select(
        "conv_id",
        F.when(F.col("is_last"), F.size("turns")).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("example", chat.extract_trainable_text(template).alias("text")).alias(
            "loss"
        ),
        F.length("text").alias("chars"),
    )
    conversations = example_summaries.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss_columns = [
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    ]
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_columns,
        "formatted_chars",
        "n_examples",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_table(spark, data_dir, "documents"))
