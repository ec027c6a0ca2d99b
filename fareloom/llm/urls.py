"""Match URLs against allowlists and blocklists of any size, using only equi-joins.

Each URL is expanded into the *expressions* (host suffix plus path prefix) that a rule could match exactly. These are
joined to the rules on a SHA-256 hash prefix, and each match is verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.literals import constant
from fareloom.llm.columns import evaluate_once, lower_ascii, null_to_empty
from fareloom.operators.joins import join_lookup
from fareloom.sources.scratch import SizedCheckpoint, checkpoint_with_stats

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; the path runs from
    there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule (``host``, ``path``,
    ``verdict``) matches URLs on its host or any subdomain whose path starts with the rule's path. The longest matching
    rule takes precedence, then the one with the longer host, then ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    Rules without a host or verdict are ignored, and rules without a path match every path. Rules are deduplicated.
    Duplicate pages and pages with a null id are preserved. Expansion is bounded by the rules' host depths and path
    lengths, even for very long URLs. Other columns are ignored.
    """
    rule_index = _index_rules(rules, prefix_bytes)
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", lower_ascii(host).alias("host"), path.alias("path")
    )
    exploded = parsed_urls.select(
        "*",
        F.posexplode_outer(_url_expression_digests(rule_index)).alias(
            "position", "own_digest"
        ),
    )
    candidates = join_lookup(
        exploded.withColumn("prefix", F.substring("own_digest", 1, prefix_bytes)),
        rule_index,
        ["prefix"],
        "left",
    )

    precedence = F.struct(
        F.length("rule"), "host_length", F.col("verdict") == "block", "verdict", "rule"
    )
    best_matches = candidates.groupBy("page_id", "host", "path").agg(
        F.max(F.when(F.col("own_digest") == F.col("digest"), precedence)).alias("best"),
        F.count_if(
            F.expr("coalesce(position, 0) = 0 and coalesce(is_first, true)")
        ).alias("repeats"),
    )
    return best_matches.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _index_rules(rules: DataFrame, prefix_bytes: int) -> SizedCheckpoint:
    """Deduplicate the rules and index them by hash prefix, collecting their host depths and path lengths as stats."""
    host, path = F.col("host"), F.col("path")
    valid_rules = rules.where((host != "") & F.col("verdict").isNotNull())
    distinct_rules = valid_rules.select(
        lower_ascii(host).alias("host"), null_to_empty("path").alias("path"), "verdict"
    ).distinct()
    digest = _digest(host, path)
    hashed_rules = distinct_rules.withColumns(
        {"digest": digest, "prefix": F.substring(digest, 1, prefix_bytes)}
    )
    rule_index = checkpoint_with_stats(
        hashed_rules.withColumn(
            "is_first",
            F.expr(
                "row_number() over (partition by prefix order by digest, verdict) = 1"
            ),
        ),
        depths=F.collect_set(F.size(F.split(host, r"\."))),
        folder_lengths=F.collect_set(F.when(path.endswith("/"), F.length(path))),
        other_lengths=F.collect_set(F.when(~path.endswith("/"), F.length(path))),
    )
    enriched_rules = rule_index.frame.withColumns(
        {"rule": F.concat(host, path), "host_length": F.length(host)}
    )
    return rule_index.narrowed_to(enriched_rules.drop("host", "path"))


def _url_expression_digests(rule_index: SizedCheckpoint) -> Column:
    host, path = F.col("host"), F.col("path")
    depths, folder_lengths, other_lengths = (
        constant(sorted(rule_index.figures[name]), "array<int>")
        for name in ("depths", "folder_lengths", "other_lengths")
    )
    suffix_depths = evaluate_once(
        F.size(F.split(host, r"\.")),
        lambda num_labels: F.filter(depths, lambda depth: depth <= num_labels),
    )
    prefix_lengths = F.array_union(
        F.filter(
            folder_lengths, lambda length: F.substr(path, length, F.lit(1)) == "/"
        ),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )

    def hash_expressions(depth: Column, prefixes: Column) -> Column:
        host_suffix = F.call_function("substring_index", host, F.lit("."), -depth)
        return F.transform(prefixes, lambda prefix: _digest(host_suffix, prefix))

    path_prefixes = F.transform(prefix_lengths, lambda length: F.left(path, length))
    return evaluate_once(
        path_prefixes,
        lambda prefixes: F.flatten(
            F.transform(suffix_depths, lambda depth: hash_expressions(depth, prefixes))
        ),
    )
