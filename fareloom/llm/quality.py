"""Document quality rules, applied as a short-circuit cascade in descending order of rejection rate per unit cost."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    drawn,
    count_matches,
    null_to_empty,
    words,
)
from fareloom.sources.scratch import checkpoint

MIN_WORDS = 50
WORD_LENGTH_BOUNDS = (2, 12)
# Upper limits for normal prose, as a percentage of the word count (or the line count, for duplicate lines).
MAX_REPEAT_WORDS = 50
MAX_SYMBOLS = 10
MAX_UPPERCASE_WORDS = 50
MAX_DUPLICATE_LINES = 50


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: str
    rejected_share: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def text_metrics() -> dict[str, Column]:
    """Return count metrics over the full ``text``, keyed by name. All are 0 for null text."""
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": count_matches(text, WORD_PATTERN),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": evaluate_once(
            lines, lambda items: F.size(items) - F.size(F.array_distinct(items))
        ),
        "n_repeat_words": evaluate_once(words(text), _count_words_in_repeated_trigrams),
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def standard_rules(metrics: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Return each rule's rejection predicate. Pass ``metrics`` to reuse precomputed ``text_metrics`` columns."""
    text = null_to_empty("text")
    counts = metrics or text_metrics()
    n_words = counts["n_words"]
    n_lines = count_matches(text, r"[^\x20\x09-\x0D][^\n]*")
    n_uppercase_words = count_matches(text, r"\p{Lu}{2,}")
    return {
        "too_short": n_words < MIN_WORDS,
        "repeated_words": 100 * counts["n_repeat_words"] > MAX_REPEAT_WORDS * n_words,
        "repeated_lines": 100 * counts["n_dup_lines"] > MAX_DUPLICATE_LINES * n_lines,
        "symbols": 100 * counts["n_symbols"] > MAX_SYMBOLS * n_words,
        "shouting": 100 * n_uppercase_words > MAX_UPPERCASE_WORDS * n_words,
        "word_length": ~F.try_divide(counts["word_chars"], n_words).between(
            *WORD_LENGTH_BOUNDS
        ),
    }


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, sample_size: int = 1000
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule that rejects the row. Later rules are not evaluated.

    Rules are ordered by ``profile_rules``. The order affects run time and which failing rule is reported, but never
    ``kept``. A rule that evaluates to null does not reject. The standard rules reject null or empty text as too short
    and evaluate long text without truncation. Rows are evaluated independently, regardless of id. Existing ``kept``
    and ``rejected_by`` columns are replaced.
    """
    rules = standard_rules() if rules is None else rules
    rejection_reasons = [
        F.when(rules[estimate.rule], estimate.rule)
        for estimate in profile_rules(docs, rules, sample_size)
    ]
    evaluated = docs.withColumn(
        "rejected_by", F.coalesce(*rejection_reasons, F.lit(None).cast("string"))
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Column], sample_size: int = 1000
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_size`` documents and sort by descending rejection rate per unit cost.

    Ties go to the cheaper rule. Each evaluation is timed on the executor, so cost excludes scan and scheduling time.
    """
    if not rules:
        return []
    sample = checkpoint(
        docs.where(drawn(sample_size / max(docs.count(), 1), 0, "doc_id"))
    )

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def time_rule(name: str) -> DataFrame:
        timed = F.struct(
            nano_time().alias("before"),
            rules[name].alias("rejected"),
            nano_time().alias("after"),
        )
        return sample.select(F.lit(name).alias("rule"), F.inline(F.array(timed)))

    timings = reduce(DataFrame.union, map(time_rule, rules)).groupBy("rule")
    stats = timings.agg(
        F.count_if("rejected") / F.count("*"), F.avg(F.col("after") - F.col("before"))
    )
    estimates_by_rule = {row["rule"]: RuleEstimate(*row) for row in stats.collect()}
    estimates = [
        estimates_by_rule.get(name, RuleEstimate(name, 0.0, 0.0)) for name in rules
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejection_per_cost, estimate.nanoseconds),
    )


def _count_words_in_repeated_trigrams(all_words: Column) -> Column:
    """Count the distinct word positions covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(word: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", word, F.get(all_words, start + 1), F.get(all_words, start + 2)
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            return (trigram.phrase == F.get(trigrams, i - 1).phrase) | (
                trigram.phrase == F.get(trigrams, i + 1).phrase
            )

        positions = F.transform(
            F.filter(trigrams, is_repeated),
            lambda trigram: F.sequence(trigram.start, trigram.start + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    start_words = F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0)))
    return evaluate_once(
        F.sort_array(F.transform(start_words, build_trigram)), count_covered_words
    )
