"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, those closest in relative entropy to a uniform rate
of 1 are ``min(max_copies, exp(tilt * size))``, with one tilt parameter per source. Newton's method finds the tilts by
minimising the convex dual. The solver runs on *cells*, documents grouped by (source, size), so the cost of even a
heavily skewed source depends only on its number of distinct sizes. Only aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.literals import constant
from fareloom.llm.columns import WORD_PATTERN, count_matches, null_to_empty
from fareloom.operators.joins import join_lookup
from fareloom.operators.ordering import with_row_number
from fareloom.sources.scratch import SizedCheckpoint, checkpoint, checkpoint_with_stats

NEWTON_STEPS = 100
# A source converges when its expected word count is within this fraction of its target, or within half a word.
TOLERANCE = 1e-4
DOCUMENTS_PER_LANE = 256

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """``weigh`` adds ``weight`` to a DataFrame with one row per ``source``. The budget is ``scale`` x total words."""

    weigh: WeightFunction
    scale: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                f"Expected scale >= 0 and max_copies >= 1, got {self.scale} and {self.max_copies}"
            )


def weights_by_name(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, falling back to ``default`` for unlisted or null sources."""
    mapped_weight = F.try_element_at(
        constant(weights, "map<string, double>"), F.col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(mapped_weight, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_idx = ((F.col("turn") - 1) % len(weights)).cast("int")
        ranked = with_row_number(
            sources, [F.asc_nulls_last("source")], "turn", "bigint"
        )
        return ranked.withColumn(
            "weight", F.get(constant(list(weights), "array<double>"), weight_idx)
        ).drop("turn")

    return assign_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each input row.

    Sizes are word counts of the full text. Targets are capped at ``max_copies`` times the source size, and the excess
    is redistributed to the other sources by weight. ``copies`` is the rate rounded down or up so that a source misses
    its target by less than its longest document, or by a few documents when hundreds have the same size. Null sources
    form their own group. Null texts and texts with no words have size 0 and get one copy, unless the source's target
    is 0. Documents of equal size are sampled by id hash, so results are deterministic. Duplicate rows and rows with a
    null id are each counted. Other columns are ignored.
    """
    plan = _build_mix_plan(docs, config)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample each row of ``docs`` to the number of copies given by ``plan_mix``, preserving all columns."""
    plan = _build_mix_plan(docs, config, F.struct("*").alias("row"))
    return plan.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, *passthrough_columns: Column
) -> DataFrame:
    doc_sizes = docs.select(
        "doc_id",
        "source",
        count_matches(null_to_empty("text"), WORD_PATTERN).alias("size"),
        *passthrough_columns,
    )
    cells = checkpoint(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("members"))
    )
    sources = cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("members")).alias("source_size")
    )
    tilts = _solve_tilts(
        cells, _with_targets(config.weigh(sources), config), config.max_copies
    )
    cell_rates = join_lookup(cells, tilts, ["source"]).withColumn(
        "rate", _sampling_rate(config.max_copies)
    )
    quotas = _round_cell_counts(cell_rates).select(
        "source", "size", "members", "source_size", "target", "rate", "raised"
    )

    # Each hash bucket in a cell rounds up the same fraction of documents; a single-bucket cell meets its quota exactly.
    docs_with_quotas = join_lookup(
        doc_sizes, checkpoint_with_stats(quotas), ["source", "size"], weight="members"
    )
    doc_hash = F.xxhash64("doc_id", F.lit(config.seed))
    bucket = F.pmod(doc_hash, F.ceil(F.col("members") / DOCUMENTS_PER_LANE))
    ranked = docs_with_quotas.withColumn(
        "turn",
        F.row_number().over(
            Window.partitionBy("source", "size", bucket).orderBy(doc_hash)
        ),
    )
    docs_with_offsets = ranked.withColumn(
        "phase", F.pmod(F.xxhash64("source", "size", bucket), F.col("members"))
    )
    extra_copy = F.expr(
        "(turn * raised + phase) div members - ((turn - 1) * raised + phase) div members"
    )
    return docs_with_offsets.withColumn(
        "copies", (F.floor("rate") + extra_copy).cast("int")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    sources = checkpoint(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    weight = F.col("weight")
    limit = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = limit <= words_per_weight * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (config.scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(limit, words_per_weight * weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    """Build the capped sampling rate expression. The tilt is infinite when the target is zero or at the cap."""
    exponent = F.when(F.col("size") > 0, F.col("tilt") * F.col("size")).otherwise(0.0)
    return F.when(
        F.col("target") > 0, F.least(F.exp(exponent), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _solve_tilts(
    cells: DataFrame, targets: DataFrame, max_copies: int
) -> SizedCheckpoint:
    """Solve all tilts at once with Newton's method, falling back to bisection when a step would leave the bracket."""
    size = F.col("size")
    target = F.col("target")
    tilt = F.col("tilt")
    rate = _sampling_rate(max_copies)
    initial_tilt = (
        F.when(target <= 0, -math.inf)
        .when(target >= F.col("source_size") * max_copies, math.inf)
        .otherwise(0.0)
    )
    # Every document that contributes words has size >= 1, so these two tilts bracket the root.
    low = F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    high = F.lit(math.log(max_copies))
    state = checkpoint_with_stats(
        targets.withColumns({"tilt": initial_tilt, "low": low, "high": high})
    )

    expected_words = rate * size * F.col("members")
    gradient = F.col("words") - target
    is_unconverged = F.abs(gradient) > F.greatest(TOLERANCE * target, F.lit(0.5))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    next_tilt = F.when(
        newton_tilt.between(F.col("low"), F.col("high")), newton_tilt
    ).otherwise((F.col("low") + F.col("high")) / 2)
    bracket = {
        "low": F.when(gradient < 0, tilt).otherwise(F.col("low")),
        "high": F.when(gradient > 0, tilt).otherwise(F.col("high")),
    }
    columns = state.frame.columns
    for _ in range(NEWTON_STEPS):
        sums = join_lookup(cells, state, ["source"]).groupBy(*columns)
        sums = sums.agg(
            F.sum(expected_words).alias("words"),
            F.sum(F.when(rate < max_copies, expected_words * size)).alias("curvature"),
        )
        next_state = sums.withColumns(bracket).withColumn(
            "tilt", F.when(is_unconverged, _round_to_float32(next_tilt)).otherwise(tilt)
        )
        state = checkpoint_with_stats(next_state, open=F.count_if(is_unconverged))
        state = state.narrowed_to(state.frame.select(*columns))
        if not state.figures["open"]:
            return state
    raise ArithmeticError(
        f"{state.figures['open']} sources are not balanced after {NEWTON_STEPS} Newton steps"
    )


def _round_to_float32(value: Column) -> Column:
    """Round to single precision to mask floating-point differences caused by summation order."""
    return value.cast("float").cast("double")


def _round_cell_counts(cells: DataFrame) -> DataFrame:
    """Add ``raised``, the number of documents in each cell whose rate is rounded up.

    Rounding the cumulative sum of the fractional parts in ascending size order preserves the tilt. Each source's small
    residual word count is then corrected by flipping the rounding direction: first for the shortest documents until
    the target is crossed, then, over a few passes, for the single document that most reduces the error.
    """
    size = F.col("size")
    doc_count = F.col("members")
    round_up_count = F.col("raised")
    residual = F.col("lacking")
    source_window = Window.partitionBy("source")
    preceding_window = source_window.orderBy("size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = (F.col("rate") - F.floor("rate")) * doc_count
    max_flips = (
        F.when(expected == 0, 0)
        .when(residual > 0, doc_count - round_up_count)
        .otherwise(round_up_count)
    )

    def sum_preceding(column: Column) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    remaining_error = F.abs(residual) - sum_preceding(max_flips * size)
    shortest_first_flips = F.least(
        max_flips, F.greatest(F.ceil(F.try_divide(remaining_error, size)), F.lit(0))
    )
    flip_sort_key = F.when(
        (max_flips > 0) & (size < 2 * F.abs(residual)),
        F.struct(F.abs(F.abs(residual) - size), size),
    )
    best_flip = (
        F.min_by(size, flip_sort_key).over(source_window).eqNullSafe(size).cast("int")
    )

    sampled_words = F.sum((F.floor("rate") * doc_count + round_up_count) * size).over(
        source_window
    )
    cells = cells.withColumn(
        "raised",
        F.round(sum_preceding(expected) + expected) - F.round(sum_preceding(expected)),
    )
    for flips in (shortest_first_flips, best_flip, best_flip, best_flip):
        cells = cells.withColumn("lacking", F.col("target") - sampled_words)
        cells = cells.withColumn(
            "raised", (round_up_count + F.signum(residual) * flips).cast("bigint")
        )
    return cells
