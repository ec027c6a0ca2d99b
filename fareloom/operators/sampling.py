"""Deterministic, exact-size random splits and samples, and cross-validation folds."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.ordering import with_row_number

DEFAULT_SEED = 42
MIN_SPLIT_ROWS = 5

_FIRST_BITS = 12
# Hash bits resolved by each additional scan, which collects at most 2 ** STEP_BITS counts per cutoff.
STEP_BITS = 16


class RandomOrder:
    """A seeded random ordering of rows with unique ids that can be split at exact positions.

    Each row's sort key (``draw``) is a one-to-one hash of its id, so the ordering has no ties and is independent
    of the table's physical layout. The hash at a given position is found by counting hashes per bit prefix.
    The rows are neither sorted nor shuffled, and the result is a simple predicate on the id.
    """

    def __init__(self, rows: DataFrame, id_column: str, seed: int):
        self._draw = F.xxhash64(
            F.lit(seed).cast("bigint"), F.col(id_column).cast("bigint")
        )
        self._draws = rows.select(self._draw.alias("draw"))
        self._first_counts = self._count_prefixes(self._draws, 64 - _FIRST_BITS)
        self.size = sum(count for _, count in self._first_counts)

    def first(self, counts: Sequence[int]) -> list[Column]:
        """For each ``n`` in ``counts``, return a predicate matching exactly the first ``n`` rows of the ordering."""
        shift = 64 - _FIRST_BITS
        cutoffs = {
            count: self._find(self._first_counts, count)
            for count in counts
            if count > 0
        }
        while shift > 0 and any(rank < size for _, rank, size in cutoffs.values()):
            within_limit = all(size <= 2**STEP_BITS for _, _, size in cutoffs.values())
            step = shift if within_limit else min(shift, STEP_BITS)
            candidates_df = self._draws.where(
                F.shiftright("draw", shift).isin(
                    [prefix for prefix, _, _ in cutoffs.values()]
                )
            )
            shift -= step
            prefix_counts = self._count_prefixes(candidates_df, shift)
            for count, (prefix, rank, _) in cutoffs.items():
                cutoffs[count] = self._find(
                    [entry for entry in prefix_counts if entry[0] >> step == prefix],
                    rank,
                )
        row_prefix = F.shiftright(self._draw, shift)
        return [
            row_prefix <= cutoffs[count][0] if count > 0 else F.lit(False)
            for count in counts
        ]

    @staticmethod
    def _count_prefixes(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(hashes_df.groupBy(F.shiftright("draw", shift)).count().collect())

    @staticmethod
    def _find(counts: list[tuple[int, int]], rank: int) -> tuple[int, int, int]:
        """Return the prefix of the ``rank``-th hash, its rank within that prefix bucket, and the bucket size."""
        cumulative_counts = list(accumulate(count for _, count in counts))
        index = bisect_left(cumulative_counts, rank)
        prefix, size = counts[index]
        return prefix, rank - (cumulative_counts[index] - size), size


def check_test_share(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, got {test_share}"
        )


def check_sample_share(fraction: float) -> None:
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The sample share must be above 0 and at most 1, got {fraction}"
        )


def check_folds(num_folds: int) -> None:
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, got {num_folds}")


def with_test_flag(
    rows: DataFrame, id_column: str, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``, true for a random ``test_share`` of the rows, with the row count rounded up."""
    check_test_share(test_share)
    order = RandomOrder(rows, id_column, seed)
    if order.size < MIN_SPLIT_ROWS:
        raise ValueError(
            f"A split needs at least {MIN_SPLIT_ROWS} rows, got {order.size}"
        )
    (is_test,) = order.first([math.ceil(Fraction(str(test_share)) * order.size)])
    return rows.withColumn("is_test", is_test)


def sample(
    rows: DataFrame, id_column: str, fraction: float = 0.25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a ``fraction`` of the rows without replacement, rounding the sample size half to even."""
    check_sample_share(fraction)
    order = RandomOrder(rows, id_column, seed)
    (is_sampled,) = order.first([_sample_size(order.size, fraction)])
    return rows.where(is_sampled)


def sample_folds(
    rows: DataFrame,
    id_column: str,
    fraction: float,
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return the fold index of each row in :func:`sample`, assigned in hash order; null for unsampled rows."""
    check_sample_share(fraction)
    check_folds(num_folds)
    order = RandomOrder(rows, id_column, seed)
    size = _sample_size(order.size, fraction)
    if size < num_folds:
        raise ValueError(f"A sample of {size} rows cannot fill {num_folds} folds")
    return _first_true_index(order.first(_fold_ends(size, num_folds)))


def with_consecutive_folds(
    rows: DataFrame, id_column: str, num_folds: int = 3
) -> DataFrame:
    """Add ``row_position`` (1-based, ordered by id) and ``fold``.

    Folds are contiguous and equally sized, except that the first folds get one extra row if there is a remainder.
    """
    check_folds(num_folds)
    numbered_df = with_row_number(rows, [id_column], "row_position", "bigint")
    fold_conditions = [
        F.col("row_position") <= end
        for end in _fold_ends(numbered_df.count(), num_folds)
    ]
    return numbered_df.withColumn("fold", _first_true_index(fold_conditions))


def _sample_size(size: int, fraction: float) -> int:
    return round(Fraction(str(fraction)) * size)


def _fold_ends(size: int, num_folds: int) -> list[int]:
    fold_size, remainder = divmod(size, num_folds)
    return [fold_size * fold + min(fold, remainder) for fold in range(1, num_folds + 1)]


def _first_true_index(conditions: Sequence[Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(conditions))
    )
