"""Text and array column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


def null_to_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def drawn(fraction: Column | float, seed: int, *keys: str) -> Column:
    """Return a deterministic, hash-based sampling predicate that is true for about ``fraction`` of the keys."""
    return F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(2**53)) < F.lit(
        fraction
    ) * float(2**53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Used directly in a lambda, it is recomputed per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Each pass doubles the stride, so the scan takes O(n log n) steps; appending one value at a time would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return evaluate_once(values, scan)
