"""Naive reference implementations of the text operators, and helpers for generating synthetic test data."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(rng: Random, word_count: int) -> str:
    """Generate text from random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(word_count)
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in names.split()})


def near_duplicates(
    texts: dict[int, str | None], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) per document, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        shingles[doc_id] = {
            " ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for a, b in combinations(shingles, 2):
        sizes = len(shingles[a]), len(shingles[b])
        overlap = (
            len(shingles[a] & shingles[b])
            if 100 * min(sizes) >= threshold_pct * max(sizes)
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def span_report(spans: list[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Given spans grouped by kind, return the count per kind and a digest of the spans sorted by start offset."""
    serialized = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    )
    return *(sum(span[0] == kind for span in spans) for kind in kinds), sha256(
        serialized
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(get_digits(value)) <= 19 and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in detectors.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def sequence_lengths(segments: list, capacity: int) -> list[int]:
    """Return the packed sequence lengths, asserting that each sequence is contiguous and within ``capacity``."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == lengths[segment["sequence_id"]]
        lengths[segment["sequence_id"]] += segment["length"]
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())
