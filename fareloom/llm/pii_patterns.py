"""Regexes and validators for extracting candidate PII: known formats and generic identifiers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.llm.columns import evaluate_once, prefix_scan

CONTEXT_CHARS = 40


class PiiFormat(NamedTuple):
    """A ``regex`` whose matches must pass ``is_valid``. Only texts matching the ``clue`` prefilter can contain one."""

    regex: str
    clue: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# The possessive quantifiers and lookbehinds do not change what matches. On very long runs of digits or letters, they
# prevent stack overflows and stop the match from being retried at every character.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": PiiFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]++\.[0-9]",
        _is_valid_ipv4,
    ),
    "card": PiiFormat(
        r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", _is_valid_card_number
    ),
    "phone": PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
PII_PREFILTER_PATTERN = "[0-9@]"
# Matches six or more digits with optional separators, or a word of six or more characters with a digit or @ in its
# first 64 characters.
IDENTIFIER_FORMAT = PiiFormat(
    r"(?<![\p{L}\w])(?:[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){5,40}+(?![\p{L}\w@])"
    r"|(?=[A-Za-z_.:/+-]{0,63}+[0-9@])\w++(?:[.@:/+-]\w++)*+)",
    PII_PREFILTER_PATTERN,
    lambda value: (F.length(value) >= 6) & value.rlike(PII_PREFILTER_PATTERN),
)


def extract_mentions(text: Column, kind: str | None, pii_format: PiiFormat) -> Column:
    """Extract valid, leftmost non-overlapping matches: kind, start, end, value and ``before``/``after`` context."""

    def build_mentions(segments: Column) -> Column:
        def build_mention(end: Column, index: Column) -> Column:
            value = F.get(segments.matches, index)
            fields = {
                "kind": F.lit(kind).cast("string"),
                "start": end - F.length(value),
                "end": end,
                "value": F.lower(value),
                "before": F.right(F.get(segments.gaps, index), F.lit(CONTEXT_CHARS)),
                "after": F.left(F.get(segments.gaps, index + 1), F.lit(CONTEXT_CHARS)),
            }
            return F.when(
                pii_format.is_valid(value),
                F.struct(*(field.alias(name) for name, field in fields.items())),
            )

        offset_deltas = F.transform(
            segments.matches,
            lambda value, index: F.length(F.get(segments.gaps, index))
            + F.length(value),
        )
        return F.array_compact(
            F.transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_mention)
        )

    def split_on_matches(candidate_text: Column) -> Column:
        matches = F.regexp_extract_all(candidate_text, F.lit(pii_format.regex), 0)
        return F.struct(
            matches.alias("matches"),
            F.split(candidate_text, pii_format.regex).alias("gaps"),
        )

    return evaluate_once(
        evaluate_once(
            F.when(text.rlike(pii_format.clue), text).otherwise(""), split_on_matches
        ),
        build_mentions,
    )
