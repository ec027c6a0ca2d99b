"""Normalization of airport codes, city names and feature names, plus row hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.literals import constant

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Maps former city spellings (lowercase) to their current official names.
CITY_ALIASES = {"dacca": "Dhaka", "chittagong": "Chattogram", "barisal": "Barishal"}


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def airport_code(text: Column | str) -> Column:
    """Trim and uppercase an airport code, returning null if it is blank."""
    return F.upper(trim_to_null(text))


def title_case(text: Column | str) -> Column:
    """Convert each run of letters to title case, e.g. ``o'hare`` becomes ``O'Hare``."""
    # initcap only treats spaces as word boundaries, so insert a temporary space before each run.
    spaced_text = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced_text), r" (?=\p{L})", "")


def normalize_city_name(text: Column) -> Column:
    """Trim and title-case a city name and replace former spellings, returning null if it is blank."""
    canonical_name = F.try_element_at(
        constant(CITY_ALIASES, "map<string,string>"), F.lower(trim_whitespace(text))
    )
    # Fast path: most names are already normalized, and checking costs a quarter as much as rewriting them.
    is_normalized = F.regexp_like(
        text, F.lit(r"^\p{Lu}\p{Ll}*+(?:[ '-]\p{Lu}\p{Ll}*+)*+\z")
    )
    return F.coalesce(
        canonical_name,
        F.when(is_normalized, text).otherwise(title_case(trim_to_null(text))),
    )


def readable_feature(name: Column) -> Column:
    """Format a feature name for display, e.g. ``cat__Class_First Class`` becomes ``Class = First Class``."""
    unprefixed_name = F.substr(name, F.lit(len("num__") + 1))
    category_label = F.regexp_replace(unprefixed_name, "^([^_]*)_", "$1 = ")
    display_name = F.translate(
        F.when(name.startswith("cat__"), category_label).otherwise(name), "_", " "
    )
    return F.when(name.startswith("num__"), unprefixed_name).otherwise(display_name)


def row_digest(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 hash of ``columns`` for use as a join key or state key.

    The null marker and separator bytes never occur in UTF-8, so distinct rows always produce distinct hash inputs.
    """
    values_sql = ", ".join(
        f"coalesce(string(`{name}`), string(X'FE'))" for name in columns
    )
    return F.expr(f"unhex(sha2(concat_ws(string(X'FF'), {values_sql}), 256))")
