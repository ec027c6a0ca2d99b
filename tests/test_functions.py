"""Tests for column expressions on individual values. The malformed values are synthetic."""

import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareloom.functions import parsing, text, travel
from tests.samples import frame


def assert_maps(spark, expression, expected: dict, sql_type="string"):
    df = frame(spark, f"value {sql_type}", [(value,) for value in expected])
    assert dict(df.select("value", expression).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_accepts_only_finite_ascii_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "+7400": 7400.0,
        "9900.": 9900.0,
        ".5": 0.5,
        "1.25e4": 12500.0,
        "\t-3\xa0": -3.0,
        "1E-2": 0.01,
    }
    invalid = [
        "1,250.00",
        "1.5d",
        "12f",
        "0x1F",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        ".",
        "1 2",
        "",
        "\N{BENGALI DIGIT ONE}",
        None,
    ]
    assert_maps(spark, parsing.to_number("value"), valid | dict.fromkeys(invalid))


def test_parse_timestamp_accepts_only_valid_times_in_exact_format(spark):
    invalid = [
        "2025-02-29 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "2025-1-1 10:00:00",
        "2025-01-01T10:00:00",
        " 2025-01-01 10:00:00",
        "2025-01-01 10:00:00\n",
        "0000-01-01 00:00:00",
        None,
    ]
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)
    } | dict.fromkeys(invalid)
    assert_maps(spark, parsing.parse_timestamp("value"), expected)


def test_null_markers_require_exact_match(spark):
    unchanged = {value: value for value in (" NA", "na", "NAN", " ", "none")}
    assert_maps(
        spark,
        parsing.missing_to_null("value"),
        dict.fromkeys(parsing.NULL_MARKERS) | unchanged,
    )


def test_whitespace_chars_match_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITESPACE_CHARS)
        == {
            chr(codepoint)
            for codepoint in range(sys.maxunicode)
            if chr(codepoint).isspace()
        }
        - separators
    )


def test_airport_codes(spark):
    assert_maps(
        spark,
        text.airport_code("value"),
        {"\t dac\xa0": "DAC", "é1": "É1", " \n": None, None: None},
    )


def test_city_names(spark):
    spellings = [
        "cox's BAZAR",
        "Cox's Bazar",
        "2nd field",
        "saint-ysmere",
        "ØVRELUND  havn",
        "дорвинск",
        "a_b",
        "McRae",
        "Ul Qasrin",
    ]
    aliases = {
        "Dacca": "Dhaka",
        " CHITTAGONG\xa0": "Chattogram",
        "barisal": "Barishal",
        "old dacca": "Old Dacca",
    }
    expected = (
        {name: name.title() for name in spellings}
        | aliases
        | {"Sylhet\n": "Sylhet", " ": None, None: None}
    )
    assert_maps(spark, text.normalize_city_name(F.col("value")), expected)


def test_readable_feature_names(spark):
    expected = {
        "num__Days_Before": "Days_Before",
        "cat__Departure Season_pre_monsoon": "Departure Season = pre monsoon",
        "cat__Class": "Class",
        "Cat__a_b": "Cat  a b",
    }
    assert_maps(spark, text.readable_feature(F.col("value")), expected)


def test_row_digests_distinguish_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a\xff", "b"),
        ("a", "\xffb"),
        ("a", "\xfe"),
        ("ab", ""),
    ]
    digests_df = frame(spark, "x string, y string", rows * 2).select(
        text.row_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_booking_window_upper_bounds_are_inclusive(spark):
    expected = {
        -1.0: "last_minute_0_3",
        3.0: "last_minute_0_3",
        3.5: "short_term_4_7",
        14.0: "mid_term_8_14",
        30.0: "planned_15_30",
        60.0: "early_31_60",
        61.0: "very_early_61_plus",
        None: "unknown",
    }
    assert_maps(spark, travel.booking_window("value"), expected, "double")


def test_seasons(spark):
    seasons = (
        ["winter"] * 2
        + ["pre_monsoon"] * 3
        + ["monsoon"] * 4
        + ["post_monsoon"] * 2
        + ["winter"]
    )
    expected = dict(enumerate(seasons, start=1)) | {0: None, 13: None, None: None}
    assert_maps(spark, travel.season_of_month(F.col("value")), expected, "int")


def test_route_labels(spark):
    expected = {" dac": "DAC -> CXB", None: "NAN -> CXB", " ": " -> CXB"}
    assert_maps(spark, travel.route_label("value", F.lit("cxb ")), expected)
