"""Tests for column expressions. Emails and numbers are synthetic, and many are deliberately invalid."""

import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from contactloom.functions.emails import email_key, normalize_email
from contactloom.functions.text import (
    WHITE_SPACE,
    fold_case,
    is_filled,
    is_two_letters,
    letters_and_digits,
    strip,
    upper_letters,
)
from tests.by_hand import normalized_email


def assert_maps(spark, column_fn, expected):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], "value string"
    ).coalesce(1)
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_whitespace_is_unicode_separators_and_six_control_characters():
    characters = map(chr, range(sys.maxunicode + 1))
    separators = {c for c in characters if unicodedata.category(c).startswith("Z")}
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {
        f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb",
        "\xa0": "",
        "\x1fà": "\x1fà",
        None: None,
    }
    assert_maps(spark, strip, cases)


def test_email_key_trims_spaces_but_not_tabs(spark):
    assert_maps(spark, email_key, {" ÉVA@X ": "éva@x", "\tA@X": "\ta@x"})


def test_case_conversion_maps_characters_one_to_one(spark):
    assert_maps(
        spark,
        upper_letters,
        {"or": "OR", "ß": "ß", "aßé🌿": "AßÉ🌿", "": "", None: None},
    )
    assert_maps(spark, fold_case, {"ΟΔΟΣ": "οδοσ", "İL": "il", "ЖЁ": "жё"})


def test_state_codes_are_two_ascii_letters(spark):
    invalid_cases = dict.fromkeys(
        ["O", "ORE", "O1", "OR\n", " OR", "ÖR", "", None], False
    )
    assert_maps(spark, is_two_letters, {"OR": True, "zz": True, **invalid_cases})


def test_is_filled_accepts_spaces_but_not_empty_or_null(spark):
    assert_maps(spark, is_filled, {" ": True, "": False, None: False})


def test_letters_and_digits_keeps_accents_and_other_scripts(spark):
    assert_maps(
        spark, letters_and_digits, {"Café-9, Ltd.": "café9ltd", "カキ 🌿 ²": "カキ"}
    )


def test_email_length_limits(spark):
    domain = ".".join(["b" * 63, "c" * 63, "d" * 61])
    longest = f"{'a' * 64}@{domain}"
    too_long = [
        longest + "d",
        f"{'a' * 65}@b.c",
        f"a@{'b' * 64}.c",
        "a." * 50_000 + "a@b.c",
    ]
    assert len(longest) == 254
    assert_maps(spark, normalize_email, {longest: longest, **dict.fromkeys(too_long)})


_EMAIL_PART = st.lists(
    st.sampled_from([*"aaaZZ9-", "b.c", ".", "_", "é", "\n", "@"]), max_size=5
)
_EMAIL = st.builds(
    lambda local, domain: f"{''.join(local)}@{''.join(domain)}",
    _EMAIL_PART,
    _EMAIL_PART,
)


@settings(max_examples=4, deadline=None, database=None)
@given(emails=st.lists(_EMAIL, max_size=300))
def test_normalize_email_matches_reference_and_is_idempotent(spark, emails):
    edge_cases = [
        "\xa0Bo@EXAMPLE.com\t",
        "a@b",
        "a@b.c9",
        "a@9.c",
        "a@-b.c",
        "a@b-.c",
        "a..b@c.d",
        "",
    ]
    expected = {email: normalized_email(email) for email in [*emails, *edge_cases]}
    assert expected[edge_cases[0]] == "Bo@example.com"
    assert_maps(spark, normalize_email, expected)
    assert_maps(spark, lambda email: normalize_email(normalize_email(email)), expected)
