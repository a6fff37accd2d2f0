"""Trimming, case folding and empty-string checks.

Loads trim only spaces, as Spark's ``trim`` does. Requests use :func:`strip`, which trims all
Unicode whitespace.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    upper,
    when,
)

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# State code format, case-insensitive. Unlike "$", "\z" does not accept a trailing newline.
TWO_LETTERS_PATTERN = r"\A[A-Za-z]{2}\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty. Never returns null."""
    return coalesce(octet_length(text) > 0, lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_two_letters(text: Column | str) -> Column:
    """Return true if the text is exactly two ASCII letters. Never returns null."""
    return coalesce(rlike(text, lit(TWO_LETTERS_PATTERN)), lit(False))


def fold_case(text: Column | str) -> Column:
    """Lowercase the text with a one-to-one character mapping.

    Spark's ``lower`` expands a dotted capital I to two characters, and maps a capital sigma based
    on its position in the word. A match key must not depend on either behavior.
    """
    without_dotted_i = replace(text, lit("İ"), lit("i"))
    return lower(replace(without_dotted_i, lit("Σ"), lit("σ")))


def upper_letters(text: Column | str) -> Column:
    """Uppercase characters one-to-one, so that ``ß`` does not become the state code ``SS``."""

    def upper_char(char: Column) -> Column:
        return when(length(upper(char)) == 1, upper(char)).otherwise(char)

    uppercased = upper(text)
    uppercased_per_char = array_join(transform(split(text, ""), upper_char), "")
    return when(length(uppercased) == length(text), uppercased).otherwise(
        uppercased_per_char
    )


def extract_digits(text: Column | str) -> Column:
    """Keep only the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def letters_and_digits(text: Column | str) -> Column:
    """Fold case and keep only Unicode letters and decimal digits."""
    return regexp_replace(fold_case(text), r"[^\p{L}\p{Nd}]+", "")


def strip_punctuation(text: Column | str) -> Column:
    """Fold case and remove whitespace and punctuation, keeping accents, vowel signs and symbols.

    Unicode classifies ``#``, ``%`` and ``@`` as punctuation, but they are kept because they stand
    for words in a name.
    """
    return regexp_replace(fold_case(text), rf"[[{WHITE_SPACE}\p{{P}}]&&[^#%@]]+", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none is true."""
    return null_if_empty(
        concat_ws(",", *(when(c, name) for name, c in conditions.items()))
    )
