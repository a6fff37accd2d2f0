"""Strict CSV parsing with column expressions.

Spark's CSV parser skips empty lines and repairs unclosed quotes, but a load must reject both.
Here every double quote opens or closes a quoted section, regardless of its position. The patterns
use only possessive quantifiers, so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'


def has_odd_quotes(text: Column | str) -> Column:
    """Return true if the text ends inside quotes, assuming it starts outside them."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def count_separators(line: Column | str, starts_quoted: Column) -> Column:
    """Count the unquoted commas in one line of a possibly multiline record."""
    prefixed_line = concat(when(starts_quoted, '"').otherwise(""), line)
    return length(regexp_replace(prefixed_line, r'"[^"]*+"?|[^",]++', ""))


def split_records(text: Column | str) -> Column:
    """Split text with balanced quotes at every unquoted LF or CRLF."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def split_fields(record: Column | str) -> Column:
    """Split a record at every unquoted comma, and unquote the fields.

    An unquoted empty field becomes null, while a quoted one becomes the empty string.
    """
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_PATTERN), 1
    )
    fields = when(contains(record, lit('"')), quote_aware_fields).otherwise(
        split(record, ",")
    )
    return transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.contains('"'), unquoted).when(field != "", field)
