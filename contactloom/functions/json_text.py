"""Strict parsing and null-preserving serialization of flat JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_TYPED = "_typed_members"
_PLAIN = "_plain_members"

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# The parser's key length limit is not configurable. This pattern matches every string from left to
# right and captures its content, unless the string is a well-formed, very long key.
_LONG_KEY_LENGTH = 1_000
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})'
_STRING_PATTERN = rf'(?s)"(?:{_CHARACTER_PATTERN}{{{_LONG_KEY_LENGTH},}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))("?)'


def parse_json_objects(
    df: DataFrame, json_col: str, members: Sequence[str]
) -> DataFrame:
    """Parse the named members of each row's JSON object, for use with the three accessors below.

    ``from_json`` coerces numbers to strings and ignores anything after the first value, so the
    text is parsed twice: wrapped in an array, with a space inserted after every quote so that only
    string values start with a space, and wrapped in an object without that change. Only a single
    JSON value is valid in both wrappers. ``from_json`` also continues past a malformed string,
    which only shows in its corrupt-record column. Other members are ignored, regardless of their
    size or depth.
    """
    without_long_keys = when(
        length(json_col) > _LONG_KEY_LENGTH,
        regexp_replace(json_col, _STRING_PATTERN, '"$1$2'),
    )
    json_text = without_long_keys.otherwise(col(json_col))

    def parse_wrapped(
        prefix: str, value: Column, suffix: str, schema: DataType
    ) -> Column:
        return from_json(
            concat(lit(prefix), value, lit(suffix)), schema, _STRICT_JSON_OPTIONS
        )

    def build_member_schema(prefix: str) -> StructType:
        return StructType(
            [StructField(prefix + name, StringType()) for name in members]
        )

    def evaluate_once(*values: Column) -> Column:
        """Wrap expressions in a generator so the optimizer cannot duplicate them at each use."""
        return inline(array(struct(*values)))

    wrapper_schema = (
        StructType().add("value", build_member_schema("")).add("corrupt", StringType())
    )
    spaced_text = replace(json_text, lit('"'), lit('" '))
    parsed = evaluate_once(
        parse_wrapped("[", spaced_text, ",null]", ArrayType(build_member_schema(" "))),
        parse_wrapped('{"value":', json_text, "}", wrapper_schema),
    )
    typed, plain = col(_TYPED), col(_PLAIN)
    is_valid = (array_size(typed) == 2) & plain["corrupt"].isNull()
    unwrapped = evaluate_once(get(typed, 0), when(is_valid, plain["value"])).alias(
        _TYPED, _PLAIN
    )
    return df.select("*", parsed.alias(_TYPED, _PLAIN)).select(*df.columns, unwrapped)


def is_object() -> Column:
    """Return true if the parsed text was exactly one well-formed JSON object."""
    return isnotnull(_PLAIN)


def member_is_not_null(name: str) -> Column:
    """Return true if the member is present and its last value is not null."""
    return col(_PLAIN)[name].isNotNull()


def member_string(name: str) -> Column:
    """Return the member's last value if it is a JSON string, otherwise null."""
    return when(col(_TYPED)[f" {name}"].startswith(" "), col(_PLAIN)[name])


def to_json_object(struct_col: Column | str) -> Column:
    """Serialize a struct as a JSON object, including null fields."""
    return to_json(struct_col, {"ignoreNullFields": "false"})
