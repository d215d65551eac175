"""Strict parsers for JSON string columns.

`from_json` is permissive: it ignores trailing text, coerces numbers to strings and returns partial
results for malformed documents. Partially corrupt governance state must be treated as invalid,
so these parsers return null unless the entire input matches the expected schema.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    md5,
    replace,
    split,
    to_json,
    transform,
    when,
)

_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHARS = r'(?>[^"\\\x00-\x1f]*)'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING = rf'"{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+"{_WHITESPACE}'
_STRING_LIST = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_STRING}(?:,{_WHITESPACE}{_STRING})*+)?\]{_WHITESPACE}\z"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` reuses it."""
    return transform(array(value), func)[0]


def is_string_list(col_name: str) -> Column:
    """Check whether the column contains exactly one JSON list of strings. Nulls stay null."""
    return col(col_name).rlike(_STRING_LIST)


def parse_string_list(col_name: str) -> Column:
    """Parse a JSON list of strings into an array, returning null for any other input."""
    return when(is_string_list(col_name), from_json(col_name, "array<string>"))


def first_string(col_name: str) -> Column:
    """Return the first element of a JSON list of strings, or null if it is empty or invalid."""
    text = col(col_name)
    # Without escapes, the element is the text between the first two quotes and needs no decoding.
    first = when(
        text.contains("\\"), get(from_json(text, "array<string>"), 0)
    ).otherwise(get(split(text, '"', 3), 1))
    return when(is_string_list(col_name), first)


def to_searchable_list(col_name: str) -> Column:
    """Normalize a JSON list of strings for `has_element_with_prefix`, or return null if invalid.

    Substring search is much cheaper than parsing. Unicode-escaped letters are decoded and escaped
    quotes are replaced with underscores, so a quote before a word always starts an element.
    """
    text = col(col_name)
    reserialized = to_json(from_json(text, "array<string>"))
    normalized = when(text.contains("\\u00"), reserialized).otherwise(text)
    return when(is_string_list(col_name), replace(normalized, lit('\\"'), lit("_")))


def has_element_with_prefix(col_name: str, prefix: str) -> Column:
    """Check whether any element of a `to_searchable_list` column starts with the ASCII `prefix`."""
    return col(col_name).contains(f'"{prefix}')


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null unless it is a single JSON value of that type."""
    options = {"allowSingleQuotes": "false"}
    # Use the digest as a sentinel: input cannot contain its own hash to close the list early and forge it.
    sentinel = md5(text)
    with_sentinel = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    is_single_value = F.slice(
        from_json(with_sentinel, "array<string>", options), 2, 2
    ) == array(sentinel)
    envelope = from_json(
        concat(lit('{"value":'), text, lit("}")),
        f"value {data_type}, fault string",
        options | {"columnNameOfCorruptRecord": "fault"},
    )
    validated_value = evaluate_once(
        envelope, lambda parsed: when(isnull(parsed["fault"]), parsed["value"])
    )
    return when(is_single_value, validated_value)
