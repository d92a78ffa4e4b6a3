"""Strict JSON validation and field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    instr,
    json_object_keys,
    length,
    lit,
    md5,
    schema_of_variant,
    size,
    when,
)

# RFC 8259 tokens. Possessive quantifiers avoid backtracking on long inputs.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_TOKEN = rf"(?:{_STRING}|{_NUMBER}|true|false|null|[{{}}\[\]:,])"

_TOKENS_IN_BRACES = (
    rf"\A{_WHITESPACE}\{{(?:{_WHITESPACE}{_TOKEN})++(?<=\}}){_WHITESPACE}\z"
)


def strict_object_keys(text: Column) -> Column:
    """Return the distinct top-level keys if ``text`` is exactly one valid JSON object, otherwise null.

    Spark's parser validates the structure, but it accepts single quotes and raw control characters,
    which the token regex rejects. It also ignores trailing content after the first object. To detect
    that, the text is wrapped in an outer object and followed by a sentinel key, the text's own hash:
    the parser reaches the sentinel only if the text is a single complete value. Most inputs end with
    their only closing brace and skip this second parse.
    """
    sentinel_key = md5(text)
    wrapped = concat(lit('{"text":'), text, lit(',"'), sentinel_key, lit('":0}'))
    ends_at_first_close = instr(text, "}") == length(text)
    is_single_value = ends_at_first_close | (
        json_object_keys(wrapped) == array(lit("text"), sentinel_key)
    )
    return when(
        text.rlike(_TOKENS_IN_BRACES) & is_single_value,
        array_distinct(json_object_keys(text)),
    )


def get_unique_string(text: Column, key: str) -> Column:
    """Extract a top-level string if ``text`` is a valid JSON object with ``key`` exactly once, otherwise null."""
    value = from_json(text, f"{key} variant")[key]
    return when(
        _has_unique_key(text, key) & (schema_of_variant(value) == "STRING"),
        value.cast("string"),
    )


def get_unique_integer(text: Column, key: str) -> Column:
    """Like :func:`get_unique_string`, but for a number with no fraction or exponent that fits in a bigint."""
    return when(_has_unique_key(text, key), from_json(text, f"{key} bigint")[key])


def _has_unique_key(text: Column, key: str) -> Column:
    occurrences = F.filter(json_object_keys(text), lambda name: name == key)
    return strict_object_keys(text).isNotNull() & (size(occurrences) == 1)
