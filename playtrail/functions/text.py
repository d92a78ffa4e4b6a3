"""String expressions for building surrogate keys and extracting experiment fields from events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    contains,
    get,
    length,
    lit,
    md5,
    position,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    when,
)


def surrogate_key(*cols: Column | str) -> Column:
    """Return the hex MD5 of the string columns joined by ``-``, treating nulls as empty strings."""
    return md5(concat_ws("-", *(coalesce(col, lit("")) for col in cols)))


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not considered empty."""
    return coalesce(text, lit("")) == ""


def first_match(text: Column | str, pattern: Column) -> Column:
    """Return capture group 1 of the first match, or null if there is no match.

    Unlike ``regexp_extract``, this distinguishes an empty capture from no match.
    """
    return get(regexp_extract_all(text, pattern, 1), 0)


def text_after(text: Column | str, delimiter: Column) -> Column:
    """Return the substring after the first ``delimiter``, which must occur in ``text``."""
    return substr(text, position(delimiter, text) + length(delimiter))


def experiment_name(event: Column | str) -> Column:
    """Extract the text after the first ``ab_`` in an event name, up to the end of the line."""
    marker = lit("ab_")
    return when(
        contains(event, marker), substring_index(text_after(event, marker), "\n", 1)
    )


def string_param(params: Column | str, key: Column | str) -> Column:
    """Extract VALUE from the first ``"key":"VALUE"`` in ``params``, or null if there is no match.

    The text is searched rather than parsed because clients also send nested and truncated JSON. The
    key varies by row and regex compilation is slow, so a per-row regex is used only in the rare case
    where the key's first occurrence has no complete value.
    """
    prefix = concat(lit('"'), key, lit('":"'))
    value_regex = r'([^"\n]*)"'
    fast_path = first_match(text_after(params, prefix), lit(rf"\A{value_regex}"))
    fallback = first_match(
        params, concat(regexp_replace(prefix, r"\p{Punct}", r"\\$0"), lit(value_regex))
    )
    return when(
        contains(params, key) & contains(params, prefix), coalesce(fast_path, fallback)
    )


def integer_param(params: Column | str, key: str) -> Column:
    """Extract the first integer value of ``key`` in ``params``, or null if it is missing or overflows a bigint."""
    return first_match(params, lit(rf'"\Q{key}\E": *(-?[0-9]++) *[,}}]')).try_cast(
        "bigint"
    )
