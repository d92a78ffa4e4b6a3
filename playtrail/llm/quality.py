"""Text quality metrics and filtering rules, implemented with built-in Spark expressions.

Words are delimited by ASCII whitespace. Null or empty text has no words, so it fails the minimum word count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from playtrail.llm.arrays import let
from playtrail.llm.cascade import Cascade, Rule
from playtrail.llm.insults import insult_count

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Markup and decorative characters that are rare in prose.
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    return array_remove(split(_normalize_whitespace(text), " "), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def word_chars(text: Column) -> Column:
    """Count the code points in the text, excluding ASCII whitespace."""
    return F.length(replace(_normalize_whitespace(text), lit(" "))).cast("bigint")


def symbol_count(text: Column) -> Column:
    return _count_characters(text, f"[{SYMBOLS}]")


def non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(non_blank_lines(text), _count_duplicates).cast("bigint")


def repeated_word_count(text_words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by any n-gram of ``ngram_size`` words that occurs more than once in the text.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so each n-gram's hash and position
    are first packed into one bigint, and only n-grams with a repeated hash are then sorted by their text.
    """

    def count_repeated_words(all_words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [
                get(all_words, start + offset if offset else start)
                for offset in range(ngram_size)
            ]

        def pack_key(start: Column) -> Column:
            return shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

        def resolve_ngram(key: Column) -> Column:
            start = key.bitwiseAND(2**31 - 1).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
            )

        keys = transform(sequence(lit(0), size(all_words) - ngram_size), pack_key)
        candidates = transform(
            _filter_repeated_items(keys, lambda key: shiftright(key, 32)), resolve_ngram
        )
        starts = sort_array(
            _filter_repeated_items(candidates, lambda candidate: candidate["words"])[
                "start"
            ]
        )
        return when(
            size(all_words) > ngram_size, let(starts, count_covered_words)
        ).otherwise(0)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(ngram_size)),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    return let(text_words, count_repeated_words).cast("bigint")


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Return whether a text fails ``BASE_RULES``, using precomputed metrics."""
    return _has_few_words(n_words) | _is_repetitive(n_words, n_repeat_words)


def _has_few_words(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("bigint")


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces so that Spark can split without a regular expression."""
    for character in "\t\n\x0b\x0c\r":
        text = replace(text, lit(character), lit(" "))
    return text


def _count_characters(text: Column, character_class: str) -> Column:
    return (
        F.length(text) - F.length(regexp_replace(text, f"{character_class}+", ""))
    ).cast("bigint")


def _filter_repeated_items(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key_fn`` must extract the leading sort key of an item."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), filter_sorted)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _exceeds_share_of_words(
    count: Column, text: Column, max_ratio: float, at_least: int = 1
) -> Column:
    return let(count, lambda n: (n >= at_least) & (n > max_ratio * word_count(text)))


BASE_RULES = (
    Rule("few_words", lambda text: _has_few_words(word_count(text))),
    Rule(
        "repeated_phrases",
        lambda text: let(
            words(text),
            lambda text_words: _is_repetitive(
                size(text_words), repeated_word_count(text_words)
            ),
        ),
    ),
)

STYLE_RULES = (
    Rule(
        "symbols", lambda text: _exceeds_share_of_words(symbol_count(text), text, 0.1)
    ),
    Rule(
        "capitals",
        lambda text: _count_characters(text, r"\p{Lu}") > 0.3 * F.length(text),
    ),
    Rule(
        "digits", lambda text: _count_characters(text, "[0-9]") > 0.3 * F.length(text)
    ),
    Rule(
        "word_length",
        lambda text: ~coalesce(
            try_divide(word_chars(text), word_count(text)), lit(0)
        ).between(2, 15),
    ),
    Rule(
        "duplicate_lines",
        lambda text: let(
            non_blank_lines(text),
            lambda lines: _count_duplicates(lines) > 0.5 * size(lines),
        ),
    ),
)


def abuse_rule(learned_insults: Collection[str] = ()) -> Rule:
    """Build a rule that rejects texts with two or more insults (built-in or learned) exceeding 0.5% of their words."""
    return Rule(
        "insults",
        lambda text: _exceeds_share_of_words(
            insult_count(text, learned_insults), text, 0.005, at_least=2
        ),
    )


DEFAULT_RULES = (*BASE_RULES, *STYLE_RULES, abuse_rule())


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass all ``rules``. Rule order is tuned on a sample to minimize cost."""
    return Cascade.tuned(docs, rules).keep(docs)
