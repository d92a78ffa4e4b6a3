"""Detect and mask personal data (PII) using only built-in Spark expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their score. Rows are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playtrail.llm.arrays import let, prefix_scan
from playtrail.llm.documents import sanitized_text

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.3
_SPANS_DDL = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    The leftmost non-overlapping matches of ``pattern`` that pass ``is_valid`` get the base ``score``. A ``supporting``
    word within 40 characters, and closer than the adjacent match, adds 0.3; an ``opposing`` word subtracts 0.3. Texts
    that contain none of the characters in ``needs`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    supporting: str = ""
    opposing: str = ""
    needs: str = "0123456789"


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(regexp_extract_all(reverse(digits), lit("."), 0), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 checksum: with its first four characters moved to the end, the number mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(account, "^(....)(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit("."), 0), lit(0), update_remainder)
        == 1
    )


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return let(
        _digits(match),
        lambda digits: length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    return let(
        replace(match, lit(" ")),
        lambda account: length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(match: Column) -> Column:
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit("::"))
    return ~match.rlike(":::|^:[^:]|[^:]:$") & (
        ((n_double_colons == 0) & (n_groups == 8))
        | ((n_double_colons == 1) & n_groups.between(3, 7))
    )


# Possessive quantifiers and lookbehinds keep the search linear and stack depth constant without changing the matches.
# Base scores are high enough that a validated match meets the threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="contact email mail write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.8,
        _is_ipv4,
        "address host ip server",
        "release section version",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _is_card,
        "card credit debit mastercard visa",
        "imei isbn order tracking",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        lambda match: length(_digits(match)).between(9, 15),
        "call fax mobile phone tel",
        needs="+",
    ),
)

# Patterns prone to false positives score below the threshold, so they require a supporting context word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?(?![A-Z]{1,4}\b)[A-Z0-9]{1,4}){1,6}[A-Z]{0,4}\b",
        0.8,
        _is_iban,
        "account bank iban transfer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        0.6,
        _is_ipv6,
        "address host ip ipv6",
        needs=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        "security social ssn",
        "order part serial",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.4,
        supporting="call fax mobile phone tel",
        opposing="invoice order serial",
    ),
    Recognizer(
        "credential",
        r"(?<![\w-])[\w-]{24,}+",
        0.3,
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        "bearer key password secret token",
        "checksum commit digest",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return each PII span's ``kind``, ``start``, ``end`` and ``score``, sorted by start, then recognizer order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap.
    """

    def find_spans(bound_text: Column) -> Column:
        candidates = concat(
            *(
                _score_matches(bound_text, recognizer, priority)
                for priority, recognizer in enumerate(recognizers)
            )
        )
        sorted_spans = sort_array(
            F.filter(candidates, lambda span: span["score"] >= min_score)
        )
        return transform(
            sorted_spans,
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
            ),
        )

    return let(text, find_spans)


def annotate_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Add a column of PII ``spans`` to ``docs``, preserving duplicate rows. Null or empty text has no spans."""
    return docs.withColumn("spans", find_pii_spans(sanitized_text(), recognizers))


def mask_personal_data(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Replace each PII span in ``text`` with ``<kind>``. Overlapping spans are merged and use the first span's kind."""
    masked = let(
        find_pii_spans(sanitized_text(), recognizers),
        lambda spans: when(size(spans) > 0, _mask_spans(sanitized_text(), spans)),
    )
    return docs.withColumn("text", coalesce(masked, "text"))


def _score_matches(text: Column, recognizer: Recognizer, priority: int) -> Column:
    """Return scored spans. Spark does not expose match offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = get(matches, index)
            before = right(get(gaps, index), lit(_CONTEXT_CHARS))
            after = left(get(gaps, index + 1), lit(_CONTEXT_CHARS))
            context = concat_ws(" ", before, after)
            adjustment = _has_context_word(
                context, recognizer.supporting
            ) - _has_context_word(context, recognizer.opposing)
            score = least(
                F.round(recognizer.score + _CONTEXT_WEIGHT * adjustment, 2), lit(1.0)
            )
            score_if_valid = when(recognizer.is_valid(match), score)
            return struct(
                end - length(match),
                lit(priority),
                end,
                lit(recognizer.kind),
                score_if_valid,
            )

        offset_deltas = transform(
            matches, lambda match, index: length(get(gaps, index)) + length(match)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_span).cast(
            _SPANS_DDL
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    scored_spans = let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return coalesce(
        when(text.rlike(f"[{recognizer.needs}]"), scored_spans),
        array().cast(_SPANS_DDL),
    )


def _has_context_word(context: Column, words: str) -> Column:
    return (
        context.rlike(f"(?i)(?<![a-z])(?:{'|'.join(words.split())})(?![a-z])").cast(
            "int"
        )
        if words
        else lit(0)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_max_end = coalesce(get(running_max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_max_end,
                concat(
                    slice_text(prev_max_end, span["start"]),
                    lit("<"),
                    span["kind"],
                    lit(">"),
                ),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(element_at(running_max_ends, -1), size(characters)),
        )

    # Array slicing is linear in the slice length, whereas substring rescans code points from the start on every call.
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return let(
        characters,
        lambda bound_chars: let(
            prefix_scan(spans["end"], greatest),
            lambda running_max_ends: build_masked_text(bound_chars, running_max_ends),
        ),
    )
