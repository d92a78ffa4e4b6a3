"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

Suffixes that start with the same run form a longest common prefix (LCP) interval of the array. In each interval,
the suffix that occurs first in the corpus is the original. For every other suffix, the deepest interval with an
earlier occurrence determines the run to remove. Overlapping runs are merged into maximal spans.

Lines are split on ``\\n`` and trimmed before comparison. Blank lines are ignored, and are removed only inside a
removed run. Documents are ordered by ``doc_id``. Duplicate rows are treated as one document and get the same
result. Uses only built-in Spark operators.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playtrail.llm.arrays import let, prefix_scan
from playtrail.llm.documents import DOCUMENT_KEY, annotate_documents, document_key
from playtrail.llm.line_suffixes import LineSuffixArray
from playtrail.llm.spans import span_gaps, merge_spans
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize, materialize_result

MIN_CHARS = 20
MIN_LINES = 4


def find_repeated_line_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return the key of each document with duplicate runs and their merged ``spans`` of zero-based line numbers.

    A run is a duplicate if it also starts earlier in the corpus and has at least ``min_chars`` characters or
    ``min_lines`` lines, so short lines that repeat by chance are kept. Any part of a repeated run is also repeated,
    and a longer run is a chain of such parts, so sorting suffixes by their first ``min_lines`` lines is enough to
    find duplicates of any length.
    """

    def compute_duplicate_spans() -> DataFrame:
        suffix_array = LineSuffixArray(
            materialize(_explode_lines(docs)),
            depth=max(2, 1 << (min_lines - 1).bit_length()),
        )
        meets_threshold = transform(
            prefix_scan(col("chars"), operator.add),
            lambda chars, i: (chars >= min_chars) | (i + 1 >= min_lines),
        )
        suffixes = materialize(
            suffix_array.suffixes.select(
                "rank",
                struct(*DOCUMENT_KEY, "place").alias("position"),
                suffix_array.prefix("line").alias("lines"),
                suffix_array.prefix("chars").alias("chars"),
                suffix_array.prefix("number").alias("numbers"),
            )
            .withColumn("min_length", array_position(meets_threshold, True).cast("int"))
            .filter("min_length > 0")
            .drop("chars")
        )
        entries = materialize(
            suffixes.groupBy("rank", "lines", "min_length").agg(
                F.min("position").alias("first")
            )
        )
        interval_members = materialize(suffix_array.intervals(entries))
        first_occurrences = interval_members.groupBy("interval", "length").agg(
            F.min("first").alias("original")
        )
        longest_matches = (
            skew_join(interval_members, first_occurrences, ["interval", "length"])
            .groupBy("rank", "first")
            .agg(
                F.max(when(col("original") < col("first"), col("length"))).alias(
                    "copied"
                )
            )
        )
        duplicate_spans = (
            skew_join(
                suffixes.select("rank", "position", "numbers"),
                longest_matches,
                ["rank"],
            )
            .withColumn("copied", expr("if(position > first, size(numbers), copied)"))
            .filter("copied IS NOT NULL")
            .selectExpr(
                "position.*", "numbers[0] AS start", "numbers[copied - 1] + 1 AS end"
            )
        )
        return merge_spans(duplicate_spans, DOCUMENT_KEY)

    return materialize_result(docs.sparkSession, compute_duplicate_spans)


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Remove duplicate runs from ``text`` and list them in ``removed_runs``. Other text and nulls are unchanged."""

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        def concat_remaining_lines(lines: Column) -> Column:
            remaining_runs = transform(
                span_gaps(duplicates["spans"], size(lines)),
                lambda gap: F.slice(lines, gap["start"] + 1, gap["length"]),
            )
            return array_join(flatten(remaining_runs), "\n")

        return {
            "text": when(duplicates.isNull(), col("text")).otherwise(
                let(split("text", "\n"), concat_remaining_lines)
            ),
            "removed_runs": coalesce(duplicates["spans"], array()),
        }

    return annotate_documents(
        docs, find_repeated_line_runs(docs, min_chars, min_lines), build_output_columns
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, indexed among all lines (``number``) and non-blank lines (``place``)."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, i: struct(
            i.alias("number"), btrim(line, lit(" \t\x0b\x0c\r")).alias("text")
        ),
    )
    line = col("line.text")
    non_blank_lines = F.filter(numbered_lines, lambda x: x["text"] != "")
    # Compute the key before the explode; in the same select, Spark would rehash the whole text for every line.
    keyed_docs = docs.select(*document_key(), "text")
    return keyed_docs.select(
        *DOCUMENT_KEY, posexplode(non_blank_lines).alias("place", "line")
    ).select(
        *DOCUMENT_KEY,
        "place",
        "line.number",
        length(line).alias("chars"),
        # Use two independent hashes, since a single 64-bit hash would have collisions on a large corpus.
        struct(xxhash64(line).alias("high"), F.hash(line).alias("low")).alias(
            "line_id"
        ),
    )
