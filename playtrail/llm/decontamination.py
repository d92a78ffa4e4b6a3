"""Benchmark decontamination with an Aho-Corasick automaton.

Text is tokenized into words (runs of ASCII letters, digits and any non-ASCII characters), and A-Z is lowercased.
Each sliding window of words in a benchmark item becomes a pattern in an automaton, which scans each normalized
document once. Matches are mapped back to offsets in the original text. Scanning requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from playtrail.llm.arrays import let
from playtrail.llm.documents import (
    DOCUMENT_KEY,
    annotate_documents,
    document_key,
    sanitized_text,
    with_fields,
)
from playtrail.storage.scratch import materialize

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()

_MATCHES_DDL = "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: array<struct<start: int, end: int>>>"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class Decontaminator:
    """Detects overlap between documents and a ``benchmark`` with an ``item_id`` column and ``text_columns``.

    Each text column, such as a question or its answer, is split separately into sliding windows of ``window_words``
    words. Shorter text yields one window, and text that is null or has no words yields none. Rows with the same
    ``item_id`` are treated as one item. Matches for a null id count as hits but are not reported in ``item_ids``.

    The total size of the windows is computed before they are collected, because an automaton needs about 80 bytes
    of memory per pattern byte. Above ``max_pattern_bytes``, the windows are hash-partitioned across several
    automata, each requiring a separate scan.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        text_columns: Sequence[str] = ("text",),
        window_words: int = 10,
        max_pattern_bytes: int = 4 << 20,
    ):
        texts = benchmark.select(
            col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
        )
        self._windows = texts.select(
            "item_id", explode(_windows(window_words)).alias("window")
        )
        pattern_bytes = self._windows.agg(F.sum(octet_length("window"))).first()[0]
        self._scans = math.ceil((pattern_bytes or 1) / max_pattern_bytes)

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add benchmark overlap columns to every row of ``docs``, including duplicate rows.

        ``n_words`` is the total word count and ``n_hit`` is the number of words covered by a matching window.
        ``item_ids`` lists the matched items, sorted as strings. ``spans`` holds the maximal runs of matched words,
        with ``start`` and ``end`` as code point offsets into the original text.
        """
        *previous_scans, last_scan = range(self._scans)
        null_matches = lit(None).cast(_MATCHES_DDL)
        if not previous_scans:
            return with_fields(
                docs,
                self._scanner(last_scan)(sanitized_text(), null_matches),
                *_MATCHES_TYPE.names,
            )
        scan_results = [self._hits(docs, scan_index) for scan_index in previous_scans]
        previous_matches = (
            reduce(DataFrame.unionByName, scan_results)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                *(
                    flatten(collect_set(name)).alias(name)
                    for name in ("item_ids", "spans")
                )
            )
        )
        scanner = self._scanner(last_scan)
        return annotate_documents(
            docs,
            previous_matches,
            lambda matches: {
                name: scanner(sanitized_text(), matches)[name]
                for name in _MATCHES_TYPE.names
            },
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that match no benchmark window, unchanged."""
        marked = self.mark(docs.select("doc_id", "text", struct("*").alias("row")))
        return marked.filter("n_hit = 0").select("row.*")

    def _hits(self, docs: DataFrame, scan_index: int) -> DataFrame:
        matches = self._scanner(scan_index).asNondeterministic()(
            sanitized_text(), lit(None).cast(_MATCHES_DDL)
        )
        matched_docs = docs.select(*document_key(), matches.alias("finds")).filter(
            "finds.n_hit > 0"
        )
        return materialize(
            matched_docs.select(*DOCUMENT_KEY, "finds.item_ids", "finds.spans")
        )

    def _scanner(self, scan_index: int) -> Callable[[Column, Column], Column]:
        """Build a UDF that runs this scan's automaton over a text and merges in the matches from previous scans."""
        shard = self._windows.filter(
            pmod(xxhash64("window", "item_id"), self._scans) == scan_index
        )
        automaton = shard.sparkSession.sparkContext.broadcast(
            _build_automaton(shard.distinct().collect())
        )

        @arrow_udf(_MATCHES_DDL)
        def find_windows(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
            rows = zip(texts.cast(pa.large_binary()), previous_matches.to_pylist())
            return pa.array(
                [
                    _find_matches(automaton.value, text.as_py(), previous)
                    for text, previous in rows
                ],
                _MATCHES_TYPE,
            )

        return find_windows


def _windows(window_words: int) -> Column:
    """Split the text into normalized sliding windows, padded with spaces so that only whole words match."""
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        windows = transform(
            starts,
            lambda start: concat_ws(
                " ", lit(""), F.slice(words, start, window_words), lit("")
            ),
        )
        return when(size(words) > 0, windows)

    return let(regexp_extract_all(lowercased, lit(_WORD.pattern), 0), build_windows)


def _build_automaton(
    windows: Sequence[tuple[str | None, str]],
) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes that maps each window to its word count and item ids."""
    item_ids_by_window = defaultdict(list)
    for item_id, window in windows:
        item_ids_by_window[window] += [] if item_id is None else [item_id]
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            window.encode().decode("latin-1"),
            (window.count(" ") - 1, frozenset(item_ids)),
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes, previous_matches: dict | None
) -> tuple:
    words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
    normalized = b" " + b" ".join(words) + b" "
    matches = (
        list(automaton.iter(normalized.decode("latin-1"))) if len(automaton) else []
    )
    if not matches and not previous_matches:
        return len(words), 0, [], []

    # A match ends on its trailing space, so the number of spaces before that one is its exclusive end word index.
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.searchsorted(space_offsets, [end for end, _ in matches]).tolist()
    hit_mask = np.zeros(len(words), np.int8)
    for end, (_, (word_count, _)) in zip(ends, matches):
        hit_mask[end - word_count : end] = 1
    item_ids = set().union(*{ids for _, (_, ids) in matches})

    word_starts, word_ends = np.fromiter(
        (word.span() for word in _WORD.finditer(text.decode())), (np.int32, 2)
    ).T
    if previous_matches:
        item_ids.update(previous_matches["item_ids"])
        for start, end in np.searchsorted(
            word_starts,
            [(span["start"], span["end"]) for span in previous_matches["spans"]],
        ):
            hit_mask[start:end] = 1
    starts, ends = (
        np.flatnonzero(np.diff(hit_mask, prepend=0, append=0)).reshape(-1, 2).T
    )
    spans = list(zip(word_starts[starts].tolist(), word_ends[ends - 1].tolist()))
    return len(words), int(hit_mask.sum()), sorted(item_ids), spans
