"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each text window is represented by its anchor (see :mod:`playtrail.llm.anchors`). An anchor with a unique
   fingerprint cannot be part of a duplicate, so its suffix is never shuffled.
2. Each task sorts the remaining suffixes and sends one front-coded run to each shard. A suffix includes only the
   bytes covered by its windows.
3. Each shard merges its runs with a loser tree to build its part of the sparse suffix array and the longest common
   prefix (LCP) array. Suffixes share a window when their LCP and common context total at least the window length.

Hot anchors, which occur too often for one shard, are not sent to a shard. Their windows are reprocessed with longer,
more selective anchors. At the limit an anchor is a whole window; tasks deduplicate identical suffixes before
sending them, so no hot anchors remain at that point. Fingerprints only select candidates: every duplicate is
verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    substring,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.llm.anchors import find_anchors
from playtrail.llm.arrays import let
from playtrail.llm.buffers import flatten_to_bytes, iter_slices
from playtrail.llm.documents import DOCUMENT_KEY, annotate_documents, document_key
from playtrail.llm.spans import span_gaps, merge_spans
from playtrail.llm.suffix_runs import (
    Suffix,
    common_prefix,
    encode_run,
    merge_runs,
    iter_lcp_intervals,
)
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize, materialize_result

WINDOW_BYTES = 400
SHARD_SUFFIXES = 10_000

_SEGMENT_WINDOWS = 1 << 17
_SLICE_BYTES = 1 << 17
_SORT_BATCH_SIZE = 60_000

_SPANS_SCHEMA = pa.schema(
    {"id": pa.int64(), "digest": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)

# Each sort output row is a ``run`` for a ``shard``, the ``bytes`` around a hot anchor, or a confirmed duplicate span.
_SORTED_RUNS_SCHEMA = pa.schema(
    [
        *_SPANS_SCHEMA,
        ("bytes", pa.binary()),
        ("shard", pa.int64()),
        ("run", pa.binary()),
    ]
)
_HOT_SHARD = -1


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Return the key and maximal repeated ``spans`` (UTF-8 byte offsets) of each document that has repeats.

    A byte is repeated if it lies in a substring of ``window`` bytes that also occurs elsewhere, in the same row or
    another. All occurrences count, including the first, so a duplicate row is covered entirely unless it is shorter
    than a window. Substrings never cross documents. Each shard merges about ``shard_suffixes`` suffixes.
    """
    if not 0 < window < 2**16:
        raise ValueError("the window must have between 1 and 65,535 bytes")

    def compute_spans() -> DataFrame:
        segments = _split_into_segments(docs, window)
        pass_results = []
        anchor_candidates = max(window * 3 // 5, 1)
        while True:
            repeats, segments = _SearchPass(
                window, window - anchor_candidates + 1, shard_suffixes
            ).search(segments)
            pass_results.append(repeats)
            if segments.isEmpty():
                return merge_spans(
                    reduce(DataFrame.unionByName, pass_results), DOCUMENT_KEY
                )
            anchor_candidates = max(anchor_candidates // 16, 1)

    return materialize_result(docs.sparkSession, compute_spans)


def remove_repeated_strings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_suffixes: int = SHARD_SUFFIXES
) -> DataFrame:
    """Add ``removed_spans``, the remaining ``kept_bytes`` and their decoded ``kept_text`` to every row.

    Null text is treated as empty. ``kept_text`` drops any partial UTF-8 character left at a span boundary.
    """

    def build_dedup_columns(repeats: Column) -> dict[str, Column]:
        spans = coalesce(repeats["spans"], array())

        def extract_fragments(data: Column) -> Column:
            return transform(
                span_gaps(spans, F.length(data)),
                lambda gap: substring(data, gap["start"] + 1, gap["length"]).cast(
                    "string"
                ),
            )

        def to_valid_utf8(fragment: Column) -> Column:
            return coalesce(
                try_validate_utf8(fragment),
                btrim(make_valid_utf8(fragment), lit("\ufffd")),
            )

        fragments = let(coalesce("text", lit("")).cast("binary"), extract_fragments)
        return {
            "removed_spans": spans,
            "kept_bytes": array_join(fragments, "").cast("binary"),
            "kept_text": array_join(transform(fragments, to_valid_utf8), ""),
        }

    return annotate_documents(
        docs, find_repeated_spans(docs, window, shard_suffixes), build_dedup_columns
    )


def _split_into_segments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded segments (``start``, ``bytes``) that overlap so each window is in exactly one."""
    return (
        docs.select(*document_key(), col("text").cast("binary").alias("bytes"))
        .where(F.length("bytes") >= window)
        .withColumn(
            "start",
            explode(
                sequence(lit(0), F.length("bytes") - window, lit(_SEGMENT_WINDOWS))
            ),
        )
        .withColumn(
            "bytes", substring("bytes", col("start") + 1, _SEGMENT_WINDOWS + window - 1)
        )
    )


@dataclass(frozen=True)
class _SearchPass:
    """A single search pass for repeated windows, using anchors of length ``anchor_bytes``."""

    window: int
    anchor_bytes: int
    shard_suffixes: int

    def search(self, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the repeated spans in ``segments`` and the segments to reprocess with longer anchors."""
        window = self.window
        anchor_bytes = self.anchor_bytes
        schema = "id bigint, digest bigint, start int, fingerprint bigint, first int, anchor int, end int"
        anchors = materialize(
            segments.mapInArrow(partial(_extract_anchors, window, anchor_bytes), schema)
        )
        duplicate_counts = materialize(
            anchors.groupBy("fingerprint").count().where("count > 1")
        )

        num_shards = (
            duplicate_counts.agg(F.sum("count")).first()[0] or 0
        ) // self.shard_suffixes + 1
        is_hot = (col("count") > self.shard_suffixes) & lit(anchor_bytes < window)
        shard_map = duplicate_counts.select(
            "fingerprint",
            when(is_hot, _HOT_SHARD)
            .otherwise(pmod("fingerprint", num_shards))
            .alias("shard"),
        )
        candidates = skew_join(anchors, shard_map, ["fingerprint"]).groupBy(
            *DOCUMENT_KEY, "start"
        )
        candidates = materialize(
            candidates.agg(
                collect_set(array("shard", "first", "anchor", "end")).alias("anchors")
            )
        )

        sort_output = materialize(
            segments.join(candidates, [*DOCUMENT_KEY, "start"]).mapInArrow(
                _sort_into_runs, from_arrow_schema(_SORTED_RUNS_SCHEMA)
            )
        )
        runs = sort_output.where("run IS NOT NULL").select("shard", "run")
        repeats = runs.groupBy("shard").applyInArrow(
            lambda shard: _merge_shard(window, anchor_bytes, shard),
            from_arrow_schema(_SPANS_SCHEMA),
        )
        local_repeats = sort_output.where("shard IS NULL AND bytes IS NULL").select(
            *_SPANS_SCHEMA.names
        )
        return repeats.unionByName(local_repeats), sort_output.where(
            "bytes IS NOT NULL"
        ).select(*DOCUMENT_KEY, "start", "bytes")


def _extract_anchors(
    window: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["bytes"], _SLICE_BYTES):
            data, offsets = flatten_to_bytes(batch["bytes"][rows])
            anchors, starts, ends = find_anchors(data, offsets, window, length)
            row_indices, raw = (
                np.searchsorted(offsets, anchors, "right") - 1,
                data.tobytes(),
            )
            fingerprints = np.fromiter(
                (
                    xxhash.xxh3_64_intdigest(raw[pos : pos + length])
                    for pos in anchors.tolist()
                ),
                np.uint64,
            )
            positions = {"first": starts, "anchor": anchors, "end": ends}
            yield pa.record_batch(
                {
                    name: batch[name][rows].take(row_indices)
                    for name in ("id", "digest", "start")
                }
                | {"fingerprint": fingerprints.view(np.int64)}
                | {
                    name: (pos - offsets[row_indices]).astype(np.int32)
                    for name, pos in positions.items()
                }
            )


def _assign_suffixes_to_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Suffix]]:
    for batch in batches:
        for rows in iter_slices(batch["bytes"], _SLICE_BYTES):
            for segment in batch[rows].to_pylist():
                data = segment["bytes"]
                key = (segment["id"], segment["digest"])
                for shard, start, anchor, end in segment["anchors"]:
                    yield shard, Suffix(
                        data[anchor:end],
                        data[start:anchor][::-1],
                        *key,
                        segment["start"] + anchor,
                    )


def _sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(_assign_suffixes_to_shards(batches), _SORT_BATCH_SIZE):
        rows = []
        for shard, entries in groupby(sorted(chunk), key=lambda entry: entry[0]):
            distinct = []
            for _, group in groupby(
                (suffix for _, suffix in entries), key=lambda suffix: suffix[:2]
            ):
                first, *duplicates = group
                distinct.append(first)
                rows += [
                    _make_span(suffix, len(suffix.context), len(suffix.text))
                    for suffix in [first, *duplicates]
                    if duplicates
                ]
            if shard == _HOT_SHARD:
                rows += [
                    _make_span(suffix, len(suffix.context), len(suffix.text))
                    | {"bytes": suffix.context[::-1] + suffix.text}
                    for suffix in distinct
                ]
            else:
                rows.append({"shard": shard, "run": encode_run(distinct)})
        yield pa.RecordBatch.from_pylist(rows, _SORTED_RUNS_SCHEMA)


def _merge_shard(window: int, anchor_bytes: int, shard: pa.Table) -> pa.Table:
    groups = _group_by_anchor(merge_runs(shard["run"].to_pylist()), anchor_bytes)
    return pa.Table.from_pylist(
        [
            span
            for group in groups
            if len(group) > 1
            for span in _find_repeats(group, window)
        ],
        _SPANS_SCHEMA,
    )


def _group_by_anchor(
    sorted_suffixes: Iterable[tuple[int, Suffix]], anchor_bytes: int
) -> Iterator[list[tuple[int, Suffix]]]:
    group = []
    for lcp, suffix in sorted_suffixes:
        if lcp < anchor_bytes:
            yield group
            group = []
        group.append((lcp, suffix))
    yield group


def _find_repeats(group: list[tuple[int, Suffix]], window: int) -> list[dict]:
    """Return the span covered by the repeated windows around each suffix.

    Within an LCP interval, a suffix shares its longest context with one of its neighbours when sorted by context.
    All windows of a suffix contain its anchor, so their union is contiguous.
    """
    lcps, suffixes = zip(*group)
    extents: dict[int, tuple[int, int]] = {}
    for lcp, interval in iter_lcp_intervals(lcps):
        contexts = sorted(
            (suffixes[i].context, i)
            for i in interval
            if len(suffixes[i].context) + lcp >= window
        )
        for (context_a, a), (context_b, b) in pairwise(contexts):
            context_lcp = common_prefix(context_a, context_b)
            for i in (a, b) if context_lcp + lcp >= window else ():
                max_before, max_after = extents.get(i, (0, 0))
                extents[i] = max(max_before, context_lcp), max(max_after, lcp)
    return [
        _make_span(suffixes[i], before, after) for i, (before, after) in extents.items()
    ]


def _make_span(suffix: Suffix, before: int, after: int) -> dict:
    return {
        "id": suffix.id,
        "digest": suffix.digest,
        "start": suffix.position - before,
        "end": suffix.position + after,
    }
