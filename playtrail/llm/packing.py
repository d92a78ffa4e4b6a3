"""Pack documents into training sequences by concatenating their tokens and splitting at fixed offsets.

The first pass tokenizes each document and records its offset within its partition. Prefix sums over the partition
totals convert these to global offsets, which the second pass uses to split the stream into sequences. Token ids are
materialized between the passes so that task retries cannot change their positions, and they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from playtrail.llm.buffers import (
    as_list,
    split_at_offsets,
    flatten_to_bytes,
    iter_slices,
)
from playtrail.llm.documents import sanitized_text
from playtrail.llm.tokenization import SplitTokenizer
from playtrail.storage.scratch import materialize

_ID_BYTES = 4
_SLICE_BYTES = 2 << 20
_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_LENGTH = 32
_TOKENIZED_SCHEMA = (
    "doc_id bigint, part int, in_part bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer: SplitTokenizer, sequence_length: int, end_id: int
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document within one sequence).

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. Null or empty text
    yields only ``end_id``. Every row is packed, even with a null or duplicate ``doc_id``. A piece contains ``length``
    tokens from position ``start`` in its document, stored in ``ids`` as little-endian uint32 and placed at ``offset``
    in ``sequence_id``. Sequences are numbered from 0 in input order, and all but the last are full.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    tokenized = materialize(
        texts.mapInArrow(partial(_tokenize, tokenizer, end_id), _TOKENIZED_SCHEMA)
    )

    # One row per input partition, so both the unpartitioned window and the broadcast stay small.
    partition_totals = tokenized.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias(
            "part_start"
        ),
    )
    return (
        tokenized.join(broadcast(partition_offsets), "part")
        .selectExpr("doc_id", "doc_tokens", "ids", "part_start + in_part AS first")
        .withColumn("end", expr(f"first + length(ids) div {_ID_BYTES}"))
        .withColumn(
            "sequence_id",
            expr(
                f"explode(sequence(first div {sequence_length}, (end - 1) div {sequence_length}))"
            ),
        )
        .withColumn(
            "piece_first", expr(f"greatest(first, sequence_id * {sequence_length})")
        )
        .selectExpr(
            "doc_id",
            "piece_first - first AS start",
            f"least(end, (sequence_id + 1) * {sequence_length}) - piece_first AS length",
            "doc_tokens",
            "sequence_id",
            f"piece_first % {sequence_length} AS offset",
            f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Build one training row per ``sequence_id``, with padded ``ids`` and document ``boundaries``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little") * sequence_length)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            substring(concat(ids, padding), 1, sequence_length * _ID_BYTES).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


class _TokenIdCache(dict):
    """Bounded cache of token ids by pre-token. It never evicts, since frequent pre-tokens tend to appear early."""

    def __init__(self, tokenizer: SplitTokenizer):
        self._encode = tokenizer.encode

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._encode(pre_token)
        if len(self) < _MAX_CACHED_PRE_TOKENS and len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = ids
        return ids


def _tokenize(
    tokenizer: SplitTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_cache = _TokenIdCache(tokenizer)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            pre_tokens, bounds = tokenizer.pre_tokens(batch["text"][row_slice])
            encoded_dictionary = [
                *map(id_cache.__getitem__, as_list(pre_tokens.dictionary)),
                end_id.to_bytes(_ID_BYTES, "little"),
            ]
            terminated_indices = np.insert(
                pre_tokens.indices.to_numpy(), bounds[1:], len(encoded_dictionary) - 1
            )
            ids, id_bounds = flatten_to_bytes(
                pa.array(encoded_dictionary, pa.large_binary()).take(terminated_indices)
            )
            doc_bounds = id_bounds[bounds + np.arange(len(bounds))]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "part": np.full(len(bounds) - 1, partition_id, np.int32),
                    "in_part": token_offset + doc_bounds[:-1] // _ID_BYTES,
                    "doc_tokens": np.diff(doc_bounds) // _ID_BYTES,
                    "ids": split_at_offsets(ids, doc_bounds, pa.binary()),
                }
            )
            token_offset += len(ids) // _ID_BYTES
