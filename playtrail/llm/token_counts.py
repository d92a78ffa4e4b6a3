"""Exact token counts without materializing token ids.

The tokenizer runs once per distinct pre-token in the corpus. A document's count is the sum of frequency times token
count over its distinct pre-tokens. That join is split by frequency: the few common pre-tokens, which would be
hot keys, are broadcast and summed during the scan, and only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    monotonically_increasing_id,
    octet_length,
)

from playtrail.llm.buffers import as_list, iter_slices
from playtrail.llm.documents import sanitized_text
from playtrail.llm.tallies import sum_by_key
from playtrail.llm.tokenization import SplitTokenizer
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize, materialize_result

_SLICE_BYTES = 2 << 20
_SUMMARY_SCHEMA = "doc_id bigint, n_bytes bigint, common_tokens bigint, rare array<struct<pre_token string, frequency int>>"

# Memory overhead of one broadcast entry in a task, excluding its text.
_ENTRY_BYTES = 100


def count_tokens(
    docs: DataFrame, tokenizer: SplitTokenizer, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including rows with null or duplicate ids.

    Missing text counts as 0. A pre-token is broadcast if its fraction of all occurrences is at least the fraction of
    ``broadcast_bytes`` it uses. The fractions sum to one, so the limit holds; natural text uses under a tenth of it.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))

    def compute_counts() -> DataFrame:
        vocabulary = materialize(build_pre_token_vocabulary(texts, tokenizer))
        fraction = col("occurrences") / vocabulary.agg(F.sum("occurrences")).scalar()
        common = vocabulary.filter(
            fraction * broadcast_bytes >= octet_length("pre_token") + _ENTRY_BYTES
        ).toArrow()
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            dict(zip(common["pre_token"].to_pylist(), common["pieces"].to_pylist()))
        )

        summaries = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
        summaries = summaries.mapInArrow(
            partial(_sum_common_tokens, tokenizer, broadcast_counts), _SUMMARY_SCHEMA
        )
        summaries = materialize(
            summaries.withColumn("row", monotonically_increasing_id())
        )
        rare = skew_join(
            summaries.select("row", inline("rare")),
            vocabulary.drop("occurrences"),
            ["pre_token"],
        )
        rare_sums = rare.groupBy("row").agg(
            F.sum(col("frequency") * col("pieces")).alias("rare_tokens")
        )
        return summaries.join(rare_sums, "row", "left").selectExpr(
            "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
        )

    return materialize_result(docs.sparkSession, compute_counts)


def build_pre_token_vocabulary(docs: DataFrame, tokenizer: SplitTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``occurrences``) and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                pre_tokens, _ = tokenizer.pre_tokens(batch["text"][rows])
                yield pa.record_batch(
                    {
                        "pre_token": pre_tokens.dictionary,
                        "occurrences": np.bincount(pre_tokens.indices.to_numpy()),
                    }
                )

    @arrow_udf("bigint")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizer.count(pre_token) for pre_token in as_list(pre_tokens)],
            pa.int64(),
        )

    return (
        docs.select(sanitized_text().alias("text"))
        .mapInArrow(
            lambda batches: sum_by_key(count_occurrences(batches)),
            "pre_token string, occurrences bigint",
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _sum_common_tokens(
    tokenizer: SplitTokenizer, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the token counts of common pre-tokens and collect the frequencies of rare ones."""
    get_piece_count = common.value.get
    for batch in batches:
        for rows in iter_slices(batch["text"], _SLICE_BYTES):
            pre_tokens, offsets = tokenizer.pre_tokens(batch["text"][rows])
            dict_indices = pre_tokens.indices.to_numpy()
            num_docs = len(offsets) - 1
            dict_pieces = [
                get_piece_count(pre_token, -1)
                for pre_token in as_list(pre_tokens.dictionary)
            ]
            pieces = np.array(dict_pieces, np.int64)[dict_indices]
            row_indices = np.repeat(np.arange(num_docs), np.diff(offsets))
            pairs, frequencies = np.unique(
                row_indices[pieces < 0] << 32 | dict_indices[pieces < 0],
                return_counts=True,
            )
            rare = pa.StructArray.from_arrays(
                [
                    pre_tokens.dictionary.take(pairs & 0xFFFFFFFF),
                    frequencies.astype(np.int32),
                ],
                ["pre_token", "frequency"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_bytes": batch["n_bytes"][rows],
                    "common_tokens": np.bincount(
                        row_indices, pieces.clip(min=0), num_docs
                    ).astype(np.int64),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(pairs >> 32, np.arange(num_docs + 1)), rare
                    ),
                }
            )
