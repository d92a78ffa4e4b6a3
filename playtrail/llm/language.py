"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions and are stored
slot by slot, one bit per language, so the AND of an n-gram's slots is a bitmask of all matching languages. Matches
are counted per language and corrected for each filter's false-positive rate. The predicted language is the one
that matches the largest fraction of the text's n-grams.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    create_map,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from playtrail.llm.buffers import code_points, map_characters, iter_slices
from playtrail.llm.documents import sanitized_text, with_fields
from playtrail.llm.tallies import sum_by_key
from playtrail.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 18
_SPACE = ord(" ")

# An n-gram's slots are the leading bits of three 21-bit fields of its hash, which end at these bit offsets.
_FIELD_ENDS = (64, 43, 22)

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Row m holds the eight bits of m. Used to convert a histogram of mask bytes into per-language counts.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``: bit ``i % 8`` of ``planes[i // 8]`` stores the filter for language ``i``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = (2, 4),
        min_frequency: float = 1e-5,
        min_ratio: float = 0.2,
        slot_bits: int = 19,
        max_languages: int = 512,
    ) -> LanguageFilters:
        """Fit the filters on the full ``text`` of every row with a non-null ``lang``, without deduplicating.

        An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency`` and at
        least ``min_ratio`` times its highest relative frequency in any language. The first threshold bounds the
        entries per filter regardless of corpus size. The second excludes text quoted from other languages.
        Languages with no letters are not learned. To bound the model size, more than ``max_languages`` languages
        raise a ``ValueError``.
        """
        if not 0 < slot_bits <= 21:
            raise ValueError("slot_bits must lie between 1 and 21")
        labelled_docs = docs.filter(col("lang").isNotNull()).select(
            "lang", sanitized_text().alias("text")
        )
        partial_counts = labelled_docs.mapInArrow(
            lambda batches: sum_by_key(_count_ngrams(orders, batches)),
            "lang string, ngram bigint, n bigint",
        )
        with scratch_scope(docs.sparkSession):
            counts = materialize(
                partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
            )
            totals = dict(
                sorted(counts.groupBy("lang").agg(F.sum("n")).take(max_languages + 1))
            )
            if len(totals) > max_languages:
                raise ValueError(f"lang has more than {max_languages} values")
            planes = np.zeros(((len(totals) + 7) // 8, 1 << slot_bits), np.uint8)
            if totals:
                slots = _compute_filter_slots(
                    _select_distinctive_ngrams(
                        counts, totals, min_frequency, min_ratio
                    ),
                    list(totals),
                    slot_bits,
                ).toArrow()
                planes[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
                    "mask"
                ].to_numpy()
        return cls(tuple(totals), tuple(orders), planes)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false-positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes
        ]
        return (
            np.ravel(set_bits)[: len(self.languages)] / self.planes.shape[1]
        ) ** len(_FIELD_ENDS)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language, ``lang_pred``, and the fraction of n-grams that match it, ``score``.

        The full ``text`` is the only input. Ties resolve to the language that sorts first. Text that is null or has
        no letters gets ``und`` and a score of 0, as does every text if the model has no languages.
        """
        planes = docs.sparkSession.sparkContext.broadcast(self.planes)
        predict_batch = partial(
            _predict_languages, self.languages, self.orders, self.false_positive_rates()
        )

        @arrow_udf("struct<lang_pred: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            predictions = [
                prediction
                for rows in iter_slices(texts, _SLICE_BYTES)
                for prediction in predict_batch(planes.value, texts[rows].to_pylist())
            ]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return with_fields(
            docs, identify_language(sanitized_text()), "lang_pred", "score"
        )


def _select_distinctive_ngrams(
    counts: DataFrame, totals: dict[str, int], min_frequency: float, min_ratio: float
) -> DataFrame:
    language_total = create_map(
        *(lit(value) for entry in totals.items() for value in entry)
    )[col("lang")]
    return (
        counts.withColumn("share", col("n") / language_total)
        .filter(col("share") >= min_frequency)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") >= min_ratio * col("greatest"))
    )


def _compute_filter_slots(
    ngrams: DataFrame, languages: list[str], slot_bits: int
) -> DataFrame:
    slots = [
        shiftrightunsigned("ngram", end - slot_bits).bitwiseAND((1 << slot_bits) - 1)
        for end in _FIELD_ENDS
    ]
    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    return (
        ngrams.select(
            language_index.alias("number"), explode(array(*slots)).alias("slot")
        )
        .groupBy(
            shiftright("number", 3).cast("short").alias("plane"),
            col("slot").cast("int").alias("slot"),
        )
        .agg(expr("bit_or(shiftleft(1, number % 8))").cast("short").alias("mask"))
    )


def _normalize_character(character: str) -> int:
    """Return the lowercase code point for a letter or combining mark, and a space for any other character."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(
    texts: list[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each order, with a single space around each word."""
    codes = map_characters(
        code_points("".join(f" {text} " for text in texts)),
        _normalize_character,
        np.uint32,
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    keep_mask = np.append(
        True,
        (codes[1:] != _SPACE)
        | (codes[:-1] != _SPACE)
        | (text_indices[1:] != text_indices[:-1]),
    )
    codes = codes[keep_mask].astype(np.uint64)
    text_indices = text_indices[keep_mask]
    hashes = np.ones(len(codes) + 1, np.uint64)
    for order in range(1, min(max(orders), len(codes)) + 1):
        hashes = (hashes[:-1] ^ codes[order - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        if order in orders:
            within_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
            yield hashes[within_text], text_indices[order - 1 :][within_text]


def _count_ngrams(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in iter_slices(texts, _SLICE_BYTES):
                for hashes, _ in _hash_ngrams(texts[rows].to_pylist(), orders):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "ngram": ngrams.view(np.int64),
                            "n": counts,
                        }
                    )


def _predict_languages(
    languages: Sequence[str],
    orders: Sequence[int],
    false_positives: np.ndarray,
    planes: np.ndarray,
    texts: list[str],
) -> list[tuple[str, float]]:
    if not languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    slot_mask = planes.shape[1] - 1
    hits = np.zeros((len(texts), len(planes), 8))
    totals = np.zeros((len(texts), 1))
    for hashes, text_indices in _hash_ngrams(texts, orders):
        slots = [
            ((hashes >> (end - slot_mask.bit_length())) & slot_mask).view(np.int64)
            for end in _FIELD_ENDS
        ]
        totals[:, 0] += np.diff(
            np.searchsorted(text_indices, np.arange(len(texts) + 1, dtype=np.int32))
        )
        for plane_index, plane in enumerate(planes):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            histograms = np.bincount(
                text_indices << 8 | masks, minlength=len(texts) << 8
            ).reshape(-1, 256)
            hits[:, plane_index] += histograms @ _BITS_OF_BYTE
    # Correct for false positives: a true hit rate s is observed as s + (1 - s) * the false-positive rate.
    hit_rates = hits.reshape(len(texts), -1)[:, : len(languages)] / totals.clip(min=1)
    scores = np.clip(
        (hit_rates - false_positives) / (1 - false_positives).clip(min=1e-9), 0, 1
    )
    return [
        (
            (languages[best_index], score)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, best_index, score in zip(
            texts, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        )
    ]
