"""Word shingling, b-bit MinHash signatures and exact Jaccard comparison.

Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than the shingle size yields
a single shingle containing all its words. A text with no words yields the empty set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playtrail.llm.buffers import mixed
from playtrail.llm.hamming import Items, SignatureLayout

_PARITY_WORDS = 32
_BLOCK_SHINGLES = 1024


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: two texts' shingle sets have a Jaccard similarity of at least ``min_percent``.

    With the default layout, the probability that a pair's signatures fall outside the Hamming radius is one in two
    million at exactly 80% similarity, and below one in 10**10 at 85%. A lower threshold requires a larger radius.
    """

    shingle_words: int = 5
    min_percent: int = 80
    layout: SignatureLayout = SignatureLayout()

    def profile(self, text: Column) -> Column:
        """Return a struct of the text's ``n_shingles``, 128-bit ``set_digest``, ``signature`` and ``parities``."""
        shingle_size = self.shingle_words
        chunks = self.layout.chunks
        symbols = self.layout.symbols
        bits = self.layout.bits

        @arrow_udf(
            "struct<n_shingles: bigint, set_digest: binary, signature: array<bigint>, parities: array<bigint>>"
        )
        def profile_shingles(texts: pa.Array) -> pa.Array:
            multipliers = (
                mixed(np.arange(1, chunks * symbols + 1, dtype=np.uint64)) | 1
            ).astype(np.uint32)[:, None]
            min_hashes = np.full((len(texts), chunks * symbols), 2**32 - 1, np.uint32)
            parities = np.zeros((len(texts), _PARITY_WORDS), np.int64)
            counts, digests = [], []
            for row, value in enumerate(texts.cast(pa.large_binary())):
                hashes = _shingle_hashes(value.as_py(), shingle_size)
                counts.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
                bins = np.bincount(
                    (hashes >> 32).view(np.int64) % (64 * _PARITY_WORDS),
                    minlength=64 * _PARITY_WORDS,
                )
                parities[row] = np.packbits(bins.astype(np.uint8) & 1).view(np.int64)
                for start in range(0, len(hashes), _BLOCK_SHINGLES):
                    permuted = multipliers * hashes[
                        start : start + _BLOCK_SHINGLES
                    ].astype(np.uint32)
                    np.minimum(
                        min_hashes[row], permuted.min(axis=1), out=min_hashes[row]
                    )
            truncated = (
                (mixed(min_hashes.astype(np.uint64)) >> 64 - bits)
                .view(np.int64)
                .reshape(len(texts), chunks, symbols)
            )
            signatures = (truncated << bits * np.arange(symbols)).sum(axis=2)
            columns = [
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                _to_list_array(signatures),
                _to_list_array(parities),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "set_digest", "signature", "parities"]
            )

        return profile_shingles(text)

    def is_possible(self, left: Items, right: Items) -> np.ndarray:
        """Prefilter candidate pairs, returning False only where the profiles rule out reaching the threshold.

        Each bit of ``parities`` records whether an odd number of shingles hash to it, so each differing bit implies
        a shingle in the symmetric difference. This prunes most false positives without comparing their texts.
        """
        parity_distance = np.bitwise_count(
            (left["parities"] ^ right["parities"]).view(np.uint64)
        ).sum(axis=-1, dtype=np.int64)
        min_symmetric_diff = np.maximum(
            parity_distance, abs(left["n_shingles"] - right["n_shingles"])
        )
        return (100 + self.min_percent) * min_symmetric_diff <= (
            100 - self.min_percent
        ) * (left["n_shingles"] + right["n_shingles"])

    def holds(self, left: Column, right: Column) -> Column:
        """Return whether the exact Jaccard similarity meets the threshold. Both texts must contain words."""
        shingle_size = self.shingle_words
        min_percent = self.min_percent

        def is_similar(left_set: set, right_set: set) -> bool:
            n_shared = len(left_set & right_set)
            return 100 * n_shared >= min_percent * (
                len(left_set) + len(right_set) - n_shared
            )

        @arrow_udf("boolean")
        def compare_shingles(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = zip(
                left_texts.cast(pa.large_binary()), right_texts.cast(pa.large_binary())
            )
            return pa.array(
                [
                    is_similar(
                        _shingles(a.as_py(), shingle_size),
                        _shingles(b.as_py(), shingle_size),
                    )
                    for a, b in pairs
                ],
                pa.bool_(),
            )

        return compare_shingles(left, right)


def _shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = mixed(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(mixed(hashes))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
