"""Bloom filtering to avoid shuffling a large table when looking up relatively few keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playtrail.operators.sizes import fits_broadcast
from playtrail.storage.scratch import materialize

# Each filter is broadcast as at most _WORDS rows of two bigints. With _KEYS_PER_FILTER keys, its false positive
# rate is about 1%.
_WORDS = 2**22
_KEYS_PER_FILTER = 20_000_000

# Each filter needs its own scan. Beyond this limit, the scans cost more than the shuffle they avoid.
_MAX_FILTERS = 16

# Each key sets four bits in one word, indexed by the six-bit slices of its hash at these offsets.
_BIT_OFFSETS = (32, 38, 44, 50)

_log = logging.getLogger(__name__)


def bloom_prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``lookup``, plus false positives; follow with an exact match.

    A Bloom filter built from the ``lookup`` keys is applied while scanning ``df``. Matching is null-safe.
    The keys are counted first and, if they exceed one filter's capacity, sharded across several, one scan each.
    If that would take too many scans, ``df`` is returned unfiltered and a warning is logged.
    """
    num_filters = _required_filter_count(lookup, keys)
    return (
        _apply_bloom_filters(df, lookup, keys, num_filters, "left_semi")
        if num_filters
        else df
    )


def bloom_split(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows :func:`bloom_prefilter` keeps and the rest, which have no match in ``lookup``.

    Each output reads both inputs, so the inputs must be deterministic.
    """
    num_filters = _required_filter_count(lookup, keys)
    if not num_filters:
        return df, df.limit(0)
    return _apply_bloom_filters(
        df, lookup, keys, num_filters, "left_semi"
    ), _apply_bloom_filters(df, lookup, keys, num_filters, "left_anti")


def _hashed(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _required_filter_count(lookup: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the number of filters the keys need, or None if it exceeds ``_MAX_FILTERS``."""
    key_hash = _hashed(keys)
    # Skip the count if the input is small enough to broadcast, since its keys fit in one filter.
    num_keys = (
        0
        if fits_broadcast(lookup)
        else lookup.selectExpr(f"approx_count_distinct({key_hash}, 0.1)").first()[0]
    )
    num_filters = num_keys // _KEYS_PER_FILTER + 1
    if num_filters > _MAX_FILTERS:
        _log.warning(
            "too many values of %s to filter by; all rows will be shuffled",
            ", ".join(keys),
        )
        return None
    return num_filters


def _apply_bloom_filters(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_filters: int, how: str
) -> DataFrame:
    key_hash = _hashed(keys)
    word_index = f"pmod({key_hash}, {_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )

    def filter_shard(shard: int) -> DataFrame:
        in_shard = f"pmod(hash({key_hash}), {num_filters}) = {shard}"
        bitset = (
            lookup.filter(in_shard)
            .groupBy(expr(f"{word_index} AS _word"))
            .agg(expr(f"bit_or({mask}) AS _bits"))
        )
        return df.filter(in_shard).join(
            broadcast(bitset),
            expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
            how,
        )

    return reduce(
        DataFrame.union,
        (materialize(filter_shard(shard)) for shard in range(1, num_filters)),
        filter_shard(0),
    )
