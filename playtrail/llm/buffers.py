"""Arrow arrays of texts as flat NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# What a row costs besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the bounds between them. No text may be null."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The bytes between consecutive ``bounds`` as an array of strings or binaries, without a copy."""
    return pa.Array.from_buffers(
        kind,
        len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)],
    )


def iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive ranges of whole texts with about ``size`` bytes each, which bounds the arrays made from them."""
    if len(texts):
        costs = flatten_to_bytes(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
        cuts = np.flatnonzero(np.diff(costs // size)) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *cuts.tolist(), len(texts)])
        )


def as_list(texts: pa.Array) -> list[str]:
    """Like ``to_pylist``, which is several times slower on short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """``function`` of every character, called once for each distinct one."""
    counts = np.bincount(codes)
    present = np.flatnonzero(counts)
    table = np.zeros(len(counts), dtype)
    table[present] = [function(chr(code)) for code in present.tolist()]
    return table.take(codes)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every bit depends on all others."""
    # The multipliers and shifts of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
