"""Minimizer sampling: select a small set of suffixes that represents all sliding windows of a text.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash, the leftmost on a tie. The
choice depends only on the window's bytes, so identical windows have identical anchors at the same offset, and
adjacent windows usually share an anchor.
"""

from __future__ import annotations

import numpy as np

# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position in ``data``, and the start and end of the byte range its windows cover.

    ``offsets`` delimit the texts in ``data``. Each text must be at least ``window`` bytes long.
    """
    num_candidates = window - length + 1
    offset_mask = np.uint32((1 << num_candidates.bit_length()) - 1)

    # Pack the offset from the window start into the low bits so that taking the minimum also breaks ties.
    min_hashes = _hash_substrings(data, length) & ~offset_mask
    for step in _doubling_steps(num_candidates):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + np.uint32(step))
    positions = (min_hashes & offset_mask).view(np.int32) + np.arange(
        len(min_hashes), dtype=np.int32
    )
    for end in offsets[1:-1].tolist():
        positions[end - window + 1 : end] = -1

    run_boundaries = np.flatnonzero(positions[1:] != positions[:-1]) + 1
    run_starts = np.append(0, run_boundaries)
    run_ends = np.append(run_boundaries, len(positions)) - 1
    is_valid = positions[run_starts] >= 0
    return (
        positions[run_starts][is_valid],
        run_starts[is_valid],
        run_ends[is_valid] + window,
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every ``length``-byte substring by combining the hashes of two shorter ones."""
    hashes = data * _HASH_MULTIPLIER
    for step in _doubling_steps(length):
        left = hashes[:-step]
        hashes = ((left ^ (left >> 15)) + hashes[step:]) * _HASH_MULTIPLIER
    return hashes


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a range from size 1 to ``width``, at most doubling it each time."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]
