"""Front coding and k-way merging of sorted suffix runs, using longest common prefix (LCP) lengths."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# LCP with the previous suffix, remaining text length, context length, document key (id, digest), position.
_HEADER_FORMAT = "<HHHqqi"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class Suffix(NamedTuple):
    """A document's ``text`` starting at ``position``, with the preceding bytes stored reversed in ``context``."""

    text: bytes
    context: bytes
    id: int
    digest: int
    position: int


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8


def encode_run(sorted_suffixes: Iterable[Suffix]) -> bytes:
    """Encode a front-coded run, in which each suffix omits the prefix it shares with the previous one."""
    parts, previous = [], b""
    for text, context, *location in sorted_suffixes:
        lcp = common_prefix(previous, text)
        parts += (
            struct.pack(_HEADER_FORMAT, lcp, len(text) - lcp, len(context), *location),
            text[lcp:],
            context,
        )
        previous = text
    return b"".join(parts)


def decode_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Yield ``(lcp, suffix)`` for each suffix in a run, where ``lcp`` is relative to the previous suffix."""
    text, offset = b"", 0
    while offset < len(run):
        lcp, tail_bytes, context_bytes, *location = struct.unpack_from(
            _HEADER_FORMAT, run, offset
        )
        context_start = offset + _HEADER_BYTES + tail_bytes
        text = text[:lcp] + run[offset + _HEADER_BYTES : context_start]
        offset = context_start + context_bytes
        yield lcp, Suffix(text, run[context_start:offset], *location)


def merge_runs(runs: Sequence[bytes]) -> Iterator[tuple[int, Suffix]]:
    """Merge one or more runs with a loser tree, yielding sorted ``(lcp, suffix)`` pairs like :func:`decode_run`.

    Each loser stores its LCP with the suffix that beat it. On the path from a refilled leaf to the root, that is
    the last suffix emitted, which also precedes the new suffix in its run. The longer LCP therefore wins without a
    text comparison, and on a tie the comparison starts after the common prefix.
    """
    readers = [decode_run(run) for run in runs]
    lcps, heads = map(list, zip(*(next(reader, (0, None)) for reader in readers)))

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if lcps[a] != lcps[b]:
            return (a, b) if lcps[a] > lcps[b] else (b, a)
        lcp = common_prefix(heads[a].text, heads[b].text, lcps[a])
        if heads[b].text[lcp : lcp + 1] < heads[a].text[lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    num_runs = len(readers)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(readers[winner], (0, None))
        node = num_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def iter_lcp_intervals(lcps: Sequence[int]) -> Iterator[tuple[int, range]]:
    """Yield ``(lcp, indices)`` for each maximal range of two or more sorted suffixes with a common prefix.

    ``lcps[i]`` is the LCP length of suffixes ``i`` and ``i - 1``; the first value is ignored.
    """
    open_intervals = [(0, 0)]
    for end, lcp in enumerate([*lcps[1:], 0], start=1):
        start = end - 1
        while lcp < open_intervals[-1][0]:
            interval_lcp, start = open_intervals.pop()
            yield interval_lcp, range(start, end)
        if lcp > open_intervals[-1][0]:
            open_intervals.append((lcp, start))
