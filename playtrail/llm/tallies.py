"""Map-side partial aggregation to reduce the number of rows sent from Python to the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_MAX_BUFFERED_ROWS = 500_000
_BATCH_ROWS = 65_536


def sum_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the last column grouped by the other columns, buffering a bounded number of rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
            yield from _aggregate_batches(buffer)
            buffer = []
    if buffer:
        yield from _aggregate_batches(buffer)


def _aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    *key_cols, value_col = columns = batches[0].schema.names
    sums = (
        pa.Table.from_batches(batches)
        .group_by(key_cols, use_threads=False)
        .aggregate([(value_col, "sum")])
    )
    return (
        sums.select([*key_cols, f"{value_col}_sum"])
        .rename_columns(columns)
        .to_batches(_BATCH_ROWS)
    )
