"""A key-to-date index that enables partition pruning for key lookups on a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from playtrail.operators.bloom import bloom_prefilter
from playtrail.storage.locations import Location

# The whole index is compacted after this many appends.
_MAX_ADDITIONS = 64


class KeyIndex:
    """An index from each key's hash to the date partitions it has been written to, sorted by hash.

    Entries are append-only. A stale entry or hash collision causes an extra partition read, never a missed row.
    Rewrites go to the inactive of two directories and then switch over, so a failed write leaves the active one in use.
    """

    def __init__(self, location: Location, keys: Sequence[str], day: str):
        self._location = location
        self._keys = list(keys)
        self._day = day

    def is_usable(self) -> bool:
        """Return False before the first build, or after a failure while switching the active copy."""
        return bool((self._location / "in_use").read_text())

    def rebuild(self, df: DataFrame) -> None:
        self._replace(self._entries_of(df))

    def add(self, df: DataFrame) -> None:
        copy_id, append_count = self._state()
        if append_count >= _MAX_ADDITIONS:
            self._replace(self._entries().union(self._entries_of(df)))
        else:
            self._write(self._entries_of(df), copy_id, "append", append_count + 1)

    def days_of(self, keys_df: DataFrame) -> DataFrame:
        """Return each ``day`` that may contain a key in ``keys_df``. Days may repeat; matching is null-safe."""
        hashes = keys_df.select(xxhash64(*self._keys).alias("hash"))
        return (
            bloom_prefilter(self._entries(), hashes, ["hash"])
            .join(hashes.distinct(), "hash", "left_semi")
            .select("day")
        )

    def _entries_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            xxhash64(*self._keys).alias("hash"), col(self._day).alias("day")
        )

    def _entries(self) -> DataFrame:
        active_dir = self._location / f"copy_{self._state()[0]}"
        return self._location.spark.read.schema("hash bigint, day date").parquet(
            active_dir.path
        )

    def _replace(self, entries: DataFrame) -> None:
        self._write(entries, 1 - self._state()[0], "overwrite", 0)

    def _write(
        self, entries: DataFrame, copy_id: int, mode: str, append_count: int
    ) -> None:
        entries.distinct().sortWithinPartitions("hash").write.parquet(
            (self._location / f"copy_{copy_id}").path, mode
        )
        (self._location / "in_use").write_text(f"{copy_id} {append_count}")

    def _state(self) -> tuple[int, int]:
        """Return the active copy's ID and its append count."""
        copy_id, append_count = (
            (self._location / "in_use").read_text() or "1 0"
        ).split()
        return int(copy_id), int(append_count)
