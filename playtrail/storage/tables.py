"""Day-partitioned Parquet tables whose writes are safe to retry after a failure.

Data is only modified through Spark's partition overwrite, which writes to a temporary directory and swaps the
partitions in once all are complete. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from playtrail.operators.bloom import bloom_prefilter, bloom_split
from playtrail.operators.counts import compare_rows
from playtrail.operators.joins import semi_join, anti_join
from playtrail.operators.sizes import fits_broadcast
from playtrail.sources.schemas import Schema, to_ddl, require_schema
from playtrail.sources.scope import on_days
from playtrail.storage.key_index import KeyIndex
from playtrail.storage.locations import Location, OwnedFolder
from playtrail.storage.run_log import FULL_BUILD, RunLog
from playtrail.storage.scratch import materialize
from playtrail.storage.splits import small_splits

Day = date | str | None
"""A day partition value: a date, an ISO date string, or ``None`` for the null partition."""

# A day partition with more loads than this is compacted into a single load.
MAX_LOADS_SETTING = "spark.playtrail.compaction.maxLoads"
DEFAULT_MAX_LOADS = 48

# Limit on day partitions per run, about twice the range of a 32-bit timestamp. More indicates corrupt timestamps.
_MAX_DAYS = 100_000

# Much of every table consists of hexadecimal IDs, which Snappy cannot compress.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_COMPACTION_PREFIX = "compaction_after_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


class MissingTable(RuntimeError):
    """Raised when a job requires a table that has not been built."""


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and physical layout of a table.

    ``cluster_by`` distributes and sorts rows across the files of a day partition, so filters on those columns
    can skip files and row groups. An ``appendable`` table has a second partition column, ``load``, holding the ID
    of the run that added the rows. Input that is already ``in_day_order``, such as a feed, is written without a
    shuffle. Setting ``regrouped=False`` also skips the shuffle, at the cost of one file per task and day.
    ``indexed_by`` lists the key columns to index for lookups.
    """

    name: str
    schema: Schema
    day: str
    cluster_by: tuple[str, ...] = ()
    appendable: bool = False
    in_day_order: bool = False
    indexed_by: tuple[str, ...] = ()
    regrouped: bool = True

    def open(self, warehouse: Location) -> DayPartitionedTable:
        """Return a handle to the table under ``warehouse``. The table does not have to exist yet."""
        return (AppendableTable if self.appendable else DayPartitionedTable)(
            warehouse / self.name, self
        )


def distinct_days(df: DataFrame, day_col: Column | str) -> list[Day]:
    """Collect the distinct dates in a column as strings, since bad clocks produce years outside Python's range."""
    days_df = (
        df.select(day_col).toDF("day").distinct().orderBy("day").limit(_MAX_DAYS + 1)
    )
    days = [
        row.day for row in days_df.selectExpr("CAST(day AS string) AS day").collect()
    ]
    if len(days) > _MAX_DAYS:
        raise ValueError(f"the rows of one run fall on more than {_MAX_DAYS} days")
    return days


class DayPartitionedTable:
    """A table with one partition directory per day and a log of completed ``runs``."""

    def __init__(self, location: Location, spec: TableSpec):
        self.location = location
        self.spec = spec
        self.spark = location.spark
        self.runs = RunLog(location)
        self._index = (
            KeyIndex(location / "_index", spec.indexed_by, spec.day)
            if spec.indexed_by
            else None
        )
        self._listed: DataFrame | None = None

    def is_built(self) -> bool:
        """Return whether a full build has completed and no later rebuild was interrupted while swapping partitions."""
        saved_fingerprint = (self.location / "_rebuilding").read_text()
        return self.runs.is_built() and (
            not saved_fingerprint or saved_fingerprint == self._fingerprint()
        )

    def require_built(self) -> DayPartitionedTable:
        if not self.is_built():
            raise MissingTable(
                f"{self.location.path} is missing or being rebuilt; start again once it is there"
            )
        return self

    def has_finished(self, run_id: str) -> bool:
        """Return whether ``run_id`` has completed since the last full build."""
        return self.runs.has_finished(run_id)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, only those partitions are listed and read."""
        return self._scan(days).selectExpr(*self.spec.schema)

    def days_holding(self, keys_df: DataFrame) -> list[Day]:
        """Look up the day partitions for the keys in ``keys_df`` in the index. ``keys_df`` must be cheap to read."""
        if not self.is_built():
            return []
        if not self._index.is_usable():
            return distinct_days(self.read(), self.spec.day)
        return distinct_days(self._index.days_of(keys_df), "day")

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose indexed key is in ``keys_df``, reading only the partitions that contain them."""
        keys = self.spec.indexed_by
        existing_df = self.read(self.days_holding(keys_df))
        if not fits_broadcast(existing_df):
            existing_df = bloom_prefilter(existing_df, keys_df, keys)
        return semi_join(existing_df, keys_df.select(*keys).distinct(), keys)

    def overwrite(
        self, df: DataFrame, run_id: str = FULL_BUILD, last_day: date | None = None
    ) -> None:
        """Overwrite the whole table with ``df``, which covers the feed days up to ``last_day``.

        Existing data stays readable until all new rows are written. The run log is reset along with the data.
        """
        old_leaf_dirs = self._leaves(None)
        if old_leaf_dirs:
            (self.location / "_rebuilding").write_text(
                self._fingerprint() if self.is_built() else "unusable"
            )
        with small_splits(self.spark):
            self._replace(df, FULL_BUILD, old_leaf_dirs)
        self._update_index(None)
        self._finish(run_id, is_build=True, last_day=last_day)

    def replace_days(
        self,
        df: DataFrame,
        days: Sequence[Day],
        run_id: str,
        is_indexed: bool = False,
        in_day_order: bool = False,
    ) -> None:
        """Overwrite the partitions in ``days`` with their rows from ``df``, clearing any that receive no rows."""
        self._replace(
            df.filter(on_days(self.spec.day, days)),
            FULL_BUILD,
            self._leaves(days),
            in_day_order,
        )
        if not is_indexed:
            self._update_index(lambda: self._scan_folders(self._folders(days)))
        self._finish(run_id)

    def upsert(
        self,
        outdated_df: DataFrame,
        updates_df: DataFrame,
        keys: Sequence[str],
        run_id: str,
    ) -> None:
        """Delete the rows that match ``outdated_df`` on ``keys`` and insert ``updates_df``.

        Only changed partitions are rewritten, and their remaining rows are shuffled only for clustering.
        ``outdated_df`` is read several times, so materialize it if it is expensive to compute.
        """
        if not self.is_built():
            self.overwrite(updates_df, run_id)
            return
        day_col, updates_df = self.spec.day, materialize(updates_df)
        days = distinct_days(
            compare_rows(outdated_df, updates_df, day_col).filter(
                "only_left + only_right > 0"
            ),
            day_col,
        )
        self._update_index(lambda: updates_df)
        existing_df = self.read(days)
        inserts_df = updates_df.filter(on_days(day_col, days))
        if not days or self.spec.cluster_by or fits_broadcast(existing_df):
            self.rewrite_days(
                anti_join(existing_df, outdated_df, keys).unionByName(inserts_df),
                days,
                run_id,
            )
            return
        candidates_df, unchanged_df = bloom_split(existing_df, outdated_df, keys)
        changed_df = (
            anti_join(candidates_df, outdated_df, keys)
            .unionByName(inserts_df)
            .hint("rebalance", day_col)
        )
        self.rewrite_days(
            unchanged_df.unionByName(changed_df), days, run_id, in_day_order=True
        )

    def rewrite_days(
        self,
        df: DataFrame,
        days: Sequence[Day],
        run_id: str,
        in_day_order: bool = False,
    ) -> None:
        """Like :meth:`replace_days`, for a ``df`` that is derived from those partitions and has no unindexed keys.

        The rows are staged first, so a failure during the partition swap loses no data:
        :meth:`recover` completes the swap.
        """
        if not days:
            self._finish(run_id)
            return
        staging_dir = OwnedFolder(self.location / "_staged", "days")
        try:
            df.write.options(**_COMPRESSION_OPTIONS).parquet(
                (staging_dir / "rows").path
            )
        except Exception:
            staging_dir.remove()
            raise
        manifest = {"days": list(days), "run": run_id, "in_day_order": in_day_order}
        (staging_dir / "target.json").write_text(json.dumps(manifest, default=str))
        self._publish(staging_dir)
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after staging. Call this before the next rewrite reads."""
        for manifest_file in self.location.glob("_staged/*/target.json"):
            if manifest_file.read_text():
                self._publish(manifest_file.parent)
                _log.warning(
                    "%s was left by a failed run and is no longer needed",
                    manifest_file.parent.path,
                )

    def compact(self, run_id: str) -> None:
        """Compact small files from ``run_id`` and earlier runs. A no-op here, since only appends create them."""

    def _publish(self, staging_dir: Location) -> None:
        manifest = json.loads((staging_dir / "target.json").read_text())
        staged_df = self.spark.read.schema(to_ddl(self.spec.schema)).parquet(
            (staging_dir / "rows").path
        )
        self._swap_in(
            staged_df,
            manifest["days"],
            manifest["run"],
            manifest.get("in_day_order", False),
        )
        (staging_dir / "target.json").write_text()

    def _swap_in(
        self, staged_df: DataFrame, days: Sequence[Day], run_id: str, in_day_order: bool
    ) -> None:
        self.replace_days(
            staged_df, days, run_id, is_indexed=True, in_day_order=in_day_order
        )

    def _update_index(self, get_new_rows: Callable[[], DataFrame] | None) -> None:
        """Add the keys from ``get_new_rows()`` to the index, or rebuild the index from the whole table."""
        if self._index and get_new_rows and self._index.is_usable():
            self._index.add(get_new_rows())
        elif self._index:
            self._listed = self._scan_folders([self.location])
            self._index.rebuild(self._listed)

    def _finish(
        self, run_id: str, is_build: bool = False, last_day: date | None = None
    ) -> None:
        if is_build or not self.runs.is_built():
            for stale_manifest in self.location.glob("_staged/*/target.json"):
                stale_manifest.write_text()
            self.runs.finish_build(run_id, last_day)
        else:
            self.runs.finish(run_id)
        if (self.location / "_rebuilding").read_text():
            (self.location / "_rebuilding").write_text()
        _log.info("%s: finished run %s", self.spec.name, run_id)

    def _replace(
        self,
        df: DataFrame,
        load_id: str,
        leaf_dirs: Iterable[Location],
        in_day_order: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear the remaining ``leaf_dirs``."""
        require_schema(df, self.spec.schema, self.spec.name)
        old_files = _first_file_per_folder(leaf_dirs)
        self._listed = None
        df = df.selectExpr(*self.spec.schema)
        in_day_order = in_day_order or self.spec.in_day_order
        if self.spec.regrouped and not in_day_order:
            # Rebalancing coalesces small shuffle partitions and splits large ones.
            df = df.hint("rebalance", self.spec.day, *self.spec.cluster_by)
        partition_cols = self._partition_schema()
        writer = (
            self._stamped(df, load_id)
            .sortWithinPartitions(*partition_cols, *self.spec.cluster_by)
            .write
        )
        writer = writer.options(
            partitionOverwriteMode="dynamic", **_COMPRESSION_OPTIONS
        )
        with small_splits(self.spark) if in_day_order else nullcontext():
            writer.parquet(self.location.path, "overwrite", list(partition_cols))
        # Dynamic overwrite skips partitions that receive no rows, so their old files must be cleared explicitly.
        for file in old_files:
            if file.exists():
                self._empty(file.parent)

    def _empty(self, folder: Location) -> None:
        writer = self._no_rows().write.option("partitionOverwriteMode", "static")
        writer.parquet(folder.path, "overwrite", self.spec.day)

    def _fingerprint(self) -> str:
        """Return a hash that changes whenever a partition is added, overwritten or cleared."""
        file_names = sorted(
            file.name for file in _first_file_per_folder(self._leaves(None))
        )
        return hashlib.sha256(" ".join(file_names).encode()).hexdigest()

    def _partition_schema(self) -> Schema:
        return {self.spec.day: "date"}

    def _stamped(self, df: DataFrame, load_id: str) -> DataFrame:
        return df

    def _leaves(self, days: Iterable[Day] | None) -> list[Location]:
        return self._folders(days)

    def _folders(self, days: Iterable[Day] | None) -> list[Location]:
        if days is None:
            return self.location.glob(f"{self.spec.day}=*")
        return [folder for folder in map(self._folder, days) if folder.exists()]

    def _folder(self, day: Day) -> Location:
        return self.location / f"{self.spec.day}={day or _NULL_PARTITION}"

    def _scan(self, days: Iterable[Day] | None) -> DataFrame:
        if not self.is_built():
            return self._no_rows()
        if days is not None:
            return self._scan_folders(self._folders(days))
        if self._listed is None:
            self._listed = self._scan_folders([self.location])
        return self._listed

    def _scan_folders(self, folders: Sequence[Location]) -> DataFrame:
        if not folders:
            return self._no_rows()
        reader = self.spark.read.schema(
            to_ddl({**self.spec.schema, **self._partition_schema()})
        )
        return reader.option("basePath", self.location.path).parquet(
            *(folder.path for folder in folders)
        )

    def _no_rows(self) -> DataFrame:
        schema = {**self.spec.schema, **self._partition_schema()}
        null_exprs = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
        )
        return self.spark.sql(f"SELECT {null_exprs} WHERE false")


class AppendableTable(DayPartitionedTable):
    """A table partitioned as ``<day>=.../load=<run_id>/`` to make appends idempotent.

    Each run writes only to partitions named after its own ID. A retry overwrites the output of
    the failed attempt instead of duplicating it, and never rewrites another run's files.
    """

    def __init__(self, location: Location, spec: TableSpec):
        super().__init__(location, spec)
        self._days_of_run: dict[str, Sequence[Day] | None] = {}

    def append(
        self,
        df: DataFrame,
        run_id: str,
        emptying: Sequence[Day] = (),
        days: Sequence[Day] | None = None,
    ) -> None:
        """Append ``df``, replacing earlier output of ``run_id`` and clearing old data from the days in ``emptying``.

        Pass ``days`` to avoid listing every partition. It must cover all days that any attempt of this run can write.
        """
        self._days_of_run = {run_id: days}
        self._replace(df, run_id, [*self._leaves(emptying), *self._added_by(run_id)])
        self._update_index(lambda: self.read_added(run_id))
        self._finish(run_id)

    def append_unseen(
        self, df: DataFrame, run_id: str, keys: Sequence[str] = ()
    ) -> None:
        """Deduplicate ``df`` and append the rows not already stored, checking only the partitions they belong to.

        If ``keys`` uniquely identify a row, only those columns are read from the table and only potential duplicates
        are shuffled. In that case ``df`` is evaluated three times and must be deterministic.
        """
        if keys:
            self._append_by_key(df, run_id, keys)
            return
        df, days = df.distinct(), None
        if self.is_built():
            df, keys = materialize(df), df.columns
            days = distinct_days(df, self.spec.day)
            df = anti_join(
                df, bloom_prefilter(self.read_before(run_id, days), df, keys), keys
            )
        self.append(df, run_id, days=days)

    def read_added(self, run_id: str) -> DataFrame:
        """Read the rows appended by ``run_id``."""
        return self._scan_folders(self._added_by(run_id)).selectExpr(*self.spec.schema)

    def read_before(self, run_id: str, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the table, excluding rows appended by ``run_id`` or any of its failed attempts."""
        return (
            self._scan(days).filter(col("load") != run_id).selectExpr(*self.spec.schema)
        )

    def compact(self, run_id: str) -> None:
        """Compact the last append's ``days`` that exceed the load limit. Runs cannot be retried after compaction."""
        max_loads = int(
            self.spark.conf.get(MAX_LOADS_SETTING, None) or DEFAULT_MAX_LOADS
        )
        days_to_compact = [
            day
            for day in self._days_of_run.get(run_id) or ()
            if len(self._leaves([day])) > max_loads
        ]
        if days_to_compact:
            self.rewrite_days(
                self.read(days_to_compact), days_to_compact, _COMPACTION_PREFIX + run_id
            )

    def _append_by_key(self, df: DataFrame, run_id: str, keys: Sequence[str]) -> None:
        day_col = self.spec.day
        key_hash = xxhash64(*keys).alias("_hash")
        batch_keys = df.select(*dict.fromkeys([day_col, *keys]))
        days = None
        existing_keys = self._no_rows()
        if self.is_built():
            batch_keys = materialize(batch_keys)
            days = distinct_days(batch_keys, day_col)
            existing_keys = materialize(
                bloom_prefilter(
                    self.read_before(run_id, days).select(*keys), batch_keys, keys
                )
            )
        counts = (
            batch_keys.select(key_hash)
            .union(existing_keys.select(key_hash))
            .groupBy("_hash")
            .count()
        )
        candidates_df, unique_df = bloom_split(
            df.select("*", key_hash), materialize(counts.filter("count > 1")), ["_hash"]
        )
        deduped_df = anti_join(
            candidates_df.drop("_hash").distinct(), existing_keys, keys
        ).hint("rebalance", day_col)
        self.append(unique_df.drop("_hash").unionByName(deduped_df), run_id, days=days)

    def _swap_in(
        self, staged_df: DataFrame, days: Sequence[Day], run_id: str, in_day_order: bool
    ) -> None:
        if not run_id.startswith(_COMPACTION_PREFIX):
            super()._swap_in(staged_df, days, run_id, in_day_order)
            return
        self._listed = None
        # Overwrite each day partition as a whole so that old loads leave no empty directories behind.
        for day in days:
            df = (
                staged_df.filter(on_days(self.spec.day, [day]))
                .drop(self.spec.day)
                .hint("rebalance")
            )
            writer = self._stamped(df, FULL_BUILD).write.options(
                partitionOverwriteMode="static", **_COMPRESSION_OPTIONS
            )
            writer.parquet(self._folder(day).path, "overwrite", "load")
        self._finish(run_id)

    def _added_by(self, run_id: str) -> list[Location]:
        days = self._days_of_run.get(run_id)
        if days is None:
            return self.location.glob(f"{self.spec.day}=*/load={run_id}")
        return [
            load_dir
            for folder in self._folders(days)
            for load_dir in folder.glob(f"load={run_id}")
        ]

    def _partition_schema(self) -> Schema:
        return {self.spec.day: "date", "load": "string"}

    def _stamped(self, df: DataFrame, load_id: str) -> DataFrame:
        return df.withColumn("load", lit(load_id))

    def _leaves(self, days: Iterable[Day] | None) -> list[Location]:
        return [
            load_dir
            for folder in self._folders(days)
            for load_dir in folder.glob("load=*")
        ]


def _first_file_per_folder(folders: Iterable[Location]) -> list[Location]:
    return [file for folder in folders for file in folder.glob("*.parquet", at_most=1)]
