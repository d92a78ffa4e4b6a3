"""Tests for day-partitioned tables: write semantics and idempotent retries after a failure."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrail.sources.schemas import SchemaMismatch, to_ddl, parse_schema
from playtrail.storage import key_index
from playtrail.storage.locations import Location
from playtrail.storage.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    shared_folder,
)
from playtrail.storage.tables import MAX_LOADS_SETTING, DayPartitionedTable, TableSpec
from tests.comparing import values
from tests.telemetry import day

NOTES = TableSpec(
    "notes", parse_schema("day date, key string"), day="day", cluster_by=("key",)
)
LOG = replace(NOTES, name="log", appendable=True)


@pytest.fixture
def notes(spark, tmp_path):
    return NOTES.open(Location(spark, tmp_path))


@pytest.fixture
def log(spark, tmp_path):
    return LOG.open(Location(spark, tmp_path))


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory for tokens such as ``1a``: the day of the month (0 for null), then the key."""

    def create_df(tokens):
        records = [
            (None if day_number == "0" else day(int(day_number)), key)
            for day_number, key in tokens.split()
        ]
        return spark.createDataFrame(records, to_ddl(NOTES.schema))

    return create_df


def words(df):
    return " ".join(
        f"{row_date.day if row_date else 0}{key}"
        for row_date, key in values(df, "day", "key")
    )


def files(table, day_number):
    return set(Path(table.location.path).glob(f"day={day(day_number)}/**/*.parquet"))


def test_overwrite_clears_previous_rows_and_run_state(notes, rows):
    notes.overwrite(rows("1a 2b"), "first")
    notes.overwrite(rows("2c 0d"))
    assert words(notes.read()) == "0d 2c"
    assert words(notes.read([None, day(9)])) == "0d"
    assert not notes.has_finished("first")


def test_small_partition_is_one_file_sorted_by_cluster_key(notes, rows):
    notes.overwrite(rows("1c 1a 1d 1b"))
    (file,) = files(notes, 1)
    assert pq.read_table(file)["key"].to_pylist() == ["a", "b", "c", "d"]


def test_large_partition_is_split_into_clustered_files(spark, notes):
    # Use long keys so the partition is several times Spark's minimum data size per task.
    key_expr = "array_join(transform(sequence(1, 32), part -> md5(string(id % 4000 * 32 + part))), '')"
    notes.overwrite(
        spark.range(8000, numPartitions=1).selectExpr(
            f"DATE '{day(1)}' AS day", f"{key_expr} AS key"
        )
    )

    keys_per_file = [pq.read_table(file)["key"].to_pylist() for file in files(notes, 1)]
    assert len(keys_per_file) > 1 and sum(map(len, keys_per_file)) == 8000
    assert sum(len(set(keys)) for keys in keys_per_file) == 4000
    assert all(keys == sorted(keys) for keys in keys_per_file)


@pytest.mark.parametrize("in_day_order", [False, True])
def test_failed_overwrite_leaves_existing_table_readable(
    spark, tmp_path, rows, in_day_order
):
    spec = replace(NOTES, in_day_order=in_day_order)
    spec.open(Location(spark, tmp_path)).overwrite(rows("1a 2b"), "first")
    failing_df = rows("1c 2x").selectExpr(
        "day", "IF(key = 'x', raise_error('made-up damage'), key) AS key"
    )
    with pytest.raises(Exception, match="made-up damage"):
        spec.open(Location(spark, tmp_path)).overwrite(failing_df)
    reopened = spec.open(Location(spark, tmp_path))
    assert words(reopened.read()) == "1a 2b" and reopened.has_finished("first")


def test_partially_overwritten_table_is_not_marked_as_built(log, rows, monkeypatch):
    log.overwrite(rows("1a"))
    log.append(rows("1b"), "run")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(log, "_empty", lambda _: 1 / 0)
        log.overwrite(rows("1a 1b"))
    assert not log.is_built()
    log.overwrite(rows("1a 1b"))
    assert words(log.read()) == "1a 1b"


def test_lookup_reads_only_partitions_with_matching_keys(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(key_index, "_MAX_ADDITIONS", 1)
    log = replace(LOG, indexed_by=("key",)).open(Location(spark, tmp_path))
    log.overwrite(rows("0a 1b 2c"))
    log.append(rows("3a 4d"), "first")
    log.upsert(rows("2c"), rows("5c"), ["key"], "second")
    log.append(rows("6a"), "third")
    for file in files(log, 1) | files(log, 4):
        file.write_text("made-up damage")
    assert words(log.read_matching(rows("9a 9c 9z"))) == "0a 3a 5c 6a"


def test_compaction_merges_loads_of_partition_over_load_limit(spark, tmp_path, rows):
    session = spark.newSession()
    session.conf.set(MAX_LOADS_SETTING, "2")
    log = LOG.open(Location(session, tmp_path))
    for run_id in "abc":
        log.append_unseen(rows(f"1{run_id} 2a"), run_id)
        log.compact(run_id)
    assert words(log.read()) == "1a 1b 1c 2a"
    assert sorted(path.name for path in tmp_path.glob("log/day=*/load=*")) == [
        "load=a",
        "load=full",
    ]


def test_replace_days_overwrites_or_clears_only_target_partitions(notes, rows):
    notes.overwrite(rows("0n 1a 2b 3c"))
    untouched_files = files(notes, 3)
    notes.replace_days(rows("2x 3y"), [None, day(1), day(2)], "run")
    assert words(notes.read()) == "2x 3c"
    assert files(notes, 3) == untouched_files


def test_table_is_readable_as_plain_parquet(spark, log, rows):
    log.overwrite(rows("1a 2b"))
    log.append(rows("2c"), "run", emptying=[day(1)])
    assert words(spark.read.parquet(log.location.path)) == "2b 2c"


def test_schema_mismatch_is_rejected_before_writing(notes, rows):
    notes.overwrite(rows("1a"))
    with pytest.raises(SchemaMismatch, match="key: declared string, found int"):
        notes.overwrite(rows("1b").selectExpr("day", "1 AS key"))
    assert words(notes.read()) == "1a"


def test_retried_append_replaces_previous_attempt(log, rows):
    log.overwrite(rows("1a 2b"))
    log.append(rows("1x 2x 3x"), "run", emptying=[day(2)])
    log.append(rows("1y 2y"), "run", emptying=[day(2)])
    assert words(log.read()) == "1a 1y 2y"
    assert words(log.read_added("run")) == "1y 2y"
    assert words(log.read_before("run")) == "1a"


def test_append_unseen_deduplicates_within_and_across_runs(log, rows):
    log.append_unseen(rows("1a 1a 0n"), "first")
    log.append_unseen(rows("1a 1b 0n 2a 2a"), "second")
    assert words(log.read()) == "0n 1a 1b 2a"


def test_upsert_moves_row_and_rewrites_only_changed_partitions(notes, rows):
    notes.overwrite(rows("1a 2b 3c"))
    untouched_files = files(notes, 3)
    notes.upsert(rows("2b 3c"), rows("1b 3c 4d"), ["key"], "run")
    assert words(notes.read()) == "1a 1b 3c 4d"
    assert files(notes, 3) == untouched_files


def test_recover_completes_partially_applied_upsert(
    spark, tmp_path, notes, rows, monkeypatch
):
    def clear_partition_and_fail(*_, **__):
        DayPartitionedTable.replace_days(notes, rows(""), [day(1)], "crash")
        raise OSError("lost the connection")

    notes.overwrite(rows("1a 1b 2c"))
    monkeypatch.setattr(notes, "replace_days", clear_partition_and_fail)
    with pytest.raises(OSError):
        notes.upsert(rows("1a"), rows("2a"), ["key"], "run")

    reopened = NOTES.open(Location(spark, tmp_path))
    reopened.recover()
    assert words(reopened.read()) == "1b 2a 2c"
    reopened.upsert(rows("1b"), rows("3b"), ["key"], "later")
    reopened.recover()
    assert words(reopened.read()) == "2a 2c 3b"


def test_intermediate_results_stay_in_shared_folder_until_scope_exits(spark, rows):
    with scratch_scope(spark):
        materialized_df = materialize(rows("1a"))
        paths = [
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        ]
        assert words(materialized_df) == "1a"
        assert all(
            path.is_relative_to(shared_folder(spark).path.removeprefix("file:"))
            for path in paths
        )
    assert paths and not any(path.exists() for path in paths)


def test_materialized_result_survives_cleanup_of_intermediate_files(spark, rows):
    intermediate_paths = []

    def compute():
        intermediate_df = materialize(rows("1a 2b"))
        intermediate_paths.extend(
            Path(uri.removeprefix("file:")) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("key = 'b'")

    assert words(materialize_result(spark, compute)) == "2b"
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)
