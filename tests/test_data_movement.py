"""Tests for shuffle behaviour and per-task row counts in large writes."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrail.jobs import JOBS
from playtrail.marts.events import enrich
from playtrail.operators import bloom
from playtrail.operators.counts import compare_rows
from playtrail.plans import staging
from playtrail.sources.schemas import parse_schema
from playtrail.storage.locations import Location
from playtrail.storage.splits import small_splits
from playtrail.storage.tables import TableSpec
from tests.comparing import values
from tests.telemetry import at, day, play, write_tables

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
NUMBERS = TableSpec(
    "numbers", parse_schema("day date, key bigint"), day="day", indexed_by=("key",)
)


def numbers(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        f"DATE '{day(1)}' AS day", "id AS key"
    )


def column_values_per_file(table_dir, column):
    """Return the values of ``column`` for each data file in a table, preserving row order within each file."""
    return [
        pq.ParquetFile(file).read()[column].to_pylist()
        for file in Path(table_dir).glob("*=*/**/*.parquet")
    ]


def test_ingest_shuffles_only_redelivered_messages(spark, tmp_path):
    def make_messages(builds, **columns):
        return [
            play(at(1) + timedelta(seconds=build), app_build=build, **columns)
            for build in builds
        ]

    for batch in (
        make_messages([*range(100), 0]),
        make_messages([*range(100, 200), 1, 100], date=day(2)),
    ):
        stored_df = JOBS["stream_feed_ingest"](
            spark, write_tables(tmp_path / "raw", play_feed_1=batch), str(tmp_path)
        )
    assert values(stored_df, "app_build") == [(build,) for build in range(200)]
    builds_per_file = column_values_per_file(
        tmp_path / "live_play_messages", "app_build"
    )
    assert sorted(builds_per_file) == [
        [0],
        list(range(1, 100)),
        [100],
        list(range(101, 200)),
    ]


@pytest.mark.parametrize("keys_per_filter", [1000, 20, 1])
def test_bloom_split_does_not_drop_or_duplicate_rows(
    shuffling_spark, monkeypatch, keys_per_filter
):
    monkeypatch.setattr(bloom, "_KEYS_PER_FILTER", keys_per_filter)
    monkeypatch.setattr(bloom, "_WORDS", 2)
    df = shuffling_spark.range(400).selectExpr("nullif(id % 200, 0) AS key")
    match_condition = "key IS NULL OR key < 30"
    candidates_df, unmatched_df = bloom.bloom_split(
        df, df.filter(match_condition), ["key"]
    )
    assert values(candidates_df.union(unmatched_df), "key") == values(df, "key")
    assert unmatched_df.filter(match_condition).isEmpty()


@pytest.mark.parametrize(("own", "inside"), [("1g", str(16 * 2**20)), ("1m", "1m")])
def test_split_size_is_never_increased_and_is_restored_on_error(spark, own, inside):
    session = spark.newSession()
    session.conf.set(SPLIT_SETTING, own)
    with pytest.raises(ZeroDivisionError), small_splits(session):
        with small_splits(session):
            pass
        assert session.conf.get(SPLIT_SETTING) == inside
        raise ZeroDivisionError
    assert session.conf.get(SPLIT_SETTING) == own


def test_upsert_copies_unchanged_partition_rows_without_shuffle(
    shuffling_spark, tmp_path
):
    table = NUMBERS.open(Location(shuffling_spark, tmp_path))
    table.overwrite(numbers(shuffling_spark, 0, 100))
    table.upsert(
        numbers(shuffling_spark, 0, 2),
        numbers(shuffling_spark, 500, 501),
        ["key"],
        "run",
    )
    assert sorted(column_values_per_file(table.location.path, "key")) == [
        list(range(2, 100)),
        [500],
    ]


def test_merged_session_is_counted_once_when_late_data_changes_first_channel(
    shuffling_spark, tmp_path
):
    late_rows = [
        play(at(1, "08:00"), channel=None, date=day(2)),
        play(at(2), channel=""),
    ]
    data_dir = write_tables(
        tmp_path, play_feed_1=[play(at(1)), play(at(1), channel="web"), *late_rows]
    )
    users_df = JOBS["user_properties_daily"](
        shuffling_spark, data_dir, days=[day(1), day(2)]
    )
    assert values(users_df, "sessions", "first_channel", "changed_on") == [
        (1, None, day(2))
    ]


def test_lookup_filters_unmatched_keys_before_join(shuffling_spark, tmp_path, capsys):
    table = NUMBERS.open(Location(shuffling_spark, tmp_path))
    table.overwrite(numbers(shuffling_spark, 0, 100))
    matched_df = table.read_matching(numbers(shuffling_spark, 98, 102))
    matched_df.explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan.rpartition("Exchange")[2]
    assert values(matched_df, "key") == [(98,), (99,)]


def test_stored_ids_are_compressed(spark, tmp_path):
    table = TableSpec("ids", parse_schema("day date, id string"), day="day").open(
        Location(spark, tmp_path)
    )
    table.overwrite(numbers(spark, 0, 5000).selectExpr("day", "md5(string(key)) AS id"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 5000 * 20


def test_daily_enrichment_joins_only_active_sessions_and_writes_without_repartitioning(
    spark, tmp_path, monkeypatch
):
    session_counts = []

    def enrich_in_two_tasks(events_df, properties_df):
        session_counts.append(properties_df.count())
        return enrich(events_df, properties_df).repartitionByRange(2, "play_session_id")

    monkeypatch.setattr(staging, "enrich", enrich_in_two_tasks)
    play_rows = [play(at(1 + i // 50), play_session_id=f"p{i % 50}") for i in range(52)]
    data_dir = write_tables(tmp_path / "raw", play_feed_1=play_rows)
    stored_df = staging.staging_daily_run(
        spark, data_dir, str(tmp_path), [day(1), day(2)]
    )
    assert values(stored_df, "acquisition_date") == [(day(1),)] * 52
    assert session_counts == [50, 2]
    assert sorted(
        map(len, column_values_per_file(tmp_path / "events_enriched", "event"))
    ) == [1, 1, 25, 25]


def max_rows_per_task(spark, base_dir, job_name, table_name, files, days=None):
    """Run a job and return the maximum number of rows written by one task.

    The input is one day of ``files`` single-row files. Spark counts each file as 4 MB and plans input partitions
    as if running on a single core.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    for build in range(files):
        data_dir = write_tables(
            base_dir / "raw", play_feed_1=[play(at(1), app_build=build)]
        )
    JOBS[job_name](session, data_dir, str(base_dir))
    if days:
        JOBS[job_name](session, data_dir, str(base_dir), days)
    builds_per_file = column_values_per_file(base_dir / table_name, "app_build")
    assert sorted(build for builds in builds_per_file for build in builds) == list(
        range(files)
    )
    return max(map(len, builds_per_file))


def test_validation_limits_rows_sorted_per_task(spark, tmp_path):
    assert (
        max_rows_per_task(
            spark, tmp_path, "feed_validation", "validated/play_feed_1", files=12
        )
        == 4
    )


@pytest.mark.parametrize("days", [None, [day(1)]])
def test_staging_limits_rows_sorted_per_task(spark, tmp_path, days):
    assert (
        max_rows_per_task(
            spark, tmp_path, "play_events_staged", "play_events", files=12, days=days
        )
        == 4
    )


def test_compare_rows_with_few_duplicates_is_exact_and_skips_map_side_aggregation(
    spark, capsys
):
    left_df = numbers(spark, 0, 10).union(numbers(spark, 9, 10))
    diff_df = compare_rows(left_df, numbers(spark, 4, 12), "day", few_repeats=True)
    diff_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") <= 2
        and "Aggregate" not in plan.rpartition("Exchange")[2]
    )
    assert values(diff_df, "in_both", "only_left", "only_right") == [(6, 5, 2)]
