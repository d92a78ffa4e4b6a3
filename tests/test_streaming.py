"""Tests that streaming jobs match the batch results regardless of arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from playtrail.jobs import JOBS
from playtrail.plans.chain import RunMode, run_marts
from playtrail.sources.feeds import PURCHASE_EVENT
from playtrail.storage.tables import DayPartitionedTable, MissingTable
from playtrail.streaming.bursts import stream_social_bursts
from playtrail.streaming.counts import stream_campaign_reach
from playtrail.streaming.play import stream_feed_ingest
from playtrail.streaming.runner import CHECKPOINTS_FOLDER
from playtrail.streaming.social import stream_session_creators
from tests.comparing import assert_matches_sql, values
from tests.telemetry import at, day, label, messy_tables, play, social, write_tables

pytestmark = pytest.mark.slow

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def crash_once_per_table():
    """Fail the second micro-batch of the ``piecemeal`` streams once per table, after its rows are written."""
    original_finish = DayPartitionedTable._finish
    failed_paths = set()

    def finish_or_fail(table, run, **options):
        if (
            "piecemeal" in table.location.path
            and run == "batch_1"
            and table.location.path not in failed_paths
        ):
            failed_paths.add(table.location.path)
            raise OSError("made-up outage")
        original_finish(table, run, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DayPartitionedTable, "_finish", finish_or_fail)
        yield


@pytest.fixture(scope="module")
def piecemeal(
    ahead, shuffling_spark, messy_dir, tmp_path_factory, crash_once_per_table
):
    """Stream the feeds in three batches, with the lookup tables (marts and labels) fully loaded up front."""
    tables, root = messy_tables(), tmp_path_factory.mktemp("piecemeal")
    labels = tables.pop("acquisition_labels")
    run_marts(shuffling_spark, messy_dir, str(root / "marts"), RunMode.FULL)

    def check_job(name):
        raw_dir, warehouse_dir = root / name / "raw", root / name / "warehouse"
        write_tables(raw_dir, acquisition_labels=labels)
        shutil.copytree(root / "marts", warehouse_dir)
        outage_count = 0

        def run_with_retries():
            nonlocal outage_count
            while True:
                try:
                    return JOBS[name](shuffling_spark, str(raw_dir), str(warehouse_dir))
                except Exception as error:
                    if "made-up outage" not in str(error):
                        raise
                    outage_count += 1

        for batch_index in range(3):
            write_tables(
                raw_dir,
                **{table: rows[batch_index::3] for table, rows in tables.items()},
            )
            run_with_retries()
        # Delete the last batch's commit file so Spark replays a batch that the table already contains.
        for commit_file in warehouse_dir.glob(f"{CHECKPOINTS_FOLDER}/*/commits/*2*"):
            commit_file.unlink()
        assert_matches_sql(run_with_retries(), name, str(raw_dir))
        return outage_count

    return ahead("test_rows_in_random_order_with_outages", check_job)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rows_in_random_order_with_outages(piecemeal, name):
    assert piecemeal[name].result() > 0


@pytest.fixture(scope="module")
def without_old_days(ahead, spark, tmp_path_factory):
    """Corrupt all of an old day's Parquet files, so a batch of new sessions succeeds only if it prunes that day."""
    root = tmp_path_factory.mktemp("old_days")

    def make_batch(day_number):
        users = [f"{day_number}{user}" for user in range(3)]
        return {
            "play_feed_1": [
                play(
                    at(day_number),
                    PURCHASE_EVENT,
                    user_id=int(user),
                    play_session_id=user,
                )
                for user in users
            ],
            "social_feed": [
                social(at(day_number), user, social_session_id=f"s{day_number}")
                for user in users
            ],
        }

    labels = [label("10"), label("200")]
    write_tables(root / "whole", **make_batch(1))
    run_marts(
        spark,
        write_tables(root / "whole", **make_batch(20)),
        str(root / "marts"),
        RunMode.FULL,
    )

    def check_job(name):
        raw_dir = root / name / "raw"
        warehouse_dir = shutil.copytree(root / "marts", root / name / "warehouse")
        JOBS[name](
            spark,
            write_tables(raw_dir, acquisition_labels=labels, **make_batch(1)),
            str(warehouse_dir),
        )
        original_contents = {
            file: file.read_bytes()
            for file in warehouse_dir.glob(f"*/*={day(1)}/**/*.parquet")
        }
        for file in original_contents:
            file.write_text("made-up damage")
        JOBS[name](spark, write_tables(raw_dir, **make_batch(20)), str(warehouse_dir))
        for file, content in original_contents.items():
            file.write_bytes(content)
        return assert_matches_sql(
            JOBS[name](spark, str(raw_dir), str(warehouse_dir)), name, str(raw_dir)
        )

    return ahead("test_a_batch_reads_no_day_that_it_does_not_touch", check_job)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_a_batch_reads_no_day_that_it_does_not_touch(without_old_days, name):
    assert without_old_days[name].result() > 0


def test_campaign_reach_uses_initial_session_creators_snapshot(spark, tmp_path):
    def process_batch(*rows):
        data_dir = write_tables(tmp_path / "raw", social_feed=rows)
        run_marts(spark, data_dir, str(tmp_path), RunMode.FULL)
        return values(
            stream_campaign_reach(spark, data_dir, str(tmp_path)),
            "campaign_name",
            "users",
        )

    raw_dir = write_tables(
        tmp_path / "raw",
        acquisition_labels=[label("1", "spring"), label("2", "autumn")],
    )
    with pytest.raises(MissingTable, match="session_creators"):
        stream_campaign_reach(spark, raw_dir, str(tmp_path))
    assert process_batch(social(at(1, "09:00"), "2"), social(at(1), "3")) == [
        ("autumn", 1)
    ]
    assert process_batch(social(at(1, "08:00"), "1"), social(at(1), "4")) == [
        ("autumn", 3)
    ]


def test_late_event_merges_two_bursts_across_midnight(spark, tmp_path):
    def process_batch(*rows):
        bursts_df = stream_social_bursts(
            spark, write_tables(tmp_path / "raw", social_feed=rows), str(tmp_path)
        )
        return values(bursts_df, "start_time", "end_time", "users")

    assert (
        len(process_batch(social(at(1, "23:30"), "a"), social(at(2, "00:30"), "a")))
        == 2
    )
    assert process_batch(social(at(2, "00:00"), "b", date=day(9))) == [
        (at(1, "23:30"), at(2, "00:30"), 2)
    ]


def test_null_timestamp_event_reassigns_creator_to_next_earliest_user(spark, tmp_path):
    def process_batch(*rows):
        creators_df = stream_session_creators(
            spark, write_tables(tmp_path / "raw", social_feed=rows), str(tmp_path)
        )
        return values(creators_df, "user_id")

    assert process_batch(social(at(1), "first"), social(at(3), "second")) == [
        ("first",)
    ]
    assert process_batch(social(None, "first", date=day(1))) == [("second",)]


def test_stream_rejects_existing_table_with_missing_checkpoint(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", play_feed_1=[play(at(1))])
    stream_feed_ingest(spark, data_dir, str(tmp_path))
    Path(tmp_path, CHECKPOINTS_FOLDER).rename(tmp_path / "elsewhere")
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        stream_feed_ingest(spark, data_dir, str(tmp_path))


def test_stream_with_trigger_interval_ingests_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(tmp_path / "raw", play_feed_1=[play(at(1))])
    staging_dir = write_tables(
        tmp_path / "later", play_feed_1=[play(at(1), date=day(9)), play(at(2))]
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_feed_ingest, session, data_dir, str(tmp_path), "1 second"
        )
        while not (session.streams.active or stream_future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            try:
                query.processAllAvailable()
                for file in Path(staging_dir, "play_feed_1.parquet").iterdir():
                    file.rename(Path(data_dir, "play_feed_1.parquet", file.name))
                query.processAllAvailable()
            finally:
                query.stop()
    assert values(stream_future.result(), "time") == [(at(1),), (at(2),)]
