"""Test runs against a persistent warehouse: reruns, failure handling and preservation of unaffected data."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtrail.jobs import JOBS
from playtrail.marts.players import PLAYER_VERSIONS
from playtrail.marts.warehouse import Warehouse
from playtrail.plans import merges
from playtrail.plans.chain import RunMode, run_marts
from playtrail.plans.merges import (
    session_creators_stable,
    session_properties_upsert,
    user_properties_daily,
)
from playtrail.plans.repairs import marts_backfill
from playtrail.plans.steps import (
    CREATORS_STEP,
    INSTANCES_STEP,
    INTERACTIONS_STEP,
    METRICS_STEP,
    PROPERTIES_STEP,
    Run,
    run_chain,
)
from playtrail.quality.feeds import feed_validation
from playtrail.sources.schemas import FEEDS, PLAY_FEEDS, RAW_TABLES, SchemaMismatch
from playtrail.storage.tables import MissingTable
from tests.comparing import assert_matches_sql, values
from tests.telemetry import at, day, label, play, social, write_tables

pytestmark = pytest.mark.slow

MART_REPORTS = (
    "session_funnel",
    "cohort_retention",
    "campaign_rollup",
    "social_recruits",
    "top_creators",
)

# Maps each job that accepts run days to the table it maintains.
DAILY_JOBS = {
    "session_interactions_daily": "session_interactions",
    "campaign_metrics_daily": "campaign_metrics",
    "session_creators_stable": "session_creators_stable",
    "retention_daily_run": "cohort_retention_merged",
    "staging_daily_run": "events_enriched",
    "play_events_staged": "play_events",
    "events_enriched": "events_enriched",
    "feed_validation": "validated",
}


def data_files(directory, pattern="**"):
    return set(Path(directory).glob(f"{pattern}/*.parquet"))


@pytest.fixture
def small_dir(tmp_path):
    """User 1 is acquired by an ad and opens a session, which user 2 visits on the same day and user 3 on the next."""
    return write_tables(
        tmp_path / "raw",
        play_feed_1=[play(at(1))],
        social_feed=[
            social(at(1, "08:00"), "1"),
            social(at(1), "2"),
            social(at(2), "3"),
        ],
        acquisition_labels=[label("1")],
    )


@pytest.fixture(scope="module")
def from_stored_marts(ahead, spark, messy_dir, tmp_path_factory):
    warehouse_dir = run_marts(
        spark, messy_dir, str(tmp_path_factory.mktemp("marts")), RunMode.FULL
    ).location.path
    return ahead(
        "test_reports_read_the_same_from_stored_marts",
        lambda name: assert_matches_sql(
            JOBS[name](spark, messy_dir, warehouse_dir), name, messy_dir
        ),
    )


@pytest.mark.parametrize("name", MART_REPORTS)
def test_reports_read_the_same_from_stored_marts(from_stored_marts, name):
    from_stored_marts[name].result()


def test_completed_day_is_skipped_unless_redo_is_set(spark, small_dir, tmp_path):
    warehouse_dir = str(tmp_path / "marts")
    run_marts(spark, small_dir, warehouse_dir, RunMode.DAILY, [day(1), day(2)])
    files_before = data_files(warehouse_dir)
    write_tables(Path(small_dir), social_feed=[social(at(2, "09:00"), "4")])

    run_marts(spark, small_dir, warehouse_dir, RunMode.DAILY, [day(2)])
    assert data_files(warehouse_dir) == files_before

    warehouse = run_marts(
        spark, small_dir, warehouse_dir, RunMode.DAILY, [day(2)], redo=True
    )
    assert values(warehouse.creators(), "date", "user_id") == [
        (day(1), "1"),
        (day(2), "4"),
    ]
    assert values(
        warehouse.table(METRICS_STEP.spec).read([day(2)]), "total_social_retarget"
    ) == [(2,)]


@pytest.mark.parametrize("catch_up_first", [False, True])
def test_overlapping_runs_apply_each_day_once(
    spark, small_dir, tmp_path, catch_up_first
):
    late_event = social(at(1, "13:00"), "6", date=day(3))
    write_tables(
        Path(small_dir),
        social_feed=[social(at(3, "08:00"), "4"), social(at(3), "5"), late_event],
    )
    runs = [(RunMode.DAILY, [day(3)]), (RunMode.CATCH_UP, [day(3), day(4)])]
    for mode, days in [
        (RunMode.DAILY, [day(2)]),
        *(reversed(runs) if catch_up_first else runs),
        (RunMode.DAILY, [day(1)]),
    ]:
        warehouse = run_marts(spark, small_dir, str(tmp_path), mode, days)
    assert values(warehouse.creators(), "user_id") == [("1",), ("4",)]
    assert values(warehouse.all_instances(), "user_id") == [
        (user,) for user in "123456"
    ]
    if catch_up_first:
        with pytest.raises(ValueError, match=f"{day(3)} belongs to run"):
            run_marts(
                spark, small_dir, str(tmp_path), RunMode.DAILY, [day(3)], redo=True
            )


def test_run_overlapping_an_incomplete_run_is_rejected(spark, small_dir):
    warehouse = Warehouse(spark, small_dir)
    INSTANCES_STEP.apply(warehouse, Run([day(1)]))
    with pytest.raises(ZeroDivisionError):
        replace(INSTANCES_STEP, update=lambda *_: 1 / 0).apply(
            warehouse, Run([day(2), day(3)])
        )
    with pytest.raises(ValueError, match="start that one again"):
        INSTANCES_STEP.apply(warehouse, Run([day(3)]))


@pytest.mark.parametrize("name", ["mart_integrity_checks", "incremental_drift_audit"])
def test_audit_error_lists_missing_marts(spark, small_dir, tmp_path, name):
    INSTANCES_STEP.rebuild(Warehouse(spark, small_dir, str(tmp_path)))
    with pytest.raises(
        MissingTable, match="lacks session_properties, session_creators"
    ):
        JOBS[name](spark, small_dir, str(tmp_path))


@pytest.fixture(scope="module")
def without_old_feed_days(ahead, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by_date")
    unpartitioned_dir = write_tables(
        root / "flat",
        **{
            feed: [play(at(1)), play(at(2), user_id=2, play_session_id="p2")]
            for feed in PLAY_FEEDS
            if feed != "play_feed_5"
        },
        play_feed_5=[play(at(1), user_id="1")],
        social_feed=[
            social(at(1), "1"),
            social(at(2), "3"),
            social(at(2), "1", social_session_id="s2"),
        ],
        acquisition_labels=[label("1")],
    )

    def check_job(name):
        raw_dir = root / name / "raw"
        warehouse_dir = root / name / "warehouse"
        for table in RAW_TABLES:
            arrow_table = pq.read_table(f"{unpartitioned_dir}/{table}.parquet")
            pq.write_to_dataset(
                arrow_table,
                raw_dir / f"{table}.parquet",
                ["date"] if table in FEEDS else None,
            )
        JOBS[name](spark, str(raw_dir), str(warehouse_dir), [day(1)])
        for file in data_files(raw_dir, f"*/date={day(1)}"):
            file.write_text("made-up damage")
        files_before = data_files(warehouse_dir, f"{DAILY_JOBS[name]}/**/*={day(1)}/**")
        JOBS[name](spark, str(raw_dir), str(warehouse_dir), [day(2)]).collect()
        assert files_before <= data_files(warehouse_dir) or name in (
            "session_interactions_daily",
            "retention_daily_run",
        )
        return data_files(warehouse_dir, f"{DAILY_JOBS[name]}/**/*={day(2)}/**")

    return ahead("test_a_daily_job_reads_no_earlier_feed_day", check_job)


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_a_daily_job_reads_no_earlier_feed_day(without_old_feed_days, name):
    assert without_old_feed_days[name].result()


def test_first_daily_run_ignores_later_rows_in_stored_marts(spark, small_dir, tmp_path):
    JOBS["session_creators_full"](spark, small_dir, str(tmp_path))
    interactions_df = JOBS["session_interactions_daily"](
        spark, small_dir, str(tmp_path), [day(1)]
    )
    assert values(interactions_df, "date_interaction") == [(day(1),)]


def test_lookback_window_includes_row_arriving_three_days_late(spark, small_dir):
    write_tables(
        Path(small_dir),
        social_feed=[social(at(1), "4", date=day(5)), social(at(2), "5", date=day(5))],
    )
    metrics_df = JOBS["marts_lookback_run"](spark, small_dir, days=[day(4), day(5)])
    assert values(metrics_df, "date_interaction", "total_social_retarget") == [
        (day(1), 1),
        (day(2), 2),
    ]


def test_daily_merge_writes_only_changed_players(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merges, "COMPACTION_DAYS", 1)
    plays = [
        play(at(1), user_id=user, play_session_id=f"p{user}") for user in range(50)
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        play_feed_1=[*plays, *(play(at(n), play_session_id=f"q{n}") for n in (2, 3))],
    )
    players_df = user_properties_daily(
        spark, data_dir, str(tmp_path), [day(1), day(2), day(3)]
    )
    assert values(players_df, "sessions") == [*[(1,)] * 49, (3,)]
    versions_df = (
        Warehouse(spark, data_dir, str(tmp_path)).table(PLAYER_VERSIONS).read()
    )
    daily_counts = values(
        versions_df.groupBy("changed_on").count(), "changed_on", "count"
    )
    assert daily_counts == [(None, 49), (day(2), 1), (day(3), 1)]


def test_retention_reads_stored_player_tables_instead_of_feeds(
    spark, small_dir, tmp_path
):
    JOBS["retention_daily_run"](spark, small_dir, str(tmp_path), [day(1)])

    def get_input_tables():
        files = JOBS["retention_curve_fit"](
            spark, small_dir, str(tmp_path)
        ).inputFiles()
        return {file.partition(f"{tmp_path}/")[2].partition("/")[0] for file in files}

    assert get_input_tables() == {"user_properties_versions", "player_days"}
    JOBS["user_properties_full"](spark, small_dir, str(tmp_path))
    assert get_input_tables() == {"user_properties", "player_days"}


def test_daily_retention_handles_late_rows_and_empty_days_without_reading_old_activity(
    spark, tmp_path
):
    old_time = datetime(2022, 1, 5, tzinfo=UTC)
    rows = [
        play(old_time, user_id=7, play_session_id="old"),
        play(at(1)),
        play(at(1), user_id=3, play_session_id="p3"),
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        play_feed_1=[*rows, play(at(1, "08:00"), user_id=2, date=day(3))],
    )
    JOBS["retention_daily_run"](spark, data_dir, str(tmp_path), [day(1)])
    for file in data_files(tmp_path, f"player_days/date={old_time.date()}"):
        file.write_text("made-up damage")
    retention_df = JOBS["retention_daily_run"](
        spark, data_dir, str(tmp_path), [day(2), day(3)]
    )
    april_rows = values(
        retention_df.filter("month(acquisition_date) = 4"),
        "acquisition_date",
        "age",
        "cohort_size",
        "changed_on",
    )
    assert april_rows == [
        *((day(1), age, 1, day(3)) for age in range(3)),
        (day(3), 0, 1, day(3)),
    ]


def test_erasure_deletes_user_rows_masks_creator_and_preserves_other_partitions(
    spark, small_dir, tmp_path
):
    run_marts(spark, small_dir, str(tmp_path / "marts"), RunMode.FULL)
    unaffected_files = data_files(
        tmp_path / "marts", f"social_instances/date={day(2)}/**"
    )

    def run_erasure():
        report_df = JOBS["marts_user_erasure"](
            spark, small_dir, str(tmp_path / "marts"), cut_off=day(2)
        )
        return values(
            report_df,
            "mart",
            "day",
            "rows_before",
            "rows_after",
            "rows_deleted",
            "rows_masked",
        )

    assert run_erasure() == [
        ("campaign_metrics", day(1), 1, 1, 0, 1),
        ("campaign_metrics", day(2), 1, 1, 0, 1),
        ("session_creators", day(1), 1, 0, 1, 0),
        ("session_interactions", day(1), 1, 0, 1, 0),
        ("session_interactions", day(2), 1, 1, 0, 1),
        ("session_properties", day(1), 1, 0, 1, 0),
        ("social_instances", day(1), 2, 0, 2, 0),
        ("social_instances", day(2), 1, 1, 0, 0),
    ]
    files_after = data_files(tmp_path / "marts")
    rows = [
        row for file in files_after for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {
        row.get(column)
        for row in rows
        for column in ("user_id", "first_user_id", "session_creator")
    } == {None, "3"}
    assert all(row[-2:] == (0, 0) for row in run_erasure())
    assert unaffected_files and unaffected_files <= files_after == data_files(
        tmp_path / "marts"
    )


def test_downstream_step_is_skipped_after_upstream_failure(spark, small_dir):
    def fail(_):
        raise OSError("the feed is unreadable")

    warehouse = Warehouse(spark, small_dir)
    with pytest.raises(OSError):
        run_chain(
            warehouse,
            Run([day(1)]),
            [
                [PROPERTIES_STEP, replace(INSTANCES_STEP, all_rows=fail)],
                [CREATORS_STEP],
            ],
        )
    assert [
        warehouse.table(step.spec).is_built()
        for step in (PROPERTIES_STEP, INSTANCES_STEP, CREATORS_STEP)
    ] == [True, False, False]


def test_dev_build_writes_only_to_dev_directory(spark, small_dir, tmp_path):
    warehouse = run_marts(
        spark, small_dir, str(tmp_path / "marts"), RunMode.DEV, [day(2)]
    )
    assert [path.name for path in (tmp_path / "marts").iterdir()] == ["dev"]
    assert values(warehouse.creators(), "user_id") == [("3",)]


def test_backfill_rewrites_only_requested_days(spark, small_dir, tmp_path):
    warehouse_dir = str(tmp_path / "marts")
    run_marts(spark, small_dir, warehouse_dir, RunMode.FULL)
    unaffected_files = data_files(warehouse_dir, f"*/*={day(2)}/**")
    write_tables(
        Path(small_dir), social_feed=[social(at(1, "07:00"), "9", date=day(5))]
    )

    report_df = marts_backfill(spark, small_dir, warehouse_dir, [day(1)])
    assert values(
        report_df, "mart", "rows_before", "rows_after", "rows_removed", "rows_added"
    ) == [
        ("campaign_metrics", 1, 0, 1, 0),
        ("session_interactions", 1, 2, 1, 2),
        ("social_instances", 2, 3, 0, 1),
    ]
    warehouse = Warehouse(spark, small_dir, warehouse_dir)
    assert values(
        warehouse.table(INTERACTIONS_STEP.spec).read(),
        "date_interaction",
        "session_creator",
    ) == [
        (day(1), "9"),
        (day(1), "9"),
        (day(2), "1"),
    ]
    assert values(warehouse.table(METRICS_STEP.spec).read(), "date_interaction") == [
        (day(2),)
    ]
    assert (
        unaffected_files
        and data_files(warehouse_dir, f"*/*={day(2)}/**") == unaffected_files
    )


def test_late_arriving_row_reassigns_session_to_another_player(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        play_feed_1=[play(at(1)), play(at(1, "08:00"), user_id=2, date=day(2))],
    )
    players_df = user_properties_daily(spark, data_dir, days=[day(1), day(2), day(2)])
    assert values(players_df, "user_id", "acquisition_date", "changed_on") == [
        ("2", day(2), day(2))
    ]


@pytest.mark.parametrize("job", [session_properties_upsert, session_creators_stable])
def test_merge_rejects_gap_in_run_days(spark, small_dir, job):
    with pytest.raises(ValueError, match=f"would lack the rows of {day(2)}"):
        job(spark, small_dir, days=[day(1), day(3)])


def test_player_merge_includes_sessions_upserted_separately(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        play_feed_1=[play(at(1)), play(at(2), user_id=2, play_session_id="p2")],
    )
    user_properties_daily(spark, data_dir, str(tmp_path), [day(1)])
    session_properties_upsert(spark, data_dir, str(tmp_path), [day(2)])
    assert values(
        user_properties_daily(spark, data_dir, str(tmp_path), [day(3)]), "user_id"
    ) == [("1",), ("2",)]


def test_latest_properties_raises_when_table_is_missing(spark, small_dir):
    with pytest.raises(RuntimeError, match="being rebuilt"):
        Warehouse(spark, small_dir).latest_properties()


def test_validation_quarantines_invalid_rows_intact(spark, tmp_path):
    rows = [
        social(at(9), "fine"),
        social(at(1), "late", date=day(9)),
        social(None, "untimed", date=day(9)),
    ]
    feed_validation(
        spark, write_tables(tmp_path / "raw", social_feed=rows), str(tmp_path)
    )
    assert values(
        spark.read.parquet(str(tmp_path / "validated/social_feed")),
        "verdict",
        "status",
        "user_id",
    ) == [
        ("accepted", "ok", "fine"),
        ("quarantine", "no_time", "untimed"),
        ("quarantine", "too_late", "late"),
    ]


def test_validation_rejects_feed_with_undeclared_column(spark, small_dir, tmp_path):
    pq.write_table(
        pa.table({"surprise": [1]}), f"{small_dir}/play_feed_4.parquet/extra.parquet"
    )
    with pytest.raises(SchemaMismatch, match="surprise"):
        feed_validation(spark, small_dir, str(tmp_path))
    assert not (tmp_path / "validated").exists()
