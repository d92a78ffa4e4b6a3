"""Tests for the command-line interface."""

import pytest

from playtrail import cli
from playtrail.jobs import JOBS
from tests.comparing import values
from tests.telemetry import at, day, play, social, write_tables

SECOND_FEED_ONLY = """
[[source]]
feed = 1
table = "play_feed_2"
floor = 2022-04-02
columns = { global_user_id = "anonymous_user_id" }
"""


@pytest.fixture
def playtrail(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(command.split())


def test_list_prints_every_job_with_description(playtrail, capsys):
    playtrail("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_marts_catch_up_processes_date_range(spark, playtrail, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        social_feed=[social(at(day_of_month), "u") for day_of_month in (1, 2, 3, 4)],
    )
    playtrail(
        f"marts catch-up --days {day(2)}..{day(3)} --data-dir {data_dir} --warehouse-dir {tmp_path}"
    )
    stored_df = spark.read.parquet(str(tmp_path / "social_instances"))
    assert values(stored_df, "date") == [(day(1),), (day(2),), (day(3),)]


def test_run_reads_sources_config_and_writes_output(spark, playtrail, tmp_path):
    rows = [
        play(at(day_of_month), anonymous_user_id=f"a{day_of_month}")
        for day_of_month in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "raw", play_feed_1=rows, play_feed_2=rows)
    sources_path = tmp_path / "sources.toml"
    output_dir = tmp_path / "result"
    sources_path.write_text(SECOND_FEED_ONLY)
    playtrail(
        f"run session_properties_rebound_feed --data-dir {data_dir} --sources {sources_path} --output {output_dir}"
    )
    assert values(spark.read.parquet(str(output_dir)), "first_global_user_id") == [
        ("a2",)
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("marts daily --data-dir raw --warehouse-dir marts", "--days goes with"),
        (
            "marts daily --days 2022-04-02..2022-04-01 --data-dir raw --warehouse-dir marts",
            "--days",
        ),
        (
            "run session_funnel --data-dir raw --days 2022-04-01",
            "session_funnel takes no --days",
        ),
        (
            "run marts_backfill --data-dir raw --warehouse-dir marts",
            "marts_backfill needs --days",
        ),
        ("run session_funnel --data-dir raw --sources missing.toml", "missing.toml"),
    ],
)
def test_invalid_options_exit_with_error_message(playtrail, capsys, command, complaint):
    with pytest.raises(SystemExit):
        playtrail(command)
    assert complaint in capsys.readouterr().err
