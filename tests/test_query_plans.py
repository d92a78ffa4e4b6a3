"""Check Spark query plans and file access for the optimizations that keep the marts efficient on large feeds."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrail.marts.metrics import campaign_metrics
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.properties import get_platform_acquisitions, session_properties
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.operators.joins import anti_join
from playtrail.sources.feeds import RawTables
from playtrail.sources.scope import Scope
from playtrail.storage.scratch import materialize
from tests.comparing import values
from tests.telemetry import at, day, social, write_tables


@pytest.fixture(scope="module")
def house(shuffling_spark, messy_dir):
    return Warehouse(shuffling_spark, messy_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_session_properties_use_one_shuffle_and_predicate_pushdown(house, plan_of):
    plan = plan_of(session_properties(house.play_events((day(28),))))
    assert plan_operators(plan).count(
        "Exchange"
    ) == 1 and "Window" not in plan_operators(plan)
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 5
    assert all(
        "EqualTo(date,2022-04-28)" in line and "StringStartsWith(event,ab)" in line
        for line in pushed_filters
    )


def test_players_scan_prunes_large_text_columns(house, plan_of):
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan_of(house.players())))
    assert (
        "play_session_id" in read_schemas
        and "_params" not in read_schemas
        and "web_url" not in read_schemas
    )


def test_creator_ranking_applies_window_group_limit_before_shuffle(house, plan_of):
    operators = plan_operators(plan_of(house.openers()))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_campaign_metrics_count_distinct_without_expand(house, plan_of):
    assert "Expand" not in plan_operators(
        plan_of(campaign_metrics(house.interactions(), house.labels()))
    )


def test_anti_join_does_not_require_broadcast(house, plan_of):
    events_df = house.play_events()
    assert "Broadcast" not in plan_of(anti_join(events_df, events_df, ["id"]))


def test_stored_sessions_are_bloom_filtered_before_grouping_by_player(house, plan_of):
    stored_df = materialize(session_properties(house.play_events()))
    operators = plan_operators(
        plan_of(
            bloom_prefilter(
                get_platform_acquisitions(stored_df), house.social_events(), PLAYER_KEY
            )
        )
    )
    assert "Exchange" in operators[operators.index("BroadcastHashJoin") :]


def test_feed_scan_prunes_partitions_outside_run_days(spark, tmp_path):
    unpartitioned_dir = write_tables(
        tmp_path / "flat", social_feed=[social(at(1), "old"), social(at(2), "new")]
    )
    pq.write_to_dataset(
        pq.read_table(f"{unpartitioned_dir}/social_feed.parquet"),
        tmp_path / "social_feed.parquet",
        ["date"],
    )
    # Add a deliberately corrupt file so that any read of this partition fails.
    Path(tmp_path, f"social_feed.parquet/date={day(1)}/broken.parquet").write_text(
        "not a Parquet file"
    )
    events_df = RawTables(spark, str(tmp_path)).social_events(Scope(days=(day(2),)))
    assert values(events_df, "date", "user_id") == [(day(2), "new")]
