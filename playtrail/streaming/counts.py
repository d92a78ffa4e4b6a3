"""Streaming jobs that maintain exact distinct counts.

Values that have already been counted (members) are stored in a table partitioned by their group's day, and only
new members increment the counts. Each batch reads only the partitions its rows belong to, however late they
arrive. No state is kept on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from playtrail.functions.dates import HOUR, bucket_start, time_bucket, utc_day
from playtrail.marts.creators import SESSION_CREATORS
from playtrail.marts.instances import (
    PARTICIPANT_KEY,
    SOCIAL_SESSION_KEY,
    filter_participation_events,
)
from playtrail.marts.interactions import filter_visitor_interactions
from playtrail.marts.metrics import ATTRIBUTION_KEY, claims
from playtrail.marts.players import filter_player_rows
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.sources.feeds import PURCHASE_EVENT, RawStreams
from playtrail.sources.schemas import parse_schema
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import DayPartitionedTable, TableSpec, distinct_days
from playtrail.streaming.runner import run_micro_batches

HOURLY_ACTIVITY = TableSpec(
    "live_hourly_activity",
    parse_schema(
        "hour_start timestamp, game string, sessions bigint, users bigint, purchases bigint, day date"
    ),
    day="day",
)
CAMPAIGN_REACH = TableSpec(
    "live_campaign_reach",
    parse_schema(
        "event_date date, game string, campaign_name string, users bigint, social_sessions bigint"
    ),
    day="event_date",
)
SESSION_WINDOWS = TableSpec(
    "live_session_windows",
    parse_schema(
        "window_start timestamp, game string, social_session_id string, users bigint, events bigint, day date"
    ),
    day="day",
)

# Snapshot of session creators and their attributed campaigns, used to compute campaign reach.
CAMPAIGN_HOSTS = TableSpec(
    "live_campaign_hosts",
    parse_schema(
        """date date, game string, social_session_id string, country_code string, session_creator string,
        campaign_name string"""
    ),
    day="date",
    indexed_by=SOCIAL_SESSION_KEY,
)

# Maps each counts table to the table that stores its already counted members.
_MEMBER_TABLES = {
    spec.name: TableSpec(
        f"{spec.name}_members",
        parse_schema(f"{spec.day} date, game string, measure string, {columns}"),
        day=spec.day,
        appendable=True,
    )
    for spec, columns in (
        (
            HOURLY_ACTIVITY,
            "hour_start timestamp, play_session_id string, user_id string, time timestamp",
        ),
        (CAMPAIGN_REACH, "campaign_name string, member string"),
        (
            SESSION_WINDOWS,
            "social_session_id string, step bigint, user_id string, time timestamp, event string",
        ),
    )
}

# Trending uses 24-hour windows that slide every six hours, with a minimum number of users per window.
WINDOW_SLIDE = 6 * HOUR
SLIDES_PER_WINDOW = 4
MIN_TRENDING_USERS = 3


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count distinct sessions, users and purchases per game and event-time hour."""

    def extract_members(events: DataFrame) -> DataFrame:
        # The 'uncounted' measure gives an hour a row even if its events contribute to no count.
        stack_expr = expr(f"""stack(
                3,
                IF(play_session_id IS NOT NULL, 'sessions', 'uncounted'), play_session_id, NULL, NULL,
                IF(user_id IS NOT NULL, 'users', NULL), NULL, user_id, NULL,
                IF(event = '{PURCHASE_EVENT}', 'purchases', NULL), play_session_id, user_id, time
            ) AS (measure, play_session_id, user_id, time)""")
        hour_start = bucket_start(time_bucket("time", HOUR), HOUR)
        hourly_events = events.withColumns(
            {"hour_start": hour_start, "day": utc_day("time")}
        )
        return hourly_events.select("day", "hour_start", "game", stack_expr).filter(
            "measure IS NOT NULL"
        )

    events = RawStreams(spark, data_dir).play_events().filter("time IS NOT NULL")
    stream = events.select("time", "game", "play_session_id", "user_id", "event")
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _maintain_distinct_counts(
        warehouse, HOURLY_ACTIVITY, stream, extract_members, interval
    ).drop("day")


def stream_campaign_reach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the users each campaign reaches through its acquired players' social sessions, per day and game.

    A persistent warehouse must already contain the session creators table. The first run snapshots the creators
    with their campaigns and later runs reuse that snapshot, so counts never mix two sets of creators. To pick up
    newer creators, use a new warehouse.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    hosts = warehouse.table(CAMPAIGN_HOSTS)
    join_keys = [*SOCIAL_SESSION_KEY, "country_code"]
    if warehouse.table(_MEMBER_TABLES[CAMPAIGN_REACH.name]).is_built():
        hosts.require_built()
    elif not hosts.is_built():
        if warehouse_dir is not None:
            warehouse.table(SESSION_CREATORS).require_built()
        creators = warehouse.openers().selectExpr(
            "date", *join_keys, "user_id AS session_creator"
        )
        hosts.overwrite(
            skew_join(
                creators, claims(warehouse.labels(), ["campaign_name"]), ATTRIBUTION_KEY
            )
        )

    def extract_members(events: DataFrame) -> DataFrame:
        visits = materialize(events.distinct())
        interactions = filter_visitor_interactions(
            skew_join(visits, hosts.read(hosts.days_holding(visits)), join_keys)
        )
        stack_expr = "stack(2, 'users', user_id, 'social_sessions', social_session_id) AS (measure, member)"
        return interactions.selectExpr(
            "event_date", "game", "campaign_name", stack_expr
        )

    events = filter_participation_events(
        RawStreams(spark, data_dir).social_events()
    ).filter("time IS NOT NULL")
    stream = events.select(utc_day("time").alias("event_date"), *join_keys, "user_id")
    return _maintain_distinct_counts(
        warehouse, CAMPAIGN_REACH, stream, extract_members, interval
    )


def stream_trending_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Find social sessions with at least three users in a 24-hour window that slides every six hours.

    Windows with fewer users are also stored, since late events may push them over the threshold.
    """
    window_start = bucket_start(col("step"), WINDOW_SLIDE)

    def extract_members(events: DataFrame) -> DataFrame:
        # Users are deduplicated per window. A new event is new to all of its windows at once, so
        # it is stored only under the latest one.
        user_exprs = ", ".join(
            f"'users', step - {offset}, NULL, NULL"
            for offset in range(SLIDES_PER_WINDOW)
        )
        stack_expr = (
            f"stack({SLIDES_PER_WINDOW + 1}, 'events', step, time, event, {user_exprs})"
        )
        return (
            events.withColumn("step", time_bucket("time", WINDOW_SLIDE))
            .selectExpr(
                *PARTICIPANT_KEY, f"{stack_expr} AS (measure, step, time, event)"
            )
            .withColumn("day", utc_day(window_start))
        )

    def assign_windows(members: DataFrame) -> DataFrame:
        steps = expr(
            f"sequence(step - IF(measure = 'events', {SLIDES_PER_WINDOW - 1}, 0), step)"
        )
        windows = members.withColumn("step", explode(steps))
        return windows.withColumns(
            {"window_start": window_start, "day": utc_day(window_start)}
        )

    events = filter_player_rows(
        filter_participation_events(RawStreams(spark, data_dir).social_events())
    )
    stream = events.filter("time IS NOT NULL").select(*PARTICIPANT_KEY, "time", "event")
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    windows = _maintain_distinct_counts(
        warehouse, SESSION_WINDOWS, stream, extract_members, interval, assign_windows
    )
    return windows.filter(col("users") >= MIN_TRENDING_USERS).drop("day")


def _maintain_distinct_counts(
    warehouse: Warehouse,
    spec: TableSpec,
    stream: DataFrame,
    extract_members: Callable[[DataFrame], DataFrame],
    interval: str | None,
    assign_groups: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Deduplicate each batch against the stored members and count the new ones in groups from ``assign_groups``."""
    counts_table = warehouse.table(spec)
    members_table = warehouse.table(_MEMBER_TABLES[spec.name])

    def update_counts(events: DataFrame, run_id: str) -> None:
        members_table.append_unseen(
            extract_members(events).select(*members_table.spec.schema), run_id
        )
        _increment_counts(
            counts_table, assign_groups(members_table.read_added(run_id)), run_id
        )

    return run_micro_batches(
        counts_table, stream, update_counts, interval, [members_table]
    )


def _increment_counts(
    table: DayPartitionedTable, new_members: DataFrame, run_id: str
) -> None:
    """Increment the column named by each member's ``measure``, grouping by all non-count columns."""
    measures = [name for name, dtype in table.spec.schema.items() if dtype == "bigint"]
    keys = [name for name in table.spec.schema if name not in measures]
    counts = new_members.groupBy(*keys).agg(
        *(expr(f"count_if(measure = '{name}') AS {name}") for name in measures)
    )
    if not table.is_built():
        table.overwrite(counts, run_id)
        return
    increments = materialize(counts)
    existing_counts = table.read(distinct_days(increments, table.spec.day))
    totals = (
        increments.unionByName(existing_counts)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    table.upsert(existing_counts, totals, keys, run_id)
