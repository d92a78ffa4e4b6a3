"""Daily jobs that avoid drift by merging each day's feed rows into the stored tables.

They accept ``days`` like the jobs in :mod:`playtrail.plans.daily`, but raise an error if a day is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnull, lit

from playtrail.concurrency import run_concurrently
from playtrail.marts.arrivals import (
    INSTANCES_BY_ARRIVAL,
    OPENERS_BY_ARRIVAL,
    get_instances_by_arrival,
    get_openers_by_arrival,
    with_merged_details,
)
from playtrail.marts.creators import SESSION_CREATORS, openers
from playtrail.marts.instances import (
    SOCIAL_SESSION_KEY,
    social_instances,
    filter_plausible_dates,
)
from playtrail.marts.merged_sessions import (
    MERGE_STATE_SCHEMA,
    MERGED_SESSIONS,
    filter_first_channel_rows,
    build_mergeable_properties,
    compute_session_upserts,
)
from playtrail.marts.players import (
    COHORT_KEY,
    COHORT_AGES,
    COHORT_RETENTION,
    PLAYER_KEY,
    PLAYER_DAYS,
    PLAYER_VERSIONS,
    USER_PROPERTIES,
    get_current_players,
    player_days,
    get_player_sessions,
    compute_cohort_retention,
    user_properties,
)
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.operators.counts import compare_rows
from playtrail.operators.joins import semi_join, anti_join
from playtrail.plans.calendar import DEFAULT_DAYS
from playtrail.plans.steps import Run, Step, run_each_day
from playtrail.sources.schemas import parse_schema
from playtrail.sources.scope import day_range, on_days
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import TableSpec, distinct_days

STABLE_CREATORS = replace(
    SESSION_CREATORS, name="session_creators_stable", indexed_by=SOCIAL_SESSION_KEY
)
MERGED_RETENTION = replace(
    COHORT_RETENTION,
    name="cohort_retention_merged",
    schema={**COHORT_RETENTION.schema, "changed_on": "date"},
)

# Change log of the players whose sessions a run updated, covering each session's old and new player.
AFFECTED_PLAYERS = TableSpec(
    "touched_players",
    parse_schema("run_day date, user_id string, game string"),
    day="run_day",
    appendable=True,
)

# Interval in days between compactions, which drop superseded versions of the user properties.
COMPACTION_DAYS = 30


def session_properties_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Upsert session properties from each day's events so that the table matches a full build.

    ``refreshed_on`` is the last day an event arrived for the session, or null if none has arrived since the
    table was built.
    """
    merged_sessions = run_each_day(
        Warehouse(spark, data_dir, warehouse_dir), days, [[SESSIONS_STEP]]
    )
    return merged_sessions.drop(*MERGE_STATE_SCHEMA)


def user_properties_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Recompute user properties for players whose sessions changed each day, so that they match a full build.

    A run writes one new version per changed player and nothing for the others. A late-arriving row can reassign a
    session to another player, so a version may also be a tombstone. ``changed_on`` is the version date.
    """
    return get_current_players(
        run_each_day(
            Warehouse(spark, data_dir, warehouse_dir),
            days,
            [[SESSIONS_STEP], [_PLAYERS_STEP]],
        )
    )


def retention_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Update cohort retention from the stored user properties and daily player activity to match a full build.

    ``changed_on`` is the day the row was inserted or its counts last changed.
    """
    chain = [[SESSIONS_STEP, _PLAYER_DAYS_STEP], [_PLAYERS_STEP], [_RETENTION_STEP]]
    return run_each_day(Warehouse(spark, data_dir, warehouse_dir), days, chain)


def session_creators_stable(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Append creators only for social sessions that have none, so later runs never add more to a session."""
    return run_each_day(
        Warehouse(spark, data_dir, warehouse_dir),
        days,
        [[SESSIONS_STEP], [_CREATORS_STEP]],
    )


def _with_null_date(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, lit(None).cast("date"))


def _build_all_sessions(house: Warehouse) -> DataFrame:
    return _with_null_date(
        build_mergeable_properties(house.play_events()), "refreshed_on"
    )


def _merge_sessions(house: Warehouse, run: Run) -> None:
    table = house.table(MERGED_SESSIONS)
    stale_rows, updated_rows = compute_session_upserts(
        table, house.play_events(run.days)
    )
    updated_rows = updated_rows.withColumn("refreshed_on", lit(run.last_day))
    affected_players = get_player_sessions(stale_rows.unionByName(updated_rows)).select(
        *PLAYER_KEY, lit(run.last_day).alias("run_day")
    )
    run_concurrently(
        house.spark,
        lambda: house.table(AFFECTED_PLAYERS).append(
            affected_players.distinct(), run.name, days=[run.last_day]
        ),
        lambda: table.upsert(stale_rows, updated_rows, ["play_session_id"], run.name),
    )


def _compute_user_properties(
    house: Warehouse, player_keys: DataFrame | None = None
) -> DataFrame:
    """Compute user properties from the merged sessions, optionally restricted to ``player_keys``."""
    player_sessions = get_player_sessions(
        house.table(MERGED_SESSIONS).read().filter("play_session_id IS NOT NULL")
    )
    if player_keys is None:
        return user_properties(filter_first_channel_rows(player_sessions))
    # Aggregate to one row per player before the exact join, so that highly active players cannot skew it.
    players = user_properties(
        filter_first_channel_rows(
            bloom_prefilter(player_sessions, player_keys, PLAYER_KEY)
        )
    )
    return players.join(player_keys.select(*PLAYER_KEY).distinct(), list(PLAYER_KEY))


def _build_all_players(house: Warehouse) -> DataFrame:
    return _with_null_date(_compute_user_properties(house), "changed_on").withColumn(
        "is_deleted", lit(False)
    )


def _merge_players(house: Warehouse, run: Run) -> None:
    table = house.table(PLAYER_VERSIONS)
    change_log = house.table(AFFECTED_PLAYERS)
    if run.last_day.toordinal() % COMPACTION_DAYS == 0:
        version_key = [*PLAYER_KEY, "changed_on"]
        previous_versions = _read_versions_before(house, run)
        superseded = materialize(
            anti_join(
                previous_versions, get_current_players(previous_versions), version_key
            )
        )
        table.upsert(
            superseded, superseded.limit(0), version_key, f"compaction_{run.name}"
        )

    # If the change log does not cover everything since this table's last run, recompute all players.
    affected_players = (
        change_log.read([run.last_day])
        if change_log.has_finished(run.name) and table.runs.has_applied(run.eve)
        else None
    )
    existing, recomputed = run_concurrently(
        house.spark,
        lambda: materialize(
            get_current_players(_read_versions_before(house, run, affected_players))
        ),
        lambda: materialize(_compute_user_properties(house, affected_players)),
    )
    changed_players = anti_join(
        recomputed, existing, list(USER_PROPERTIES.schema)
    ).withColumn("is_deleted", lit(False))
    tombstones = anti_join(existing, recomputed, PLAYER_KEY).select(
        *PLAYER_KEY, lit(True).alias("is_deleted")
    )
    new_versions = changed_players.unionByName(
        tombstones, allowMissingColumns=True
    ).withColumn("changed_on", lit(run.last_day))
    table.replace_days(new_versions, [run.last_day], run.name)


def _read_versions_before(
    house: Warehouse, run: Run, player_keys: DataFrame | None = None
) -> DataFrame:
    changed_on = col("changed_on")
    versions = (
        house.table(PLAYER_VERSIONS)
        .read()
        .filter(changed_on.isNull() | (changed_on < run.last_day))
    )
    return (
        versions
        if player_keys is None
        else semi_join(
            bloom_prefilter(versions, player_keys, PLAYER_KEY), player_keys, PLAYER_KEY
        )
    )


def _replace_player_days(house: Warehouse, run: Run) -> None:
    house.table(PLAYER_DAYS).replace_days(
        player_days(house.play_events(run.days)), run.days, run.name
    )


def _read_versions_in_scope(house: Warehouse) -> DataFrame:
    return (
        house.table(PLAYER_VERSIONS)
        .read()
        .filter(isnull("changed_on") | house.scope.admits("changed_on"))
    )


def _build_all_retention(house: Warehouse) -> DataFrame:
    return _with_null_date(
        compute_cohort_retention(
            get_current_players(_read_versions_in_scope(house)), house.player_days()
        ),
        "changed_on",
    )


def _merge_retention(house: Warehouse, run: Run) -> None:
    """Recompute and upsert retention for the affected cohorts, reading only the activity partitions they need."""
    table = house.table(MERGED_RETENTION)
    activity_table = house.table(PLAYER_DAYS)
    cohort_days = (
        []
        if activity_table.read(run.days).isEmpty()
        else _affected_cohort_days(house, run)
    )
    cohort_filter = on_days("acquisition_date", cohort_days)
    versions = _read_versions_in_scope(house)
    players = get_current_players(
        bloom_prefilter(versions, versions.filter(cohort_filter), PLAYER_KEY)
    ).filter(cohort_filter)
    activity_days = {
        min(day + timedelta(age), run.last_day)
        for day in cohort_days
        for age in COHORT_AGES
    } | {run.last_day}
    existing = table.read(cohort_days)
    recomputed = materialize(
        compute_cohort_retention(players, activity_table.read(activity_days))
    )
    columns = list(COHORT_RETENTION.schema)
    changed_rows = anti_join(recomputed, existing, columns).withColumn(
        "changed_on", lit(run.last_day)
    )
    table.upsert(
        anti_join(existing, recomputed, columns),
        changed_rows,
        [*COHORT_KEY, "age"],
        run.name,
    )


def _affected_cohort_days(house: Warehouse, run: Run) -> list[date]:
    """Return the acquisition dates of cohorts that reached a new retention age or whose membership changed."""
    new_membership = (
        house.table(PLAYER_VERSIONS).read(run.days).select("user_id", *COHORT_KEY)
    )
    old_membership = get_current_players(
        _read_versions_before(house, run, new_membership)
    ).select(*new_membership.columns)
    membership_diff = compare_rows(
        old_membership, new_membership, "acquisition_date"
    ).filter("only_left + only_right > 0")
    changed_cohort_days = {
        date.fromisoformat(day)
        for day in distinct_days(membership_diff, "acquisition_date")
        if day
    }

    retention = house.table(MERGED_RETENTION).read()
    high_watermark = min(
        retention.agg(F.max(date_add("acquisition_date", "age"))).first()[0] or run.eve,
        run.eve,
    )
    new_days = day_range(high_watermark, run.last_day)[1:]
    return sorted(
        changed_cohort_days
        | {day - timedelta(age) for day in new_days for age in COHORT_AGES}
    )


def _append_instances(house: Warehouse, run: Run) -> None:
    house.table(INSTANCES_BY_ARRIVAL).append(
        get_instances_by_arrival(house.social_events(run.days)), run.name
    )


def _append_openers(house: Warehouse, run: Run) -> None:
    house.table(OPENERS_BY_ARRIVAL).append(
        get_openers_by_arrival(house.table(INSTANCES_BY_ARRIVAL).read_added(run.name)),
        run.name,
    )


def _compute_openers(
    house: Warehouse, days: tuple[date, ...] | None = None
) -> DataFrame:
    return openers(filter_plausible_dates(social_instances(house.social_events(days))))


def _append_first_creators(house: Warehouse, run: Run) -> None:
    # A session with no stored creator has no earlier valid instances, so this run's feed partitions contain them all.
    table = house.table(STABLE_CREATORS)
    candidates = materialize(_compute_openers(house, run.days))
    new_creators = anti_join(
        candidates,
        table.read_before(run.name, table.days_holding(candidates)),
        SOCIAL_SESSION_KEY,
    )
    table.append(with_merged_details(house, new_creators), run.name)


SESSIONS_STEP = Step(
    MERGED_SESSIONS, _build_all_sessions, _merge_sessions, needs_every_day=True
)
ARRIVED_INSTANCES_STEP = Step(
    INSTANCES_BY_ARRIVAL,
    lambda house: get_instances_by_arrival(house.social_events()),
    _append_instances,
    needs_every_day=True,
)
ARRIVED_OPENERS_STEP = Step(
    OPENERS_BY_ARRIVAL,
    lambda house: get_openers_by_arrival(house.table(INSTANCES_BY_ARRIVAL).read()),
    _append_openers,
    needs_every_day=True,
)
_PLAYERS_STEP = Step(PLAYER_VERSIONS, _build_all_players, _merge_players)
_PLAYER_DAYS_STEP = Step(
    PLAYER_DAYS,
    lambda house: player_days(house.play_events()),
    _replace_player_days,
    needs_every_day=True,
)
_RETENTION_STEP = Step(
    MERGED_RETENTION, _build_all_retention, _merge_retention, needs_every_day=True
)
_CREATORS_STEP = Step(
    STABLE_CREATORS,
    lambda house: with_merged_details(house, _compute_openers(house)),
    _append_first_creators,
    needs_every_day=True,
)
