"""User properties: player acquisition, activity and retention.

A player is a user in one game.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from playtrail.functions.dates import event_day, plausible_time
from playtrail.operators.firsts import first_row, top_ranked
from playtrail.sources.schemas import parse_schema
from playtrail.storage.tables import TableSpec

PLAYER_KEY = ("user_id", "game")

USER_PROPERTIES = TableSpec(
    "user_properties",
    parse_schema(
        """user_id string, game string, acquisition_date date, acquisition_time timestamp,
        first_play_session_id string, first_country_code string, first_channel string, first_app_version string,
        first_entry_point string, sessions bigint, last_session_date date, first_purchase_date date"""
    ),
    day="acquisition_date",
    cluster_by=("game",),
)

# Versioned user properties maintained by daily runs: one row per player and change date.
PLAYER_VERSIONS = TableSpec(
    "user_properties_versions",
    {**USER_PROPERTIES.schema, "changed_on": "date", "is_deleted": "boolean"},
    day="changed_on",
    cluster_by=("game",),
)

PLAYER_DAYS = TableSpec(
    "player_days", parse_schema("user_id string, game string, date date"), day="date"
)

COHORT_KEY = ("acquisition_date", "game", "first_country_code", "first_channel")
COHORT_AGES = (*range(8), 14, 30)
COHORT_RETENTION = TableSpec(
    "cohort_retention",
    parse_schema(
        """acquisition_date date, game string, first_country_code string, first_channel string, age int,
        cohort_size bigint, retained bigint, retention double"""
    ),
    day="acquisition_date",
    cluster_by=("game", "first_country_code"),
)

USER_PROPERTIES_HISTORY = TableSpec(
    "user_properties_history",
    parse_schema(
        """user_id string, game string, valid_from date, valid_until date, country_code string, channel string,
        app_version string"""
    ),
    day="valid_from",
    cluster_by=("game",),
)


def filter_player_rows(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``user_id`` and ``game``."""
    return df.filter("user_id IS NOT NULL AND game IS NOT NULL")


def get_player_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a known player, renaming the key columns to ``user_id`` and ``game``."""
    return filter_player_rows(
        sessions.withColumnsRenamed({"first_user_id": "user_id", "first_game": "game"})
    )


def user_properties(player_sessions: DataFrame) -> DataFrame:
    """Aggregate :func:`get_player_sessions` output to one row per player, with first-session attributes."""
    first_session = first_row(
        "acquisition_date",
        "acquisition_time",
        col("play_session_id").alias("first_play_session_id"),
        "first_country_code",
        "first_channel",
        "first_app_version",
        "first_entry_point",
    )
    players = player_sessions.groupBy(*PLAYER_KEY).agg(
        first_session.alias("first_session"),
        count("*").alias("sessions"),
        F.max("acquisition_date").alias("last_session_date"),
        expr(
            "min(IF(first_purchase_time IS NOT NULL, acquisition_date, NULL)) AS first_purchase_date"
        ),
    )
    return players.select(
        *PLAYER_KEY,
        "first_session.*",
        "sessions",
        "last_session_date",
        "first_purchase_date",
    )


def get_current_players(versions: DataFrame) -> DataFrame:
    """Return the latest version of each player, excluding deleted players."""
    latest = top_ranked(versions, PLAYER_KEY, [desc_nulls_last("changed_on")])
    return latest.filter("NOT is_deleted").drop("is_deleted", "rank")


def build_attribute_history(player_sessions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 attribute history from :func:`get_player_sessions` output.

    Each row covers a date range over which a player's forward-filled attributes are unchanged.
    """
    attribute_cols = ("first_country_code", "first_channel", "first_app_version")
    session_time = plausible_time("acquisition_date", "acquisition_time")

    def get_latest_non_null(name: str) -> Column:
        return F.max(
            when(isnotnull(name), struct(session_time, "play_session_id", name))
        )[name].alias(name)

    valid_from = event_day("acquisition_date", "acquisition_time").alias("valid_from")
    daily_attributes = player_sessions.groupBy(*PLAYER_KEY, valid_from).agg(
        *map(get_latest_non_null, attribute_cols)
    )
    window = Window.partitionBy(*PLAYER_KEY).orderBy("valid_from")
    forward_filled = struct(
        *(
            last(name, ignorenulls=True).over(window).alias(name)
            for name in attribute_cols
        )
    )
    with_previous = daily_attributes.withColumn("known", forward_filled).withColumn(
        "before", lag("known").over(window)
    )
    intervals = with_previous.filter("known IS DISTINCT FROM before").withColumn(
        "until", lead("valid_from").over(window)
    )
    return intervals.select(*PLAYER_KEY, "valid_from", "until", "known.*").toDF(
        *USER_PROPERTIES_HISTORY.schema
    )


def player_days(events: DataFrame) -> DataFrame:
    """Return distinct (user, game, date) rows, keeping nulls so that every feed day is represented."""
    return events.select(*PLAYER_DAYS.schema).distinct()


def active_days(events: DataFrame) -> DataFrame:
    """Return one row per player and ``date`` with at least one event."""
    return filter_player_rows(events).select(*PLAYER_KEY, "date").distinct()


def with_active_dates(players: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``active_dates``, an array of the distinct feed days on which the player has an event."""
    active_dates = (
        active_days(events)
        .groupBy(*PLAYER_KEY)
        .agg(collect_list("date").alias("active_dates"))
    )
    return players.join(active_dates, list(PLAYER_KEY), "left")


def with_social_start(players: DataFrame, instances: DataFrame) -> DataFrame:
    """Add ``is_social``: whether the player took part in a social session on their acquisition date."""
    social_days = active_days(instances).selectExpr(
        *PLAYER_KEY, "date AS acquisition_date", "true AS is_social"
    )
    return players.join(social_days, [*PLAYER_KEY, "acquisition_date"], "left").fillna(
        {"is_social": False}
    )


def is_retained(age: Column | int) -> Column:
    """Return whether the player was active exactly ``age`` days after acquisition.

    Requires the ``active_dates`` column from :func:`with_active_dates`.
    """
    return coalesce(
        array_contains("active_dates", date_add("acquisition_date", age)), lit(False)
    )


def compute_retention_by_age(
    players: DataFrame, group_cols: Iterable[str], ages: Iterable[int], last_day: Column
) -> DataFrame:
    """Compute ``players`` and ``retained`` counts per ``acquisition_date``, ``group_cols`` and ``age``.

    Expects the output of :func:`with_active_dates`. Ages that a cohort has not reached by ``last_day``
    are excluded. Cohorts are aggregated before exploding by age to avoid duplicating player rows.
    """
    per_age = (
        struct(lit(age).alias("age"), count_if(is_retained(age)).alias("retained"))
        for age in ages
    )
    cohorts = players.groupBy("acquisition_date", *group_cols).agg(
        count("*").alias("players"), array(*per_age).alias("per_age")
    )
    exploded = cohorts.select("*", inline("per_age")).drop("per_age")
    return exploded.filter(date_add("acquisition_date", "age") <= last_day)


def compute_cohort_retention(
    players: DataFrame, daily_activity: DataFrame
) -> DataFrame:
    """Compute ``COHORT_RETENTION`` rows from user properties and the full :func:`player_days` output."""
    last_day = daily_activity.agg(F.max("date")).scalar()
    # Player days gain nothing from map-side aggregation, so repartition once for both the groupBy and the join.
    player_activity = with_active_dates(
        players, daily_activity.repartition(*PLAYER_KEY)
    )
    cohorts = compute_retention_by_age(
        player_activity, COHORT_KEY[1:], COHORT_AGES, last_day
    )
    return cohorts.selectExpr(
        *COHORT_KEY,
        "age",
        "players AS cohort_size",
        "retained",
        "retained / players AS retention",
    )
