"""Play session reports: funnels, time to play, entry points, sessionization and event transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    unix_date,
    when,
)

from playtrail.functions.dates import MINUTE, micros_between, time_bucket
from playtrail.marts.players import PLAYER_KEY, get_player_sessions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import salt_bucket_count, skew_join
from playtrail.operators.percentiles import exact_percentiles
from playtrail.operators.sequences import sessionize_intervals, with_next_value
from playtrail.sources.feeds import RawTables
from playtrail.storage.scratch import materialize

INACTIVITY_GAP = 30 * MINUTE
RETURN_DAYS = 7

_TRANSITION_BUCKET_WIDTH = 10 * MINUTE
_HOT_KEY_BUCKET_WIDTH = MINUTE // 600


def session_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count sessions at each step of the ordered entry, play and purchase funnel, by day, game and channel."""
    has_played = col("game_play_start_timestamp") >= col("entry_timestamp")
    has_purchased = has_played & (
        col("first_purchase_time") >= col("game_play_start_timestamp")
    )
    sessions = Warehouse(spark, data_dir, warehouse_dir).sessions()
    funnel = sessions.groupBy("acquisition_date", "first_game", "first_channel").agg(
        count("*").alias("sessions"),
        count("entry_timestamp").alias("entered"),
        count_if(has_played).alias("played"),
        count_if(has_purchased).alias("purchased"),
    )
    return funnel.withColumn("purchase_rate", col("purchased") / col("sessions"))


def time_to_play_percentiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute exact percentiles of the time from game entry to play start, for comparing releases."""
    sessions = Warehouse(spark, data_dir, warehouse_dir).sessions()
    wait_times = sessions.withColumn(
        "wait", micros_between("entry_timestamp", "game_play_start_timestamp")
    )
    percentiles = {
        "p50_micros": 50,
        "p90_micros": 90,
        "p99_micros": 99,
        "max_micros": 100,
    }
    release_stats = exact_percentiles(
        wait_times.filter("wait >= 0"),
        ["first_game", "first_app_version"],
        "wait",
        percentiles,
    )
    return release_stats.withColumnRenamed("row_count", "sessions")


def entry_point_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare game entry points by play starts, purchases and sessions ``followed`` by another within a week.

    Sessions from the last week are excluded because their observation window is incomplete.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    source = expr("""IF(
            entry_point_local_notification_open = 1,
            'local_notification',
            coalesce(nullif(lower(first_entry_point), ''), 'unknown')
        )""")
    daily_sessions = (
        get_player_sessions(warehouse.sessions())
        .groupBy(*PLAYER_KEY, "acquisition_date", source.alias("source"))
        .agg(
            count("*").alias("sessions"),
            count("game_play_start_timestamp").alias("played"),
            count("first_purchase_time").alias("purchased"),
        )
    )
    # In descending date order, the next session date is the running minimum of the preceding dates.
    descending_window = Window.partitionBy(*PLAYER_KEY).orderBy(
        -unix_date("acquisition_date")
    )
    next_session_date = F.min("acquisition_date").over(
        descending_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_sessions.withColumn(
            "days_to_next", datediff(next_session_date, "acquisition_date")
        )
        .filter(datediff(warehouse.last_play_day(), "acquisition_date") >= RETURN_DAYS)
        .groupBy(col("game").alias("first_game"), "source")
        .agg(
            F.sum("sessions").alias("sessions"),
            count_distinct("user_id").alias("players"),
            F.sum("played").alias("played"),
            F.sum("purchased").alias("purchased"),
            F.sum(
                when(col("days_to_next") <= RETURN_DAYS, col("sessions")).otherwise(0)
            ).alias("followed"),
        )
    )


def inactivity_sessions(
    spark: SparkSession, data_dir: str, gap: int = INACTIVITY_GAP
) -> DataFrame:
    """Sessionize each installation's events, splitting on inactivity longer than ``gap`` microseconds.

    This handles events whose session ID is missing or never rotated. ``reported_sessions`` counts the
    distinct client-reported session IDs within each derived session.
    """
    installation_key = ["global_user_id", "game"]
    bucket_key = [*installation_key, "slot"]
    events = (
        RawTables(spark, data_dir)
        .play_events()
        .filter("global_user_id IS NOT NULL AND game IS NOT NULL AND time IS NOT NULL")
        .withColumn("slot", time_bucket("time", gap))
    )
    intervals = (
        events.select(*bucket_key, "time", "event")
        .distinct()
        .groupBy(*bucket_key)
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            count("*").alias("events"),
        )
    )
    sessionized_buckets = sessionize_intervals(
        intervals, installation_key, gap
    ).withColumn(
        "events",
        F.sum("events").over(Window.partitionBy(*installation_key, "start_time")),
    )
    reported_session_ids = materialize(
        events.select(*bucket_key, "play_session_id").distinct()
    )
    return (
        skew_join(reported_session_ids, sessionized_buckets, bucket_key)
        .groupBy(*installation_key, "start_time", "end_time", "events")
        .agg(
            count_distinct("play_session_id").alias("reported_sessions"),
            bool_or(isnull("play_session_id")).alias("lacks_session_id"),
        )
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive events in play sessions. A null ``next_event`` marks the session's end."""
    events = (
        RawTables(spark, data_dir)
        .play_events()
        .filter(
            "play_session_id IS NOT NULL AND time IS NOT NULL AND event IS NOT NULL"
        )
        .select(
            "play_session_id",
            "time",
            "event",
            time_bucket("time", _TRANSITION_BUCKET_WIDTH).alias("slot"),
        )
    )
    # Partition each session into 10-minute buckets, splitting any that are too large for one task into 100 ms buckets.
    num_salt_buckets = salt_bucket_count(events, ["play_session_id", "slot"])
    is_hot_key = lit(False) if num_salt_buckets is None else num_salt_buckets > 1
    bucket_start = when(
        is_hot_key, time_bucket("time", _HOT_KEY_BUCKET_WIDTH) * _HOT_KEY_BUCKET_WIDTH
    ).otherwise(col("slot") * _TRANSITION_BUCKET_WIDTH)
    pairs = (
        with_next_value(
            events.distinct(), ["play_session_id"], "time", "event", bucket_start
        )
        .groupBy("event", "next_event")
        .agg(
            count("*").alias("transitions"),
            count_distinct("play_session_id").alias("sessions"),
        )
    )
    return pairs.withColumn(
        "share",
        col("transitions") / F.sum("transitions").over(Window.partitionBy("event")),
    )
