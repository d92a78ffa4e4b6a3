"""Session and identity stitching: link social instances to play sessions, and guests to their later accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from playtrail.functions.dates import HOUR, MINUTE, floor_div
from playtrail.marts.instances import SOCIAL_INSTANCES
from playtrail.marts.players import PLAYER_KEY, get_player_sessions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.firsts import first_row
from playtrail.operators.joins import skew_join
from playtrail.operators.ranges import range_join
from playtrail.operators.sequences import with_running_aggregates
from playtrail.plans.full import get_or_build_user_properties
from playtrail.plans.steps import INSTANCES_STEP, PROPERTIES_STEP, for_each_step
from playtrail.storage.scratch import materialize

# Inactivity timeout: a play session stays active this long after its last event.
SESSION_TAIL = 30 * MINUTE

GUEST_PREFIX = "guest-"


def social_play_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each social instance to its play session and compute its offset from the session start.

    ``candidates`` counts the player's sessions that were active at that time. The most recently started one is
    selected, with ties broken by lowest id. The session columns are null if there is no match.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for_each_step(
        warehouse,
        [[PROPERTIES_STEP, INSTANCES_STEP]],
        lambda step: step.build_if_missing(warehouse),
    )
    session_cols = ["play_session_id", "first_channel", "first_entry_point"]
    event_micros = unix_micros("time")
    intervals = (
        warehouse.play_events()
        .filter("time IS NOT NULL")
        .groupBy("play_session_id")
        .agg(
            F.min(event_micros).alias("first"),
            (F.max(event_micros) + SESSION_TAIL).alias("last"),
        )
        .join(
            get_player_sessions(warehouse.sessions()).select(
                *PLAYER_KEY, *session_cols
            ),
            "play_session_id",
        )
    )
    instances = warehouse.all_instances().withColumn("at", event_micros)
    join_keys = [*PLAYER_KEY, "at"]
    matched_sessions = (
        range_join(
            materialize(instances.select(*join_keys).dropna().distinct()),
            intervals,
            PLAYER_KEY,
        )
        .withColumn("micros_to_join", col("at") - col("first"))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("candidates"),
            first_row("micros_to_join", *session_cols).alias("winner"),
        )
    )
    return skew_join(instances, matched_sessions, join_keys, "left").selectExpr(
        *SOCIAL_INSTANCES.schema,
        "coalesce(candidates, 0) AS candidates",
        *(f"winner.{name}" for name in (*session_cols, "micros_to_join")),
    )


def guest_play_before_signup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each player's guest session count and first-seen date, including guest play.

    A guest session is attributed to the next account that signs in to the same game on the same installation.
    Ties are broken by lowest account id.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    players = (
        get_or_build_user_properties(warehouse)
        .filter(_is_account(col("user_id")))
        .select(*PLAYER_KEY, "acquisition_date")
    )
    sign_in = when(
        _is_account(col("first_user_id")), struct("acquisition_time", "first_user_id")
    )
    sessions = materialize(
        warehouse.sessions()
        .filter(
            "first_game IS NOT NULL AND acquisition_time IS NOT NULL AND first_global_user_id != ''"
        )
        .select(
            "first_global_user_id",
            col("first_game").alias("game"),
            "acquisition_date",
            (-unix_micros("acquisition_time")).alias("backwards"),
            sign_in.isNull().alias("is_guest"),
            sign_in.alias("sign_in"),
        )
    )
    # In reverse chronological order, the next sign-in is a running minimum.
    bucket = floor_div(col("backwards"), HOUR)
    guest_stats = (
        with_running_aggregates(
            sessions,
            ["first_global_user_id", "game"],
            "backwards",
            bucket,
            {"sign_in": F.min},
        )
        .filter("is_guest")
        .groupBy(col("sign_in.first_user_id").alias("user_id"), "game")
        .agg(
            count("*").alias("guest_sessions"),
            F.min("acquisition_date").alias("guest_since"),
        )
    )
    return players.join(guest_stats, list(PLAYER_KEY), "left").selectExpr(
        *players.columns,
        "coalesce(guest_sessions, 0) AS guest_sessions",
        "least(acquisition_date, guest_since) AS first_seen_date",
    )


def _is_account(user_id: Column) -> Column:
    return (user_id != "") & ~user_id.startswith(GUEST_PREFIX)
