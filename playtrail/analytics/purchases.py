"""Last-touch attribution of purchases to social sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lead, least, struct, unix_micros

from playtrail.functions.dates import DAY, HOUR, floor_div
from playtrail.marts.instances import PARTICIPANT_KEY, filter_participation_events
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.operators.sequences import with_running_aggregates
from playtrail.storage.scratch import materialize


def purchase_social_attribution(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookback: int = DAY,
) -> DataFrame:
    """Attribute each session's first purchase to the buyer's latest social event within ``lookback`` microseconds.

    ``touched_sessions`` counts all social sessions the buyer took part in during the lookback window.
    Joining purchases to events would be quadratic for a heavy user, so both are unioned into one timeline
    per player and the results are computed as running aggregates.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    purchases = materialize(
        warehouse.sessions()
        .filter("first_purchase_time IS NOT NULL")
        .select(
            "play_session_id",
            "first_user_id",
            "first_game",
            unix_micros("first_purchase_time"),
        )
        .toDF("play_session_id", *PLAYER_KEY, "at")
    )
    touchpoints = materialize(
        _get_candidate_touchpoints(
            filter_participation_events(warehouse.social_events()), purchases, lookback
        )
    )
    # The minimum of this struct is the latest touchpoint, with ties broken by the lowest session ID.
    recency_key = struct((-col("at")).alias("negated_at"), "social_session_id")
    timeline = materialize(
        touchpoints.select(*PLAYER_KEY, "at", recency_key.alias("latest"))
        .unionByName(
            _compute_session_count_deltas(touchpoints, lookback),
            allowMissingColumns=True,
        )
        .unionByName(purchases, allowMissingColumns=True)
    )
    running_aggregates = with_running_aggregates(
        timeline,
        PLAYER_KEY,
        "at",
        floor_div(col("at"), HOUR),
        {"latest": F.min, "sessions": F.sum},
    )
    return running_aggregates.filter("play_session_id IS NOT NULL").selectExpr(
        "play_session_id",
        "user_id AS first_user_id",
        "game AS first_game",
        "timestamp_micros(at) AS first_purchase_time",
        "IF(sessions > 0, latest.social_session_id, NULL) AS social_session_id",
        "IF(sessions > 0, timestamp_micros(-latest.negated_at), NULL) AS touch_time",
        "coalesce(sessions, 0) AS touched_sessions",
    )


def _get_candidate_touchpoints(
    events: DataFrame, purchases: DataFrame, lookback: int
) -> DataFrame:
    """Return each buyer's distinct social events in a purchase's time bucket or the preceding bucket."""
    bucket = floor_div(col("at"), lookback)
    candidate_buckets = purchases.select(
        *PLAYER_KEY, explode(array(bucket - 1, bucket)).alias("period")
    ).distinct()
    touchpoints = events.select(
        *PARTICIPANT_KEY, unix_micros("time").alias("at")
    ).withColumn("period", bucket)
    return skew_join(
        touchpoints, candidate_buckets, [*PLAYER_KEY, "period"], "left_semi"
    ).distinct()


def _compute_session_count_deltas(touchpoints: DataFrame, lookback: int) -> DataFrame:
    """Return ``sessions`` deltas: 1 when a social session enters a player's lookback window and -1 when it leaves.

    A session's touchpoints in one time bucket form a continuous interval. The interval ends when its last
    touchpoint expires or at the next bucket's first touchpoint, so the session is never double-counted.
    """
    intervals = touchpoints.groupBy(*PARTICIPANT_KEY, "period").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    next_start = lead("first").over(
        Window.partitionBy(*PARTICIPANT_KEY).orderBy("period")
    )
    bounded_intervals = intervals.withColumn(
        "stop", least(col("last") + lookback + 1, next_start)
    )
    return bounded_intervals.selectExpr(
        *PLAYER_KEY, "stack(2, first, 1L, stop, -1L) AS (at, sessions)"
    )
