"""Models that predict next-week outcomes from first-day features.

Each job fits on the ``train`` split only and scores all rows. The ``test`` split is for evaluation.
For ``new`` rows the outcome window may still be open, so their labels reflect only the data seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    log1p,
    pmod,
    unix_micros,
    when,
)

from playtrail.functions.dates import DAY, utc_day
from playtrail.marts.instances import (
    PARTICIPANT_KEY,
    SOCIAL_EVENTS,
    SOCIAL_SESSION_KEY,
    filter_participation_events,
    filter_plausible_dates,
)
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.warehouse import Warehouse
from playtrail.models.classifier import DEFAULT_SPLIT, Classifier, TimeSplit
from playtrail.models.first_day import (
    CATEGORICAL_FEATURES,
    ENGAGEMENT_FEATURES,
    OUTCOME_DAYS,
    build_first_day_profiles,
)
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize

# A social session is labelled viral if at least this many users participate in the week after its first day.
SPREAD_USERS = 3


def return_prediction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict the probability that a player returns within a week of their first day."""
    return _predict_for_players(
        Warehouse(spark, data_dir, warehouse_dir), "returned", split
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict the probability that a player makes a purchase in the week after their first day."""
    return _predict_for_players(
        Warehouse(spark, data_dir, warehouse_dir), "purchased", split
    )


def _predict_for_players(
    warehouse: Warehouse, label_col: str, split: TimeSplit
) -> DataFrame:
    players = materialize(
        build_first_day_profiles(warehouse).withColumn(
            "split", split.of("acquisition_date")
        )
    )
    score = Classifier(label_col, ENGAGEMENT_FEATURES, CATEGORICAL_FEATURES).fit(
        players.filter("split = 'train'")
    )
    return score(players).select(*PLAYER_KEY, "split", label_col, "score")


def session_virality_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Predict the probability that a social session has three or more users in the week after its creation."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    participations = filter_plausible_dates(warehouse.participations()).filter(
        "game IS NOT NULL"
    )
    creation_dates = participations.groupBy(*SOCIAL_SESSION_KEY).agg(
        F.min("date").alias("created_on")
    )
    user_in_window = when(
        datediff("date", "created_on").between(1, OUTCOME_DAYS), col("user_id")
    )
    labels = (
        skew_join(participations, creation_dates, SOCIAL_SESSION_KEY)
        .groupBy(*SOCIAL_SESSION_KEY, col("created_on").alias("day"))
        .agg((count_distinct(user_in_window) >= SPREAD_USERS).alias("spread"))
    )
    daily_activity = _daily_session_activity(
        filter_participation_events(warehouse.social_events())
    )
    feature_cols = daily_activity.drop(*SOCIAL_SESSION_KEY, "day").columns
    sessions = materialize(
        labels.join(daily_activity, [*SOCIAL_SESSION_KEY, "day"], "left").withColumn(
            "split", split.of("day")
        )
    )
    score = Classifier("spread", feature_cols, ["game"]).fit(
        sessions.filter("split = 'train'")
    )
    return score(sessions).select(*SOCIAL_SESSION_KEY, "split", "spread", "score")


def _daily_session_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity features per social session and ``day``, based on event time."""
    per_user = events.groupBy(*PARTICIPANT_KEY, utc_day("time").alias("day")).agg(
        F.min(pmod(unix_micros("time"), lit(DAY)) / DAY).alias("arrival"),
        *(expr(f"count_if(event = '{event}') AS {event}") for event in SOCIAL_EVENTS),
    )
    return per_user.groupBy(*SOCIAL_SESSION_KEY, "day").agg(
        log1p(count("user_id")).alias("log_users"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        *(expr(f"log1p(sum({event})) AS log_{event}") for event in SOCIAL_EVENTS),
    )
