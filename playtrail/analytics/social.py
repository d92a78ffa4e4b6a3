"""Reports on social sessions and their creators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from playtrail.marts.instances import PARTICIPANT_KEY, SOCIAL_SESSION_KEY
from playtrail.marts.interactions import filter_visitor_interactions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.firsts import first_row, top_ranked
from playtrail.sources.schemas import SOCIAL_FEED

MAX_DECAY_AGE = 14


def social_session_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each social session's lifetime, audience and peak day."""
    instances = (
        Warehouse(spark, data_dir, warehouse_dir).instances().filter("game IS NOT NULL")
    )
    lifetimes = (
        instances.groupBy(*SOCIAL_SESSION_KEY, "date")
        .agg(count_distinct("user_id").alias("users"))
        .groupBy(*SOCIAL_SESSION_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("active_days"),
            first_row(-col("users"), "date")["date"].alias("peak_date"),
            F.max("users").alias("peak_users"),
        )
    )
    user_counts = (
        instances.groupBy(*PARTICIPANT_KEY)
        .agg(expr("user_id IS NOT NULL AND min(date) < max(date) AS returned"))
        .groupBy(*SOCIAL_SESSION_KEY)
        .agg(
            count("user_id").alias("users"),
            count_if("returned").alias("returning_users"),
        )
    )
    country_counts = instances.groupBy(*SOCIAL_SESSION_KEY).agg(
        count_distinct("country_code").alias("countries")
    )
    summary = lifetimes.join(user_counts, list(SOCIAL_SESSION_KEY)).join(
        country_counts, list(SOCIAL_SESSION_KEY)
    )
    return summary.select(
        *SOCIAL_SESSION_KEY,
        "first_date",
        "last_date",
        "active_days",
        "users",
        "countries",
        "returning_users",
        "peak_date",
        "peak_users",
    )


def social_session_decay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the share of each game's social sessions that are still visited, by days since creation.

    The denominator at each age includes only sessions old enough to have reached that age.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    max_date = warehouse.raw.table(SOCIAL_FEED).agg(F.max("date")).scalar()
    eligible_counts = (
        warehouse.openers()
        .filter("game IS NOT NULL")
        .groupBy(*SOCIAL_SESSION_KEY)
        .agg(F.min("date").alias("created_on"))
        .groupBy("game", "created_on")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(MAX_DECAY_AGE))))
        .filter(date_add("created_on", "age") <= max_date)
        .groupBy("game", "age")
        .agg(F.sum("count").alias("sessions"))
    )
    active_counts = (
        warehouse.visits()
        .filter(
            (col("session_age") <= MAX_DECAY_AGE)
            & (col("date_interaction") <= max_date)
        )
        .groupBy(*SOCIAL_SESSION_KEY, col("session_age").alias("age"))
        .agg(count_distinct("user_id").alias("users"))
        .groupBy("game", "age")
        .agg(count("*").alias("live_sessions"), F.sum("users").alias("visits"))
    )
    counts_by_age = eligible_counts.join(active_counts, ["game", "age"], "left").fillna(
        0
    )
    return counts_by_age.withColumn(
        "live_share", col("live_sessions") / col("sessions")
    )


def top_creators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return the top creators by distinct visitors for each game and country; ties share a rank."""
    visits = filter_visitor_interactions(
        Warehouse(spark, data_dir, warehouse_dir).visits()
    )
    creator_stats = visits.groupBy("game", "country_code", "session_creator").agg(
        count_distinct("user_id").alias("visitors"),
        count_distinct("social_session_id").alias("social_sessions"),
    )
    ranked_creators = top_ranked(
        creator_stats, ["game", "country_code"], [desc("visitors")], top_n
    )
    return ranked_creators.withColumnRenamed("rank", "creator_rank")
