"""Referral attribution and virality metrics for social sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    zeroifnull,
)

from playtrail.functions.dates import week_start
from playtrail.marts.instances import SOCIAL_SESSION_KEY, filter_plausible_dates
from playtrail.marts.players import PLAYER_KEY, filter_player_rows
from playtrail.marts.properties import SOCIAL_CHANNEL
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.firsts import first_row
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize


def recruits(warehouse: Warehouse, players: DataFrame) -> DataFrame:
    """Build the ``social_recruits`` result from the given user properties."""
    instances = filter_plausible_dates(warehouse.participations())
    first_visit = first_row(col("time").alias("joined_at"), "social_session_id", "date")
    new_players = (
        filter_player_rows(instances)
        .groupBy(*PLAYER_KEY)
        .agg(first_visit.alias("first_visit"))
        .select(*PLAYER_KEY, "first_visit.*")
        .join(players.select(*PLAYER_KEY, "acquisition_date"), list(PLAYER_KEY))
        .filter("date = acquisition_date")
    )
    # Break ties between creators by lowest id. Exclude sessions created only by an unknown user.
    host = first_row("time", isnull("user_id"), "user_id").alias("host")
    hosts = (
        instances.groupBy(*SOCIAL_SESSION_KEY)
        .agg(host)
        .filter("host.user_id IS NOT NULL")
    )
    return (
        skew_join(new_players, hosts, SOCIAL_SESSION_KEY, measured_on=instances)
        .filter("host.time < joined_at")
        .selectExpr(
            *PLAYER_KEY,
            "host.user_id AS recruiter",
            "social_session_id",
            "joined_at",
            "acquisition_date",
        )
    )


def social_recruits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find players whose first social session was created by another user and joined on their acquisition date.

    The session creator is their ``recruiter``. A recruiter always precedes their recruits, so the edges form a forest.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return recruits(warehouse, warehouse.players())


def viral_coefficient(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute recruit counts and ``k_factor`` (recruits per player) for each weekly cohort of platform players."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    players = materialize(
        warehouse.players().select(*PLAYER_KEY, "acquisition_date", "first_channel")
    )
    recruitment_stats = (
        recruits(warehouse, players)
        .selectExpr(
            "game", "stack(2, user_id, true, recruiter, false) AS (user_id, as_recruit)"
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            bool_or("as_recruit").alias("is_recruit"),
            expr("count_if(NOT as_recruit) AS brought"),
        )
    )
    cohorts = (
        players.filter(col("first_channel") == SOCIAL_CHANNEL)
        .join(recruitment_stats, list(PLAYER_KEY), "left")
        .groupBy("game", week_start("acquisition_date").alias("week_start"))
        .agg(
            count("*").alias("players"),
            count_if("is_recruit").alias("recruited"),
            count_if(col("brought") > 0).alias("recruiters"),
            F.sum(zeroifnull("brought")).alias("recruits"),
        )
    )
    return cohorts.withColumn("k_factor", col("recruits") / col("players"))
