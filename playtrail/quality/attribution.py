"""Audits of the campaign metrics' assumptions: session creators, counted interactions and ad attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from playtrail.functions.dates import micros_between
from playtrail.marts.instances import (
    PARTICIPANT_KEY,
    SOCIAL_SESSION_KEY,
    filter_plausible_dates,
)
from playtrail.marts.metrics import AD_COLUMNS, filter_paid_labels
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.plans.full import get_or_build_user_properties
from playtrail.sources.schemas import SOCIAL_FEED


def creator_confidence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return confidence indicators for each social session's inferred creator.

    The inference is more reliable with a single creator, a large ``lead_micros`` gap to the next user,
    and an invitation as the first event.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    instances = filter_plausible_dates(warehouse.participations()).filter(
        "game IS NOT NULL"
    )
    arrivals = instances.groupBy(*PARTICIPANT_KEY).agg(
        F.min("time").alias("arrived_at")
    )
    session_starts = instances.groupBy(*SOCIAL_SESSION_KEY).agg(
        F.min("time").alias("created_at")
    )
    next_arrival = expr(
        "min(IF(user_id IS NOT NULL AND arrived_at > created_at, arrived_at, NULL))"
    )
    sessions = (
        skew_join(arrivals, session_starts, SOCIAL_SESSION_KEY, measured_on=instances)
        .groupBy(*SOCIAL_SESSION_KEY, "created_at")
        .agg(
            expr(
                "count_if(user_id IS NOT NULL AND arrived_at = created_at) AS creators"
            ),
            micros_between("created_at", next_arrival).alias("lead_micros"),
        )
    )
    invitations = (
        warehouse.raw.table(SOCIAL_FEED)
        .filter("event = 'social_plugin_invite'")
        .selectExpr(
            *SOCIAL_SESSION_KEY, "time AS created_at", "true AS opened_by_invite"
        )
        .distinct()
    )
    return sessions.join(
        invitations, [*SOCIAL_SESSION_KEY, "created_at"], "left"
    ).fillna({"opened_by_invite": False})


def interaction_loss_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count social instances by day, game and outcome: kept as an interaction, or the reason for exclusion."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    join_keys = [*SOCIAL_SESSION_KEY, "country_code"]
    # Min and max show whether any creator differs from an instance, without joining it to every creator.
    creator_bounds = (
        warehouse.openers()
        .groupBy(*join_keys)
        .agg(
            F.min("date").alias("first_creation"),
            F.max("date").alias("last_creation"),
            F.min("user_id").alias("least_creator"),
            F.max("user_id").alias("greatest_creator"),
        )
    )
    outcome = expr("""CASE
            WHEN game IS NULL OR country_code IS NULL THEN 'no_key'
            WHEN first_creation IS NULL THEN 'other_country'
            WHEN date != first_creation OR date != last_creation THEN 'kept'
            WHEN user_id != least_creator OR user_id != greatest_creator THEN 'kept'
            WHEN user_id = least_creator THEN 'creator_itself'
            ELSE 'unknown_user'
        END""")
    return (
        skew_join(warehouse.instances(), creator_bounds, join_keys, "left")
        .groupBy("date", "game", outcome.alias("outcome"))
        .agg(count("*").alias("instances"), count_distinct("user_id").alias("users"))
    )


def label_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find users attributed to multiple ads in one country; campaign metrics count their sessions under each ad."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    join_keys = ["user_id", "country_code"]
    conflicts = (
        filter_paid_labels(warehouse.labels())
        .filter("user_id IS NOT NULL AND country_code IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            count_distinct(struct(*AD_COLUMNS)).alias("ads"),
            count_distinct("campaign_name").alias("campaigns"),
            count_distinct("game").alias("games"),
            F.min("cohort").alias("first_cohort"),
            F.max("cohort").alias("last_cohort"),
        )
        .filter("ads > 1")
    )
    session_counts = (
        warehouse.openers()
        .groupBy(*join_keys)
        .agg(count_distinct(*SOCIAL_SESSION_KEY).alias("created_sessions"))
    )
    return conflicts.join(session_counts, join_keys, "left").fillna(
        {"created_sessions": 0}
    )


def install_claim_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate campaign install claims against the stored user properties, and count claims by ``verdict``.

    A claim is ``confirmed`` if the player was acquired on the claimed day or the next. Other verdicts are
    ``incomplete`` (missing fields), ``unknown_user``, ``other_game`` (user found only in other games),
    ``already_playing`` (acquired earlier) and ``seen_later`` (acquired later).
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    players = get_or_build_user_properties(warehouse).select(
        "user_id", "game", "acquisition_date"
    )
    labels = filter_paid_labels(warehouse.labels())
    claims = labels.select("campaign_name", "game", "user_id", "cohort").distinct()
    claims = skew_join(claims, players, ["user_id", "game"], "left", measured_on=labels)
    known_users = players.selectExpr("user_id", "true AS is_known").distinct()
    verdict = expr("""CASE
            WHEN user_id IS NULL OR game IS NULL OR cohort IS NULL THEN 'incomplete'
            WHEN is_known IS NULL THEN 'unknown_user'
            WHEN acquisition_date IS NULL THEN 'other_game'
            WHEN acquisition_date < cohort THEN 'already_playing'
            WHEN datediff(acquisition_date, cohort) <= 1 THEN 'confirmed'
            ELSE 'seen_later'
        END AS verdict""")
    return (
        skew_join(claims, known_users, ["user_id"], "left", measured_on=labels)
        .groupBy("campaign_name", "game", verdict)
        .agg(count("*").alias("claims"), count_distinct("user_id").alias("users"))
        .withColumn(
            "share",
            col("claims")
            / F.sum("claims").over(Window.partitionBy("campaign_name", "game")),
        )
    )
