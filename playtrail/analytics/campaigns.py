"""Campaign reach through social sessions created by the players each campaign acquired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, expr, grouping_id, lit

from playtrail.marts.instances import SOCIAL_SESSION_KEY
from playtrail.marts.interactions import SESSION_INTERACTIONS
from playtrail.marts.metrics import (
    ATTRIBUTION_KEY,
    IS_INSTALL,
    campaign_metrics,
    claims,
)
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize

# Maps each rollup level to the label columns it groups by.
ROLLUP_LEVELS = {
    "ad": ("campaign_name", "adset_id", "ad_id"),
    "adset": ("campaign_name", "adset_id"),
    "campaign": ("campaign_name",),
    "total": (),
}


def interactions_visitor_acquisition(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return interactions with the visitor's ``acquisition_date`` and a separate ``creator_acquisition_date``."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    interactions = warehouse.interactions().withColumnRenamed(
        "acquisition_date", "creator_acquisition_date"
    )
    enriched = skew_join(
        interactions,
        warehouse.acquisitions(),
        PLAYER_KEY,
        "left",
        measured_on=warehouse.instances(),
    )
    return enriched.select(*SESSION_INTERACTIONS.schema, "creator_acquisition_date")


def campaign_metrics_visitor_installs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute campaign metrics with newly acquired visitors as installs, attributing ads only within their own game."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    enriched = skew_join(
        warehouse.visits(),
        warehouse.acquisitions(),
        PLAYER_KEY,
        "left",
        measured_on=warehouse.instances(),
    )
    return campaign_metrics(
        materialize(enriched), warehouse.labels(), on=(*ATTRIBUTION_KEY, "game")
    )


def get_campaign_visits(warehouse: Warehouse) -> DataFrame:
    """Return interactions of known users, one row per ``campaign_name`` the session's creator is attributed to."""
    visits = warehouse.visits().filter("user_id IS NOT NULL")
    return skew_join(
        visits, claims(warehouse.labels(), ["campaign_name"]), ATTRIBUTION_KEY
    )


def campaign_reach_by_age(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct users reached per campaign and game, at each session age and cumulatively."""
    campaign_key = ["campaign_name", "game"]
    visits = get_campaign_visits(Warehouse(spark, data_dir, warehouse_dir))
    entities = visits.selectExpr(
        *campaign_key,
        "session_age",
        "stack(2, true, user_id, false, social_session_id) AS (is_user, member)",
    ).distinct()
    first_age = F.min("session_age").over(
        Window.partitionBy(*campaign_key, "is_user", "member")
    )
    reach_by_age = (
        entities.withColumn("first_age", first_age)
        .groupBy(*campaign_key, "session_age")
        .agg(
            expr("count_if(is_user) AS users"),
            expr("count_if(NOT is_user) AS social_sessions"),
            expr("count_if(is_user AND session_age = first_age) AS first_reached"),
        )
    )
    running_window = Window.partitionBy(*campaign_key).orderBy("session_age")
    return reach_by_age.withColumn(
        "cumulative_users", F.sum("first_reached").over(running_window)
    ).drop("first_reached")


def campaign_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct creators, sessions, users and installs over all days, by ad, ad set, campaign and in total.

    Summing the daily metrics instead would count a user once per day, session and ad.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    interactions = materialize(
        warehouse.interactions().selectExpr(
            *ATTRIBUTION_KEY,
            *SOCIAL_SESSION_KEY,
            "user_id",
            f"{IS_INSTALL} AS is_install",
        )
    )
    # Unpivot the counted entities and deduplicate them per creator before the ad join and grouping sets fan them out.
    entity_key = ["kind", "game", "name"]
    entities = (
        interactions.selectExpr(
            *ATTRIBUTION_KEY,
            "is_install",
            """stack(
                3, 'creator', NULL, session_creator, 'session', game, social_session_id, 'user', NULL, user_id
            ) AS (kind, game, name)""",
        )
        .filter("name IS NOT NULL")
        .groupBy(*ATTRIBUTION_KEY, *entity_key)
        .agg(bool_or("is_install").alias("is_install"))
    )
    ad_key = ROLLUP_LEVELS["ad"]
    # Each level omits one more column than the previous one, so the grouping ID's bit count is the level index.
    level = lit(list(ROLLUP_LEVELS))[bit_count(grouping_id())]
    return (
        skew_join(
            entities,
            claims(warehouse.labels(), ad_key),
            ATTRIBUTION_KEY,
            measured_on=interactions,
        )
        .groupingSets(
            [[*columns, *entity_key] for columns in ROLLUP_LEVELS.values()],
            *ad_key,
            *entity_key,
        )
        .agg(level.alias("level"), bool_or("is_install").alias("is_install"))
        .groupBy("level", *ad_key)
        .agg(
            expr("count_if(kind = 'creator') AS creators"),
            expr("count_if(kind = 'session') AS social_sessions"),
            expr("count_if(kind = 'user') AS users"),
            expr("count_if(kind = 'user' AND is_install) AS installs_new"),
        )
    )
