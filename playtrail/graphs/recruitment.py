"""Traversal of recruitment trees of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from playtrail.analytics.virality import recruits
from playtrail.marts.metrics import paid_players
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.forests import Forest
from playtrail.storage.scratch import materialize


def viral_generations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the root recruiter, generation and descendant count of each player in a recruitment tree."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    forest = _build_recruitment_forest(recruits(warehouse, warehouse.players()))
    players = forest.descendants().join(forest.roots(), "node", "left")
    return players.selectExpr(
        "node.*",
        "coalesce(root, node).user_id AS root_user_id",
        "coalesce(depth, 0) AS generation",
        "descendants",
    )


def campaign_viral_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the organic players recruited, directly or transitively, by each campaign's paid players."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    paid = paid_players(warehouse.labels())
    # Drop each paid player's parent edge so that recruits are rooted at their nearest paid ancestor.
    forest = _build_recruitment_forest(
        recruits(warehouse, warehouse.players()).join(
            paid, list(PLAYER_KEY), "left_anti"
        )
    )
    tree_stats = (
        forest.roots()
        .groupBy("root.user_id", "root.game")
        .agg(
            expr("count_if(depth = 1) AS direct"),
            count("*").alias("size"),
            F.max("depth").alias("height"),
        )
    )
    return (
        paid.join(tree_stats, list(PLAYER_KEY), "left")
        .fillna(0)
        .groupBy("game", "campaign_name")
        .agg(
            count("*").alias("paid_players"),
            F.sum("direct").alias("direct_recruits"),
            F.sum("size").alias("all_recruits"),
            F.max("height").alias("max_distance"),
        )
    )


def _build_recruitment_forest(referrals: DataFrame) -> Forest:
    edges = referrals.selectExpr(
        "struct(user_id, game) AS node", "struct(recruiter AS user_id, game) AS parent"
    )
    return Forest(materialize(edges))
