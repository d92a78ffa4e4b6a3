"""Graph analytics on user interactions in social sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, least

from playtrail.marts.instances import filter_plausible_dates
from playtrail.marts.interactions import filter_visitor_interactions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.clusters import communities, connected_components
from playtrail.operators.joins import skew_join
from playtrail.operators.pagerank import pagerank
from playtrail.storage.scratch import materialize, materialize_result

# A community merges into a larger one only if the edges between them account for this share of its visits.
MIN_TIE_SHARE = 0.15


def creator_visitor_edges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate visits into creator-visitor edges per game, flagging reciprocal edges as ``mutual``."""
    visits = filter_visitor_interactions(
        Warehouse(spark, data_dir, warehouse_dir).visits()
    )
    edges = visits.groupBy("game", "session_creator", "user_id").agg(
        count_distinct("social_session_id").alias("social_sessions"),
        count_distinct("date_interaction").alias("active_days"),
        F.min("date_interaction").alias("first_date"),
        F.max("date_interaction").alias("last_date"),
    )
    endpoints = ("session_creator", "user_id")
    pair_window = Window.partitionBy("game", least(*endpoints), greatest(*endpoints))
    return edges.withColumn("mutual", count("*").over(pair_window) == 2)


def creator_influence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each user's influence by running PageRank on the visit graph.

    Edges point from visitors to creators, and the ``influence`` scores sum to 1.
    """
    edges = _build_visit_edges(Warehouse(spark, data_dir, warehouse_dir))
    in_degrees = edges.groupBy(col("target").alias("node")).count()
    ranks = materialize_result(spark, lambda: pagerank(edges)).join(
        in_degrees, "node", "left"
    )
    return ranks.selectExpr(
        "node AS user_id", "rank AS influence", "coalesce(count, 0) AS visitors"
    )


def social_components(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the connected components of users linked by shared social sessions.

    The graph is bipartite: each session is a node, so it adds one edge per user rather than one per pair of users.
    """
    instances = filter_plausible_dates(
        Warehouse(spark, data_dir, warehouse_dir).participations()
    )
    # The prefixes sort users before sessions, so a component's minimum node is its lowest user id.
    # Length-prefixing the game name prevents collisions between session node ids.
    edges = instances.filter(
        "game IS NOT NULL AND user_id != '' AND social_session_id != ''"
    ).selectExpr(
        "concat('0', user_id) AS a",
        "concat('1', length(game), ':', game, social_session_id) AS b",
    )
    users = materialize_result(
        spark,
        lambda: connected_components(edges.selectExpr("a AS node").distinct(), edges),
    )
    return skew_join(users, users.groupBy("cluster").count(), ["cluster"]).selectExpr(
        "substr(node, 2) AS user_id",
        "substr(cluster, 2) AS component_id",
        "count AS component_size",
    )


def social_communities(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_share: float = MIN_TIE_SHARE,
) -> DataFrame:
    """Detect communities of creators and visitors who mostly play with one another.

    Returns one row per user. ``community_id`` is the community's lowest user id, and ``inside_share`` is
    the fraction of the user's incoming and outgoing visits that stay within the community. A lower
    ``min_share`` produces larger communities.
    """
    edges = _build_visit_edges(Warehouse(spark, data_dir, warehouse_dir)).toDF(
        "a", "b", "weight"
    )
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    users = materialize_result(spark, lambda: communities(nodes, edges, min_share))
    clusters = users.groupBy("cluster").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )

    labeled = skew_join(edges, users.selectExpr("node AS a", "cluster AS of_a"), ["a"])
    labeled = skew_join(
        labeled,
        users.selectExpr("node AS b", "cluster AS of_b"),
        ["b"],
        measured_on=edges,
    )
    inside_shares = (
        labeled.selectExpr(
            "stack(2, a, of_a, b, of_b) AS (user_id, cluster)",
            "weight",
            "of_a = of_b AS is_inside",
        )
        .groupBy("user_id", "cluster")
        .agg(expr("sum(IF(is_inside, weight, 0)) / sum(weight) AS inside_share"))
    )
    members = skew_join(inside_shares, clusters, ["cluster"], measured_on=users)
    return members.select("user_id", "community_id", "community_size", "inside_share")


def _build_visit_edges(warehouse: Warehouse) -> DataFrame:
    """Build edges from visitor (``source``) to creator (``target``), weighted by sessions visited across all games."""
    visits = filter_visitor_interactions(warehouse.visits()).selectExpr(
        "user_id AS source", "session_creator AS target", "game", "social_session_id"
    )
    return materialize(
        visits.distinct().groupBy("source", "target").agg(count("*").alias("weight"))
    )
