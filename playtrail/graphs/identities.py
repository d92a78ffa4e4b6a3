"""Identity resolution on the graph of accounts and the installations they were seen on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from playtrail.operators.clusters import connected_components
from playtrail.operators.joins import skew_join
from playtrail.sources.feeds import RawTables
from playtrail.storage.scratch import materialize, materialize_result


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts and the installations they share into connected components.

    Returns one row per account and per installation. ``group_user_id`` is the component's lowest account id,
    or null for an installation with no sign-ins.
    """
    id_pairs = (
        RawTables(spark, data_dir)
        .play_events()
        .select("user_id", "global_user_id")
        .distinct()
    )
    # The prefixes sort accounts before installations, so a component's minimum node is its lowest account id.
    edges = materialize(
        id_pairs.selectExpr(
            "concat('0', nullif(user_id, '')) AS a",
            "concat('1', nullif(global_user_id, '')) AS b",
        )
    )
    nodes = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .filter("node IS NOT NULL")
        .distinct()
    )
    components = materialize_result(spark, lambda: connected_components(nodes, edges))

    is_user = col("node").startswith("0")
    component_sizes = components.groupBy("cluster").agg(
        count_if(is_user).alias("users"), count_if(~is_user).alias("installations")
    )
    return skew_join(components, component_sizes, ["cluster"]).select(
        when(is_user, "user").otherwise("installation").alias("kind"),
        expr("substr(node, 2) AS node_id"),
        expr("IF(startswith(cluster, '0'), substr(cluster, 2), NULL) AS group_user_id"),
        "users",
        "installations",
    )
