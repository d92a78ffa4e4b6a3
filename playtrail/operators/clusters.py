"""Connected components and community detection by iterative graph contraction.

At each level, nodes pick a neighbour as their parent, the resulting trees are contracted into their roots,
and the edges are relabelled. The graph shrinks at every level, and because a hub's edges are
aggregated or salted like any other hot key, no task ever holds a whole neighbourhood.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from playtrail.operators.forests import Forest
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``cluster``: the smallest node connected to it by ``edges`` between ``a`` and ``b``.

    Each node merges into its smallest neighbour if that neighbour is smaller than the node itself. This at least
    halves the number of non-isolated nodes every two levels, regardless of the graph's diameter.
    """
    levels = []
    while not (edges := materialize(_canonicalize_edges(edges))).isEmpty():
        parent_links = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        levels.append(Forest(materialize(parent_links)).roots())
        edges = _contract_edges(edges, levels[-1])
    return _assign_cluster_labels(nodes, levels)


def communities(nodes: DataFrame, edges: DataFrame, min_share: float) -> DataFrame:
    """Label each ``node`` with a ``cluster``: its community's representative, given edges (``a``, ``b``, ``weight``).

    Uses affinity clustering. A cluster's closest neighbour has the highest edge weight normalised by both
    clusters' total weights, which down-weights edges to hubs. The smaller cluster merges into it if the edge
    holds at least ``min_share`` of its weight and is stronger than expected by chance. Unlike modularity
    alone, this rule finds the same small communities regardless of the size of the rest of the graph.
    """
    adjacency = edges.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "double(weight) AS weight"
    )
    levels = []
    while True:
        adjacency = materialize(
            adjacency.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
        parent_links = materialize(_closest_neighbours(adjacency, min_share))
        if parent_links.isEmpty():
            return _assign_cluster_labels(nodes, levels)
        levels.append(Forest(parent_links).roots())
        adjacency = _contract_edges(adjacency, levels[-1])


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _closest_neighbours(adjacency: DataFrame, min_share: float) -> DataFrame:
    volumes = adjacency.groupBy("a").agg(F.sum("weight").alias("volume"))
    with_volumes = skew_join(adjacency.filter("a != b"), volumes, ["a"])
    with_volumes = skew_join(
        with_volumes, volumes.toDF("b", "other_volume"), ["b"], measured_on=adjacency
    )
    expected_weight = (
        col("volume") * col("other_volume") / adjacency.agg(F.sum("weight")).scalar()
    )
    return (
        with_volumes.filter(
            col("weight")
            >= greatest(min_share * least("volume", "other_volume"), expected_weight)
        )
        .groupBy("a", "volume")
        .agg(
            expr(
                "max(struct(weight / sqrt(volume * other_volume) AS closeness, other_volume, b)) AS closest"
            )
        )
        .filter(
            "closest.other_volume > volume OR (closest.other_volume = volume AND closest.b > a)"
        )
        .selectExpr("a AS node", "closest.b AS parent")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return _map_to_roots(
        _map_to_roots(edges, "a", roots), "b", roots, measured_on=edges
    )


def _map_to_roots(
    df: DataFrame, node_col: str, roots: DataFrame, measured_on: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, if it has one."""
    lookup = roots.selectExpr(f"node AS {node_col}", "root AS _root")
    joined = skew_join(df, lookup, [node_col], "left", measured_on=measured_on)
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def _assign_cluster_labels(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node to its final root. Levels are composed in reverse so that each is read only once."""
    labelled = nodes.withColumn("cluster", col("node"))
    if not levels:
        return labelled
    *earlier_levels, final_roots = (roots.select("node", "root") for roots in levels)
    for roots in reversed(earlier_levels):
        final_roots = materialize(
            _map_to_roots(roots, "root", final_roots)
        ).unionByName(final_roots)
    return _map_to_roots(labelled, "cluster", final_roots)
