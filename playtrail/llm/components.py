"""Connected components for graphs that are already close to star-shaped, such as near-duplicate graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized and have the endpoint columns ``a`` and ``b``.

    Edges are directed from the larger node to the smaller. Each iteration advances a node's minimum edge to its
    target's minimum neighbour (pointer jumping) and reattaches the node's other edges to that target. The edge
    count never grows and path lengths halve, so a cluster of duplicates converges in two or three iterations.
    Skew from high-degree nodes is handled by aggregation or salting.
    """
    directed_edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        distinct_edges = directed_edges.filter("node != root").distinct()
        parents = distinct_edges.groupBy("node").agg(F.min("root").alias("best"))
        with_parents = skew_join(
            distinct_edges, parents, ["node"], measured_on=directed_edges
        )
        with_ancestors = materialize(
            skew_join(
                with_parents,
                parents.toDF("root", "onward"),
                ["root"],
                "left",
                measured_on=directed_edges,
            )
        )
        if with_ancestors.filter("root != best OR onward IS NOT NULL").isEmpty():
            return with_ancestors.select("node", "root")
        endpoints_sql = "if(root = best, node, best), nvl(onward, root)"
        directed_edges = with_ancestors.selectExpr(
            f"greatest({endpoints_sql}) AS node", f"least({endpoints_sql}) AS root"
        )
