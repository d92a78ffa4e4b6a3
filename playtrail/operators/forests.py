"""Traversal of trees stored as ``node`` to ``parent`` links, using pointer doubling.

Each pass doubles the distance covered, so a chain of a million links takes twenty passes, and
no pass holds more than one row per node. Each pass is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize

# Enough doublings to cover any depth that fits in an int.
_MAX_PASSES = 31


class Forest:
    """A forest built from ``parent_links``, which must have at most one row per ``node`` and be cheap to re-read."""

    def __init__(self, parent_links: DataFrame):
        # After pass k, each node points to either its root or the ancestor 2**k links above it.
        self._passes = [
            parent_links.selectExpr(
                "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
            )
        ]
        for _ in range(_MAX_PASSES):
            self._passes.append(materialize(_jump_pointers(self._passes[-1])))
            if self._passes[-1].filter("NOT arrived").isEmpty():
                return
        raise ValueError("the links contain a cycle")

    def roots(self) -> DataFrame:
        """Return the ``root`` and ``depth`` of every ``node`` that has a parent."""
        return self._passes[-1].selectExpr(
            "node", "ancestor AS root", "int(depth) AS depth"
        )

    def descendants(self) -> DataFrame:
        """Count the ``descendants`` at any depth for every ``node``, including roots."""
        # Pass k starts with counts of the descendants fewer than 2**k links below and doubles that range.
        counts = self._passes[0].selectExpr("node", "0L AS descendants")
        for pointers in self._passes[:-1]:
            propagated = pointers.filter("NOT arrived").join(counts, "node")
            combined = counts.unionByName(
                propagated.selectExpr(
                    "ancestor AS node", "descendants + 1 AS descendants"
                )
            )
            counts = materialize(
                combined.groupBy("node").agg(F.sum("descendants").alias("descendants"))
            )
        return counts


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    ancestor_pointers = pointers.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, arrived) AS above"
    )
    advanced = skew_join(
        pointers.filter("NOT arrived"), ancestor_pointers, ["ancestor"], "left"
    ).selectExpr(
        "node",
        "coalesce(above.ancestor, ancestor) AS ancestor",
        "depth + coalesce(above.depth, 0) AS depth",
        "coalesce(above.arrived, true) AS arrived",
    )
    return advanced.unionByName(pointers.filter("arrived"))
