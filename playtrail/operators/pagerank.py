"""Weighted PageRank, solved to a given tolerance.

The ranks are proportional to the solution of ``score = 1 + flow(score)``, where ``flow`` propagates each
node's damped score along its outgoing edges. Dangling nodes therefore need no special
handling: normalising by the total at the end redistributes their rank evenly.

Propagating the ``residual`` shrinks it only by the damping factor at each step. To converge faster,
each round runs a few steps and takes their best linear combination instead of their plain sum
(reduced rank extrapolation), which needs less than half as many passes over the edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull

from playtrail.operators.joins import SkewedFacts, skew_join
from playtrail.storage.scratch import materialize

_STEPS_PER_ROUND = 12
_STEP_COLUMNS = tuple(f"step{index}" for index in range(_STEPS_PER_ROUND + 1))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``edges`` with ``source``, ``target`` and a positive ``weight``.

    Iteration stops when no residual exceeds ``tolerance``, which also bounds the relative error of
    every score. ``edges`` is read several times.
    """
    nodes = materialize(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (source, weight)")
        .groupBy("source")
        .agg(
            F.sum("weight").alias("outgoing"),
            bool_or(isnull("weight")).alias("receives"),
        )
    )
    share = (damping * col("weight") / col("outgoing")).alias("share")
    edge_shares = skew_join(edges, nodes, ["source"]).select(
        "source", "target", "receives", share
    )
    # Self-loops with a null share carry each node's own columns through the shuffle at each step.
    self_loops = nodes.filter("receives").selectExpr(
        "source", "source AS target", "receives"
    )
    links = materialize(edge_shares.unionByName(self_loops, allowMissingColumns=True))

    # Nodes with no incoming edges keep a score of 1, so their edges are counted once and left out of the iteration.
    transitions = SkewedFacts(links.filter("receives"), ["source"])
    state = links.groupBy(expr("target AS node")).agg(
        expr("0D AS score"), expr("1 + sum(IF(receives, 0, share)) AS step0")
    )
    max_residual = math.inf
    while max_residual > tolerance:
        residuals = materialize(_propagate_residual(transitions, state))
        weights, max_residual = _choose_step_weights(residuals)
        state = residuals.selectExpr(
            "node",
            f"score + {_weighted_sum_sql(weights)} AS score",
            f"{_residual_sql(weights)} AS step0",
        )
    scores = state.select("node", "score").union(
        nodes.filter("NOT receives").selectExpr("source", "1D")
    )
    return scores.select(
        "node", (col("score") / scores.agg(F.sum("score")).scalar()).alias("rank")
    )


def _propagate_residual(transitions: SkewedFacts, state: DataFrame) -> DataFrame:
    """Add one column per step with the amount of the ``step0`` residual reaching each node after that many hops."""
    for index, (prev_col, step_col) in enumerate(
        zip(_STEP_COLUMNS, _STEP_COLUMNS[1:]), start=1
    ):
        passthrough_cols = (
            expr(f"max(IF(share IS NULL, {name}, NULL)) AS {name}")
            for name in ("score", *_STEP_COLUMNS[:index])
        )
        by_target = transitions.join(state.withColumnRenamed("node", "source")).groupBy(
            expr("target AS node")
        )
        state = by_target.agg(
            *passthrough_cols,
            expr(f"coalesce(sum(share * {prev_col}), 0D) AS {step_col}"),
        )
    return state


def _choose_step_weights(residuals: DataFrame) -> tuple[np.ndarray, float]:
    """Return the step weights and the maximum residual left after applying them.

    Falls back to the plain sum whenever extrapolation does no better, which guarantees convergence.
    """
    candidates = (np.ones(_STEPS_PER_ROUND), _least_squares_weights(residuals))
    norms = (
        f"{norm}(abs({_residual_sql(weights)}))"
        for weights in candidates
        for norm in ("sum", "max")
    )
    plain_sum, plain_max, fitted_sum, fitted_max = (
        norm or 0.0 for norm in residuals.selectExpr(*norms).first()
    )
    return (
        (candidates[1], fitted_max)
        if fitted_sum < plain_sum
        else (candidates[0], plain_max)
    )


def _least_squares_weights(residuals: DataFrame) -> np.ndarray:
    """Solve for the weights that minimise the squared residual, using the steps' Gram matrix collected as one row."""
    rows, columns = np.triu_indices(len(_STEP_COLUMNS))
    inner_products = residuals.selectExpr(
        *(
            f"sum({_STEP_COLUMNS[i]} * {_STEP_COLUMNS[j]})"
            for i, j in zip(rows, columns)
        )
    ).first()
    gram = np.zeros((len(_STEP_COLUMNS), len(_STEP_COLUMNS)))
    gram[rows, columns] = gram[columns, rows] = [
        value or 0.0 for value in inner_products
    ]
    # Adding a step to the score subtracts that step from the residual and adds the next one.
    diff_matrix = np.eye(_STEPS_PER_ROUND, len(_STEP_COLUMNS)) - np.eye(
        _STEPS_PER_ROUND, len(_STEP_COLUMNS), k=1
    )
    return np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[0], rcond=None
    )[0]


def _residual_sql(weights: np.ndarray) -> str:
    return _weighted_sum_sql(np.append(1.0, weights) - np.append(weights, 0.0))


def _weighted_sum_sql(weights: Sequence[float]) -> str:
    return " + ".join(
        f"{weight:.17e}D * {step_col}"
        for weight, step_col in zip(weights, _STEP_COLUMNS)
    )
