"""Behavioural player segmentation with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit, struct

from playtrail.concurrency import run_concurrently
from playtrail.marts.players import PLAYER_KEY, active_days, filter_player_rows
from playtrail.marts.warehouse import Warehouse
from playtrail.sources.feeds import PURCHASE_EVENT
from playtrail.storage.scratch import materialize

HABITS = ("sessions", "active_days", "purchases", "social_sessions")

# K-means converges to a local optimum, so fit once per seed and keep the lowest-cost result.
_SEEDS = (1, 2, 3)


def player_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster players by play, purchase and social activity; a higher ``segment`` means higher engagement."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    events = filter_player_rows(warehouse.play_events())
    feature_dfs = (
        active_days(events).groupBy(*PLAYER_KEY).agg(count("*").alias("active_days")),
        events.filter(col("event") == PURCHASE_EVENT)
        .groupBy(*PLAYER_KEY)
        .agg(count_distinct("time").alias("purchases")),
        warehouse.participations()
        .groupBy(*PLAYER_KEY)
        .agg(count_distinct("social_session_id").alias("social_sessions")),
    )
    players = warehouse.players().select(*PLAYER_KEY, "sessions")
    for feature_df in feature_dfs:
        players = players.join(feature_df, list(PLAYER_KEY), "left")
    return segment_by_counts(materialize(players.fillna(0)), HABITS, segments)


def segment_by_counts(
    df: DataFrame, count_cols: Sequence[str], segments: int
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed, standardised ``count_cols``.

    Most rows have the same counts as many others, so only distinct points are clustered, weighted
    by row count. No segment is empty as long as there are at least ``segments`` distinct points.
    """
    points = materialize(df.groupBy(*count_cols).count())
    if len(points.take(2)) < 2:
        return df.withColumn("segment", lit(0))
    feature_stats = df.agg(
        *(
            expr(f"array(avg(log1p({name})), stddev_pop(log1p({name})))")
            for name in count_cols
        )
    ).first()
    scaled_features = (
        f"(log1p({name}) - {mean:.17e}D) / {stddev:.17e}D" if stddev > 1e-12 else "0D"
        for name, (mean, stddev) in zip(count_cols, feature_stats)
    )
    point = expr(f"array({', '.join(scaled_features)})")
    points = points.withColumn("point", point)
    fits = run_concurrently(
        df.sparkSession,
        *(partial(_fit_kmeans, points, segments, seed) for seed in _SEEDS),
    )
    centroids = _refine_centroids(
        points, min(fits, key=lambda fit: fit[0])[1], segments
    )
    return (
        df.withColumn("point", point)
        .withColumn("segment", _nearest_centroid(centroids)["segment"])
        .drop("point")
    )


def _fit_kmeans(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, list[np.ndarray]]:
    kmeans = KMeans(k=segments, seed=seed, weightCol="count", maxIter=50)
    model = kmeans.fit(points.withColumn("features", array_to_vector(col("point"))))
    return model.summary.trainingCost, model.clusterCenters()


def _refine_centroids(
    points: DataFrame, centroids: Sequence[Sequence[float]], segments: int
) -> list[Sequence[float]]:
    """Return converged centroids with no empty clusters, sorted by increasing engagement.

    Spark's k-means can return too few centroids or an empty cluster. In that case, the point farthest
    from its centroid becomes a new centroid, and the means are recomputed until they converge.
    """
    weighted_means = [
        expr(f"sum(point[{axis}] * count) / sum(count)")
        for axis in range(len(centroids[0]))
    ]
    while True:
        clusters = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.segment"
        )
        cluster_stats = sorted(
            clusters.agg(
                array(*weighted_means), F.max(struct("nearest.distance", "point"))
            ).collect()
        )
        previous, centroids = centroids, [mean for _, mean, _ in cluster_stats]
        max_distance, outlier = max(farthest for _, _, farthest in cluster_stats)
        converged = len(centroids) == len(previous) and np.allclose(
            centroids, previous, rtol=0, atol=1e-9
        )
        if converged and (len(centroids) == segments or max_distance < 1e-12):
            return sorted(centroids, key=sum)
        if converged:
            centroids.append(outlier)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` and ``segment`` of the centroid nearest to the ``point`` column."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(point[{axis}] - {value:.17e}D, 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)}))")
