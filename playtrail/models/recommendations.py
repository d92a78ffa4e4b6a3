"""Cross-promotion recommendations for each user, based on game co-occurrence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    size,
    sort_array,
    zeroifnull,
)

from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.firsts import top_ranked
from playtrail.operators.joins import skew_join
from playtrail.plans.full import get_or_build_user_properties
from playtrail.storage.scratch import materialize

RECOMMENDATIONS = 3
DEFAULT_LAST_TRAINING_DAY = date(2022, 4, 9)

# Smoothing prior: each game gets this many pseudo-players, whose other games follow overall popularity.
_PRIOR_PLAYERS = 10


def next_game_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    until: date = DEFAULT_LAST_TRAINING_DAY,
) -> DataFrame:
    """Recommend each user's three most likely next games, training on players acquired on or before ``until``."""
    players = get_or_build_user_properties(Warehouse(spark, data_dir, warehouse_dir))
    return recommend_games(
        players.filter(col("acquisition_date") <= until).select(*PLAYER_KEY)
    )


def recommend_games(players: DataFrame) -> DataFrame:
    """Return the top unplayed games per ``user_id``, starting at ``game_rank`` 1; ties are broken by ascending name.

    Each of a user's games votes for other games in proportion to their co-occurrence among its players. Users with
    the same set of games (a portfolio) get the same recommendations, so these are computed once per portfolio.
    """
    users = materialize(
        players.groupBy("user_id").agg(
            sort_array(collect_list("game")).alias("portfolio")
        )
    )
    portfolios = materialize(users.groupBy("portfolio").agg(count("*").alias("users")))
    owned_games = portfolios.withColumn("own", explode("portfolio"))
    game_stats = materialize(
        owned_games.groupBy("own").agg(
            (F.sum("users") / players.count()).alias("popularity"),
            (F.sum(col("users") * (size("portfolio") - 1)) + _PRIOR_PLAYERS).alias(
                "voters"
            ),
        )
    )
    cooccurrences = (
        owned_games.withColumn("game", explode("portfolio"))
        .groupBy("own", "game")
        .agg(F.sum("users").alias("both"))
    )
    owned_games = skew_join(owned_games, game_stats.drop("popularity"), ["own"])
    votes = skew_join(owned_games, cooccurrences, ["own"]).select(
        "portfolio", "game", expr("both / voters AS votes")
    )

    # Games with no votes are ranked by popularity alone, so only the most popular ones need to be candidates.
    num_candidates = RECOMMENDATIONS + (
        portfolios.agg(F.max(size("portfolio"))).first()[0] or 0
    )
    popular_games = (
        game_stats.orderBy(desc("popularity"), "own")
        .limit(num_candidates)
        .agg(collect_list("own"))
        .scalar()
    )
    priors = owned_games.groupBy("portfolio").agg(
        F.sum(_PRIOR_PLAYERS / col("voters")).alias("prior")
    )
    scores = (
        votes.unionByName(
            priors.withColumn("game", explode(popular_games)), allowMissingColumns=True
        )
        .filter("NOT array_contains(portfolio, game)")
        .groupBy("portfolio", "game")
        .agg(F.sum(zeroifnull("votes")).alias("votes"), F.max("prior").alias("prior"))
        .withColumn("prior", F.max("prior").over(Window.partitionBy("portfolio")))
    )
    scores = skew_join(
        materialize(scores),
        game_stats.selectExpr("own AS game", "popularity"),
        ["game"],
    )
    order_by = [expr("round(votes + prior * popularity, 12)").desc(), "game"]
    recommendations = top_ranked(scores, ["portfolio"], order_by, RECOMMENDATIONS)
    return skew_join(users, recommendations, ["portfolio"]).selectExpr(
        "user_id", "rank AS game_rank", "game"
    )
