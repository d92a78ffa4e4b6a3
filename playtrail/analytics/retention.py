"""Player retention and time to first purchase, measured in days since acquisition."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    expr,
    ln,
    product,
    regr_count,
    regr_intercept,
    regr_slope,
    try_divide,
)

from playtrail.marts.players import (
    COHORT_RETENTION,
    compute_retention_by_age,
    compute_cohort_retention,
    with_active_dates,
    with_social_start,
)
from playtrail.marts.properties import SOCIAL_CHANNEL
from playtrail.marts.warehouse import Warehouse

LIFT_AGES = (1, 3, 7, 14)
FITTED_AGES = range(1, 15)


def cohort_retention(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute and store each cohort's active player count by days since acquisition.

    Cohorts are defined by acquisition date, game, first country and first channel.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.store(
        COHORT_RETENTION,
        compute_cohort_retention(warehouse.players(), warehouse.player_days()),
    )


def social_retention_lift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare retention of platform players who joined a social session on their first day with those who did not.

    ``lift`` is the unadjusted ratio of the two rates; ``social_causal_effect`` adjusts for selection bias.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    platform_players = warehouse.players().filter(
        col("first_channel") == SOCIAL_CHANNEL
    )
    players = with_social_start(
        with_active_dates(platform_players, warehouse.player_days()),
        warehouse.participations(),
    )
    cohorts = compute_retention_by_age(
        players, ["game", "is_social"], LIFT_AGES, warehouse.last_play_day()
    )
    counts_by_age = cohorts.groupBy("game", "age").agg(
        expr("sum(IF(is_social, players, 0)) AS social_players"),
        expr("sum(IF(is_social, retained, 0)) AS social_retained"),
        expr("sum(IF(is_social, 0, players)) AS solo_players"),
        expr("sum(IF(is_social, 0, retained)) AS solo_retained"),
    )
    social_rate = try_divide("social_retained", "social_players")
    return counts_by_age.withColumn(
        "lift", try_divide(social_rate, try_divide("solo_retained", "solo_players"))
    )


def retention_curve_fit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a power law to the first two weeks of each game's retention curve and project it to day 30."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    players = with_active_dates(warehouse.players(), warehouse.player_days())
    # Age 0 is excluded from the fit, but every player has reached it, so it keeps games with no data points in the report.
    rates = (
        compute_retention_by_age(
            players, ["game"], (0, *FITTED_AGES), warehouse.last_play_day()
        )
        .groupBy("game", "age")
        .agg((F.sum("retained") / F.sum("players")).alias("rate"))
    )
    # ln(0) is null, and the regression skips nulls.
    log_rate, log_age = ln("rate"), ln("age")
    curves = rates.groupBy("game").agg(
        regr_count(log_rate, log_age).cast("int").alias("points"),
        regr_intercept(log_rate, log_age).alias("intercept"),
        regr_slope(log_rate, log_age).alias("slope"),
    )
    return curves.withColumn(
        "projected_d30", exp(col("intercept") + col("slope") * math.log(30))
    )


def time_to_first_purchase(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute a Kaplan-Meier estimate of cumulative payer conversion by game and age.

    Players who have not paid are right-censored: they count as at risk only through the last observed day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    duration = datediff(
        coalesce("first_purchase_date", warehouse.last_play_day()), "acquisition_date"
    )
    counts_by_age = (
        warehouse.players()
        .withColumn("age", duration)
        .groupBy("game", "age")
        .agg(
            count("*").alias("players"),
            count("first_purchase_date").alias("new_payers"),
        )
    )
    game_window = Window.partitionBy("game")
    survival_probability = product(1 - col("new_payers") / col("at_risk")).over(
        game_window.orderBy("age")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("players").over(game_window.orderBy(desc("age")))
        )
        .filter("new_payers > 0")
        .select(
            "game",
            "age",
            "at_risk",
            "new_payers",
            (1 - survival_probability).alias("payer_share"),
        )
    )
