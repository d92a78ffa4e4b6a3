"""Estimate the causal effect of social features on retention."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from playtrail.concurrency import run_concurrently
from playtrail.marts.metrics import paid_players
from playtrail.marts.players import PLAYER_KEY, with_social_start
from playtrail.marts.properties import SOCIAL_CHANNEL
from playtrail.marts.warehouse import Warehouse
from playtrail.models.classifier import Classifier
from playtrail.models.first_day import (
    CATEGORICAL_FEATURES,
    ENGAGEMENT_FEATURES,
    build_first_day_profiles,
)
from playtrail.sources.feeds import union_all
from playtrail.storage.scratch import materialize

_FOLDS = 2

# Standard normal quantile for a 95% confidence interval.
_Z_95 = 1.959964


def social_causal_effect(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate how a first-day social session affects a platform player's probability of returning within a week.

    Returns one row per game, plus a total row with a null game. ``raw_difference`` is the unadjusted
    difference in return rates. ``effect`` controls for game, country, device, entry point, paid
    acquisition and first-day engagement. It assumes no unobserved confounders and excludes any
    effect mediated by increased first-day engagement.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    eligible_players = build_first_day_profiles(warehouse).filter(
        (col("first_channel") == SOCIAL_CHANNEL)
        & (datediff(warehouse.last_play_day(), "acquisition_date") >= 7)
    )
    players = (
        with_social_start(
            eligible_players.join(
                paid_players(warehouse.labels()), list(PLAYER_KEY), "left"
            ),
            warehouse.participations(),
        )
        .withColumn("is_paid", isnotnull("campaign_name"))
        .withColumn("fold", pmod(xxhash64(*PLAYER_KEY), lit(_FOLDS)))
    )
    numeric_cols = (*ENGAGEMENT_FEATURES, "is_paid")
    effects = estimate_adjusted_effect(
        materialize(players),
        "is_social",
        "returned",
        numeric_cols,
        CATEGORICAL_FEATURES,
        "game",
    )
    return effects.withColumnsRenamed({"units": "players", "treated": "social_players"})


def estimate_adjusted_effect(
    df: DataFrame,
    treatment_col: str,
    outcome_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    group_col: str,
) -> DataFrame:
    """Estimate the treatment effect per ``group_col`` value and overall, using double machine learning.

    The boolean treatment and outcome are predicted from the covariates by cross-fitting on ``fold``.
    The effect is the slope of the outcome residuals regressed on the treatment residuals. This
    downweights units with propensity scores near 0 or 1, where treated and control units lack overlap.
    """

    def predict_out_of_fold(fold: int) -> DataFrame:
        train_df = df.filter(col("fold") != fold)
        predict_treatment, predict_outcome = run_concurrently(
            df.sparkSession,
            lambda: Classifier(treatment_col, numeric_cols, categorical_cols).fit(
                train_df, "expected_treatment"
            ),
            lambda: Classifier(outcome_col, numeric_cols, categorical_cols).fit(
                train_df, "expected_outcome"
            ),
        )
        return predict_outcome(predict_treatment(df.filter(col("fold") == fold)))

    fold_predictions = run_concurrently(
        df.sparkSession, *(partial(predict_out_of_fold, fold) for fold in range(_FOLDS))
    )
    residuals = union_all(fold_predictions).selectExpr(
        group_col,
        f"{treatment_col} AS is_treated",
        f"double({outcome_col}) AS result",
        f"double({treatment_col}) - expected_treatment AS t",
        f"double({outcome_col}) - expected_outcome AS y",
    )
    # The raw difference and the effect are null unless a group has both treated and control units.
    sums = residuals.rollup(group_col).agg(
        count("*").alias("units"),
        count_if("is_treated").alias("treated"),
        expr(
            "avg(IF(is_treated, result, NULL)) - avg(IF(is_treated, NULL, result)) AS raw_difference"
        ),
        *(
            expr(f"sum({' * '.join(factors)}) AS {factors}")
            for factors in ("tt", "ty", "ttyy", "ttty", "tttt")
        ),
    )
    return (
        sums.withColumn(
            "effect", expr("IF(raw_difference IS NULL, NULL, try_divide(ty, tt))")
        )
        .withColumn(
            "std_error",
            expr(
                "try_divide(sqrt(abs(ttyy - 2 * effect * ttty + effect * effect * tttt)), tt)"
            ),
        )
        .select(group_col, "units", "treated", "raw_difference", "effect", "std_error")
        .withColumn("effect_low", col("effect") - _Z_95 * col("std_error"))
        .withColumn("effect_high", col("effect") + _Z_95 * col("std_error"))
    )
