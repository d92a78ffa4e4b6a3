"""Campaign metrics: social session users, attributed to the ads that acquired the session creators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from playtrail.operators.counts import count_distinct_where
from playtrail.operators.firsts import first_row
from playtrail.operators.joins import skew_join
from playtrail.storage.tables import TableSpec

AD_COLUMNS = ("campaign_name", "adset_id", "ad_id", "ad_name")
SESSION_AGES = range(8)
IS_INSTALL = "acquisition_date = date_interaction"

# Attribution is by creator and country, regardless of which game was advertised.
ATTRIBUTION_KEY = ("session_creator", "country_code")

_SESSION_DAY_KEY = (
    "date_interaction",
    "country_code",
    "game",
    "session_creator",
    "social_session_id",
)


def _build_measure_conditions(ages: Sequence[int]) -> dict[str, str]:
    """Map each measure name to the SQL predicate selecting the interactions whose users it counts."""
    return {
        "total_social_installs_new": IS_INSTALL,
        **{
            f"total_users_age{age}": f"{IS_INSTALL} AND session_age = {age}"
            for age in ages
        },
        "total_social_retarget": "true",
        **{f"d{age}_social_retarget": f"session_age = {age}" for age in ages},
    }


CAMPAIGN_METRICS = TableSpec(
    "campaign_metrics",
    {
        **dict.fromkeys((*_SESSION_DAY_KEY, *AD_COLUMNS), "string"),
        "date_interaction": "date",
        **dict.fromkeys(_build_measure_conditions(SESSION_AGES), "bigint"),
    },
    day="date_interaction",
    cluster_by=("game", "country_code"),
)


def filter_paid_labels(labels: DataFrame) -> DataFrame:
    """Filter acquisition labels to installs from paid campaigns."""
    return labels.filter("campaign_name IS NOT NULL")


def claims(
    labels: DataFrame, columns: Sequence[str], on: Sequence[str] = ATTRIBUTION_KEY
) -> DataFrame:
    """Return distinct paid ad ``columns`` per join key, with ``user_id`` renamed to ``session_creator``."""
    return (
        filter_paid_labels(labels)
        .withColumnRenamed("user_id", "session_creator")
        .select(*on, *columns)
        .distinct()
    )


def paid_players(labels: DataFrame) -> DataFrame:
    """Return the earliest attributed ``campaign_name`` per paid user and game, sorting null cohorts last."""
    first_attribution = first_row(isnull("cohort"), "cohort", "campaign_name")
    player_labels = filter_paid_labels(labels).filter(
        "user_id IS NOT NULL AND game IS NOT NULL"
    )
    return player_labels.groupBy("user_id", "game").agg(
        first_attribution["campaign_name"].alias("campaign_name")
    )


def campaign_metrics(
    interactions: DataFrame,
    labels: DataFrame,
    on: Sequence[str] = ATTRIBUTION_KEY,
    ages: Sequence[int] = SESSION_AGES,
) -> DataFrame:
    """Count distinct installs and returning users by session age, per day, session, creator and ad.

    Counts do not depend on the ad, so users are aggregated before the join. A viral session then
    contributes one row per day to the join instead of being recounted for each ad.
    """
    measures = _build_measure_conditions(ages)
    counts = count_distinct_where(interactions, _SESSION_DAY_KEY, "user_id", measures)
    attributed_counts = skew_join(
        counts, claims(labels, AD_COLUMNS, on), on, measured_on=interactions
    )
    return attributed_counts.selectExpr(*_SESSION_DAY_KEY, *AD_COLUMNS, *measures)
