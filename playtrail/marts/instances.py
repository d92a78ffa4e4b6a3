"""Social instances: which user took part in which social session on which day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playtrail.functions.dates import utc_day
from playtrail.operators.firsts import earliest_rows
from playtrail.sources.feeds import SOCIAL_START_DATE
from playtrail.sources.schemas import parse_schema
from playtrail.sources.scope import FULL_HISTORY, Scope, on_or_after
from playtrail.storage.tables import TableSpec

SOCIAL_INSTANCES = TableSpec(
    "social_instances",
    parse_schema(
        "date date, time timestamp, user_id string, game string, country_code string, social_session_id string"
    ),
    day="date",
    cluster_by=("game", "country_code"),
    appendable=True,
)

# Event types that indicate participation in a social session.
SOCIAL_EVENTS = (
    "game_play_start",
    "context_change",
    "player_online_message",
    "social_display_show",
    "social_plugin_invite",
)

# A session id is unique only within its game.
SOCIAL_SESSION_KEY = ("game", "social_session_id")
PARTICIPANT_KEY = (*SOCIAL_SESSION_KEY, "user_id")

_EARLIEST_TIME = "IF(bool_or(time IS NULL), NULL, min(time)) AS time"


def filter_participation_events(social_events: DataFrame) -> DataFrame:
    """Filter to participation events with a non-null social session id."""
    return social_events.filter(
        col("social_session_id").isNotNull() & col("event").isin(*SOCIAL_EVENTS)
    )


def get_first_events_per_feed_day(events: DataFrame) -> DataFrame:
    """Return each participant's earliest event per feed ``date``, keeping one per country on ties.

    Null times sort first. Events are pre-aggregated by country before ranking, so hot keys and
    duplicates cannot overload a single task. The result is partitioned by participant, so
    downstream per-participant steps can reuse the partitioning.
    """
    per_country = events.groupBy("date", *PARTICIPANT_KEY, "country_code").agg(
        expr(_EARLIEST_TIME)
    )
    return earliest_rows(
        per_country.repartition(*PARTICIPANT_KEY), [*PARTICIPANT_KEY, "date"]
    )


def social_instances(social_events: DataFrame) -> DataFrame:
    """Return the deduplicated first events per feed day, dated by event time rather than arrival date."""
    first_events = (
        get_first_events_per_feed_day(filter_participation_events(social_events))
        .drop("date")
        .distinct()
    )
    return first_events.withColumn("date", utc_day("time")).select(
        *SOCIAL_INSTANCES.schema
    )


def participations(social_events: DataFrame) -> DataFrame:
    """Return instances without country, using one shuffle and no ranking. May contain duplicates."""
    first_events = (
        filter_participation_events(social_events)
        .groupBy("date", *PARTICIPANT_KEY)
        .agg(expr(_EARLIEST_TIME))
    )
    return first_events.withColumn("date", utc_day("time"))


def filter_plausible_dates(
    instances: DataFrame, scope: Scope = FULL_HISTORY
) -> DataFrame:
    """Filter instances for downstream marts, so a null time or a clock reset to 1970 cannot determine a creator."""
    return instances.filter(on_or_after("date", scope.first_day(SOCIAL_START_DATE)))
