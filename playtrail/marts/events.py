"""Event-level tables: harmonised play events, and the same events enriched with session properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from playtrail.functions.dates import micros_between
from playtrail.operators.joins import skew_join
from playtrail.sources.feeds import COMMON_COLUMNS
from playtrail.sources.schemas import parse_schema
from playtrail.storage.tables import TableSpec

PLAY_EVENTS = TableSpec(
    "play_events",
    {
        "feed": "int",
        "id": "string",
        **COMMON_COLUMNS,
        "ab_test": "string",
        "ab_group": "string",
    },
    day="date",
    in_day_order=True,
)

EVENT_COLUMNS = parse_schema(
    """feed int, date date, time timestamp, play_session_id string, channel string, game string, user_id string,
    event string"""
)
_SESSION_COLUMNS = parse_schema(
    """acquisition_date date, first_user_id string, first_country_code string, first_entry_point string,
    session_ab_test string, session_ab_group string, micros_in_session bigint"""
)

# The join already distributes events evenly; repartitioning by day would shuffle the same volume again.
ENRICHED_EVENTS = TableSpec(
    "events_enriched",
    {**EVENT_COLUMNS, **_SESSION_COLUMNS},
    day="date",
    regrouped=False,
)


def enrich(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join each event to the properties of its session and channel; unmatched events get nulls."""
    session_lookup = properties.filter("play_session_id IS NOT NULL").selectExpr(
        "id",
        "play_session_id",
        "acquisition_date",
        "acquisition_time",
        "first_user_id",
        "first_country_code",
        "first_entry_point",
        "ab_test AS session_ab_test",
        "ab_group AS session_ab_group",
    )
    # Events without a session cannot match, so skip computing their join key.
    keyed = events.select(
        when(isnotnull("play_session_id"), col("id")).alias("id"), *EVENT_COLUMNS
    )
    return (
        skew_join(
            keyed,
            session_lookup,
            ["id", "play_session_id"],
            "left",
            measured_on=events.select("play_session_id"),
        )
        .withColumn("micros_in_session", micros_between("acquisition_time", "time"))
        .selectExpr(*ENRICHED_EVENTS.schema)
    )
