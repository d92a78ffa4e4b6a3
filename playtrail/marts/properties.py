"""Session properties: each play session's initial attributes, milestones and experiment assignment.

Every property is a min or max of a per-event expression. Sessions of any size can therefore be
partially aggregated before the shuffle, and summaries of the same session can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from playtrail.functions.text import surrogate_key
from playtrail.operators.firsts import top_ranked
from playtrail.sources.feeds import PURCHASE_EVENT
from playtrail.sources.schemas import parse_schema
from playtrail.storage.tables import TableSpec

SESSION_PROPERTIES = TableSpec(
    "session_properties",
    parse_schema(
        """id string, play_session_id string, acquisition_date date, acquisition_time timestamp,
        first_country_code string, first_country_name string, first_app_version string, first_app_build bigint,
        first_global_user_id string, first_channel string, first_game string, first_user_id string,
        entry_timestamp timestamp, first_purchase_time timestamp, game_play_start_timestamp timestamp,
        entry_point_local_notification_open int, web_url string, first_entry_point string, ab_test string,
        ab_group string"""
    ),
    day="acquisition_date",
    appendable=True,
    indexed_by=("id",),
)
PROPERTIES_KEY = ("id", "play_session_id")

# Source events for session properties, in addition to those with the A/B test enrolment prefix.
PROPERTY_EVENTS = (
    "session_start",
    "local_notification_open",
    "device_info",
    "entry_point",
    "game_play_start",
    PURCHASE_EVENT,
)

# The channel on which social sessions take place.
SOCIAL_CHANNEL = "anonymous_channel"

# Maps each summary column to (aggregate function, per-event expression). Structs compare field by
# field with nulls first, which breaks timestamp ties deterministically.
_SUMMARY_AGGREGATES = {
    "first_event": (
        "min",
        "struct(time, date, country_code, country_name, app_version, app_build, global_user_id, channel, game)",
    ),
    "first_user": ("min", "IF(user_id IS NOT NULL, struct(time, user_id), NULL)"),
    "first_entry": (
        "min",
        "IF(entry_point IS NOT NULL, struct(time, entry_point), NULL)",
    ),
    "entered_at": ("min", "IF(event IN ('device_info', 'entry_point'), time, NULL)"),
    "purchased_at": ("min", f"IF(event = '{PURCHASE_EVENT}', time, NULL)"),
    "played_at": ("min", "IF(event = 'game_play_start', time, NULL)"),
    "notified": ("max", "IF(event = 'local_notification_open', 1, NULL)"),
    "greatest_url": ("max", "web_url"),
    "greatest_test": ("max", "ab_test"),
    "greatest_group": ("max", "ab_group"),
}

_PROPERTY_EXPRS = (
    "first_event.date AS acquisition_date",
    "first_event.time AS acquisition_time",
    "first_event.country_code AS first_country_code",
    "first_event.country_name AS first_country_name",
    "first_event.app_version AS first_app_version",
    "first_event.app_build AS first_app_build",
    "first_event.global_user_id AS first_global_user_id",
    "first_event.channel AS first_channel",
    "first_event.game AS first_game",
    "first_user.user_id AS first_user_id",
    "entered_at AS entry_timestamp",
    "purchased_at AS first_purchase_time",
    "played_at AS game_play_start_timestamp",
    "notified AS entry_point_local_notification_open",
    "lower(greatest_url) AS web_url",
    "first_entry.entry_point AS first_entry_point",
    "lower(greatest_test) AS ab_test",
    "lower(greatest_group) AS ab_group",
)


def is_property_event() -> Column:
    """Return a filter for session property events that supports Parquet predicate pushdown."""
    event = col("event")
    return event.isin(*PROPERTY_EVENTS) | (event.startswith("ab") & (event != "ab"))


def session_properties(events: DataFrame) -> DataFrame:
    """Return one row per play session and channel, each with the session-level properties."""
    return summaries_to_properties(summarize_sessions(events), *PROPERTIES_KEY)


def sessions(events: DataFrame) -> DataFrame:
    """Return one row of properties per play session, without ``id``."""
    summaries = (
        events.filter(is_property_event())
        .groupBy("play_session_id")
        .agg(*_build_summary_aggregates())
    )
    return summaries_to_properties(summaries, "play_session_id")


def deduplicate_sessions(properties: DataFrame) -> DataFrame:
    """Keep the earliest stored row per session, since values can differ across channels after insert-only runs."""
    return top_ranked(properties, ["play_session_id"], ["acquisition_date", "id"]).drop(
        "id", "rank"
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Compute the session-level summary for each ``id`` and ``play_session_id`` in a single shuffle."""
    channels = F.expr("collect_set(coalesce(channel, '')) AS channels")
    summaries = (
        events.filter(is_property_event())
        .groupBy("play_session_id")
        .agg(channels, *_build_summary_aggregates())
    )
    return _with_properties_key(summaries.withColumn("channel", explode("channels")))


def summarize_channels(events: DataFrame) -> DataFrame:
    """Compute a summary for each ``id`` and ``play_session_id`` from that channel's events only."""
    channel = F.expr("coalesce(channel, '') AS channel")
    return _with_properties_key(
        events.filter(is_property_event())
        .groupBy("play_session_id", channel)
        .agg(*_build_summary_aggregates())
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge all summaries of each session, returning one row per ``id`` and ``play_session_id``."""
    agg_exprs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _SUMMARY_AGGREGATES.items()
    )
    merged = summaries.groupBy("play_session_id").agg(
        collect_set("id").alias("ids"), *agg_exprs
    )
    return merged.selectExpr(
        "explode(ids) AS id", "play_session_id", *_SUMMARY_AGGREGATES
    )


def summaries_to_properties(summaries: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten summaries into property columns, preceded by the columns or SQL expressions in ``extra_exprs``."""
    return summaries.selectExpr(*extra_exprs, *_PROPERTY_EXPRS)


def get_platform_acquisitions(properties: DataFrame) -> DataFrame:
    """Return the earliest ``acquisition_date`` on the social platform for each user and game."""
    platform_sessions = properties.filter(
        col("first_channel") == SOCIAL_CHANNEL
    ).selectExpr("first_user_id AS user_id", "first_game AS game", "acquisition_date")
    return (
        platform_sessions.filter("user_id IS NOT NULL AND game IS NOT NULL")
        .groupBy("user_id", "game")
        .agg(F.min("acquisition_date").alias("acquisition_date"))
    )


def _build_summary_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in _SUMMARY_AGGREGATES.items()
    ]


def _with_properties_key(summaries: DataFrame) -> DataFrame:
    keyed = summaries.withColumn("id", surrogate_key("play_session_id", "channel"))
    return keyed.selectExpr(*PROPERTIES_KEY, *_SUMMARY_AGGREGATES)
