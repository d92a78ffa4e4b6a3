"""Session properties that can be updated incrementally, without rereading a session's older events.

Each row also stores the merge state needed to reconstruct the session summary: the timestamps of
the first user and entry point, and the maximum values before lowercasing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtrail.functions.text import surrogate_key
from playtrail.marts.properties import (
    PROPERTIES_KEY,
    SESSION_PROPERTIES,
    merge_summaries,
    summaries_to_properties,
    summarize_sessions,
)
from playtrail.sources.schemas import parse_schema
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import DayPartitionedTable, TableSpec

MERGE_STATE_SCHEMA = parse_schema(
    """user_seen_at timestamp, entry_point_seen_at timestamp, greatest_url string, greatest_test string,
    greatest_group string"""
)
MERGEABLE_SCHEMA = {**SESSION_PROPERTIES.schema, **MERGE_STATE_SCHEMA}

MERGED_SESSIONS = TableSpec(
    "session_properties_merged",
    {**MERGEABLE_SCHEMA, "refreshed_on": "date"},
    day="acquisition_date",
    indexed_by=("play_session_id",),
)


def build_mergeable_properties(events: DataFrame) -> DataFrame:
    """Build session properties from ``events`` with the columns of ``MERGEABLE_SCHEMA``."""
    return _summaries_to_rows(summarize_sessions(events))


def filter_first_channel_rows(merged_sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions without a shuffle by keeping the first channel's row.

    That row always exists, and merges keep the properties identical across a session's channels.
    """
    return merged_sessions.filter(
        col("id") == surrogate_key("play_session_id", "first_channel")
    ).drop("id")


def compute_session_upserts(
    table: DayPartitionedTable, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows and their replacements for the sessions affected by ``events``.

    The merge is idempotent.
    """
    if not table.is_built():
        return table.read(), build_mergeable_properties(events)
    summaries = materialize(summarize_sessions(events))
    existing_rows = materialize(table.read_matching(summaries))
    return existing_rows, _summaries_to_rows(
        merge_summaries(summaries.unionByName(_rows_to_summaries(existing_rows)))
    )


def _summaries_to_rows(summaries: DataFrame) -> DataFrame:
    return summaries_to_properties(
        summaries,
        *PROPERTIES_KEY,
        "first_user.time AS user_seen_at",
        "first_entry.time AS entry_point_seen_at",
        "greatest_url",
        "greatest_test",
        "greatest_group",
    )


def _rows_to_summaries(existing_rows: DataFrame) -> DataFrame:
    """Reconstruct session summaries from stored rows."""
    return existing_rows.selectExpr(
        "id",
        "play_session_id",
        """struct(
            acquisition_time AS time, acquisition_date AS date, first_country_code AS country_code,
            first_country_name AS country_name, first_app_version AS app_version, first_app_build AS app_build,
            first_global_user_id AS global_user_id, first_channel AS channel, first_game AS game
        ) AS first_event""",
        "IF(first_user_id IS NULL, NULL, struct(user_seen_at AS time, first_user_id AS user_id)) AS first_user",
        """IF(
            first_entry_point IS NULL, NULL, struct(entry_point_seen_at AS time, first_entry_point AS entry_point)
        ) AS first_entry""",
        "entry_timestamp AS entered_at",
        "first_purchase_time AS purchased_at",
        "game_play_start_timestamp AS played_at",
        "entry_point_local_notification_open AS notified",
        "greatest_url",
        "greatest_test",
        "greatest_group",
    )
