"""Streaming jobs that ingest and enrich play events and maintain session properties."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, xxhash64

from playtrail.functions.dates import utc_day
from playtrail.marts.events import ENRICHED_EVENTS, EVENT_COLUMNS, PLAY_EVENTS, enrich
from playtrail.marts.merged_sessions import (
    MERGE_STATE_SCHEMA,
    MERGEABLE_SCHEMA,
    MERGED_SESSIONS,
    compute_session_upserts,
)
from playtrail.marts.properties import is_property_event
from playtrail.marts.warehouse import Warehouse
from playtrail.plans.steps import PROPERTIES_STEP
from playtrail.sources.feeds import RawStreams
from playtrail.storage.scratch import materialize
from playtrail.storage.splits import small_splits
from playtrail.storage.tables import TableSpec, distinct_days
from playtrail.streaming.runner import run_micro_batches

LIVE_ENRICHED_EVENTS = replace(
    ENRICHED_EVENTS, name="live_events_enriched", appendable=True
)
LIVE_SESSIONS = replace(
    MERGED_SESSIONS, name="live_session_properties", schema=MERGEABLE_SCHEMA
)

_MESSAGE_SCHEMA = {
    name: dtype for name, dtype in PLAY_EVENTS.schema.items() if name != "date"
}
_MESSAGE_HASH_COLUMNS = ("hash_high", "hash_low")
LIVE_MESSAGES = TableSpec(
    "live_play_messages",
    {
        **_MESSAGE_SCHEMA,
        "event_date": "date",
        **dict.fromkeys(_MESSAGE_HASH_COLUMNS, "bigint"),
    },
    day="event_date",
    appendable=True,
    in_day_order=True,
)


def stream_enrich_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich each play event with its session's stored properties as of processing time, and append it."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    PROPERTIES_STEP.build_if_missing(warehouse)
    table = warehouse.table(LIVE_ENRICHED_EVENTS)

    def append_batch(events: DataFrame, run_id: str) -> None:
        properties_table = warehouse.latest_properties()
        if not table.is_built():
            # The first batch backfills the full history, so it needs all properties anyway.
            table.append(enrich(events, properties_table.read()), run_id)
            return
        sessions = materialize(events.select("id", "date").distinct())
        properties_df = properties_table.read(properties_table.days_holding(sessions))
        table.append(
            enrich(events, properties_df), run_id, days=distinct_days(sessions, "date")
        )

    return run_micro_batches(
        table,
        RawStreams(spark, data_dir).play_events().select("id", *EVENT_COLUMNS),
        append_batch,
        interval,
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the five play feeds into one table, deduplicating messages however late they are redelivered.

    The table itself is the deduplication state. A redelivered message keeps its original event time, so each batch
    is compared only with the partitions for its own event dates, reading just a 128-bit hash per stored message.
    Messages with a unique hash are written without a shuffle.
    """
    table = Warehouse(spark, data_dir, warehouse_dir).table(LIVE_MESSAGES)
    events = (
        RawStreams(spark, data_dir)
        .play_events()
        .withColumn("event_date", utc_day("time"))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*_MESSAGE_SCHEMA, *map(isnull, _MESSAGE_SCHEMA)]
    hash_cols = {
        name: xxhash64(lit(name), *hash_inputs) for name in _MESSAGE_HASH_COLUMNS
    }
    messages = events.withColumns(hash_cols).select(*LIVE_MESSAGES.schema)
    with small_splits(spark):
        return run_micro_batches(
            table,
            messages,
            partial(table.append_unseen, keys=_MESSAGE_HASH_COLUMNS),
            interval,
        ).drop(*hash_cols)


def stream_session_properties(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert session properties as events arrive, producing the same result as a full build."""
    table = Warehouse(spark, data_dir, warehouse_dir).table(LIVE_SESSIONS)

    def upsert_batch(events: DataFrame, run_id: str) -> None:
        outdated_df, updates_df = compute_session_upserts(table, events)
        table.upsert(outdated_df, updates_df, ["play_session_id"], run_id)

    events = (
        RawStreams(spark, data_dir)
        .play_events()
        .filter(is_property_event())
        .drop("feed", "id", "_params")
    )
    return run_micro_batches(table, events, upsert_batch, interval).drop(
        *MERGE_STATE_SCHEMA
    )
