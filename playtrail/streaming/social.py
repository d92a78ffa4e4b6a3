"""Streaming jobs that update social instances and session creators, retracting rows superseded by late events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array

from playtrail.functions.dates import utc_day
from playtrail.marts.creators import SESSION_CREATORS, openers, with_creator_details
from playtrail.marts.instances import (
    PARTICIPANT_KEY,
    SOCIAL_INSTANCES,
    SOCIAL_SESSION_KEY,
    get_first_events_per_feed_day,
    filter_participation_events,
    filter_plausible_dates,
)
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.properties import get_platform_acquisitions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import semi_join, skew_join, anti_join
from playtrail.plans.steps import PROPERTIES_STEP
from playtrail.sources.feeds import RawStreams
from playtrail.sources.schemas import parse_schema
from playtrail.sources.scope import on_days
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import DayPartitionedTable, TableSpec, distinct_days
from playtrail.streaming.runner import run_micro_batches

_INSTANCE_COLUMNS = tuple(SOCIAL_INSTANCES.schema)

# Each instance tracks its source feed dates, because it is only deleted once all of them have retracted it.
LIVE_INSTANCES = replace(
    SOCIAL_INSTANCES,
    name="live_social_instances",
    schema={
        **SOCIAL_INSTANCES.schema,
        "feed_dates": "array<date>",
        "last_feed_date": "date",
    },
    appendable=False,
    indexed_by=PARTICIPANT_KEY,
)
LIVE_CREATORS = replace(
    SESSION_CREATORS,
    name="live_session_creators",
    appendable=False,
    indexed_by=SOCIAL_SESSION_KEY,
)
CREATOR_CANDIDATES = replace(
    LIVE_INSTANCES, name="live_creator_candidates", indexed_by=SOCIAL_SESSION_KEY
)

# The subset of the session properties needed to build the creators, with one row per player.
ACQUISITIONS = TableSpec(
    "live_platform_acquisitions",
    parse_schema("user_id string, game string, acquisition_date date"),
    day="acquisition_date",
    indexed_by=PLAYER_KEY,
)


def stream_social_instances(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the social instances so that they match a full build."""
    table = Warehouse(spark, data_dir, warehouse_dir).table(LIVE_INSTANCES)

    def upsert_batch(events: DataFrame, run_id: str) -> None:
        outdated, updated = _revise_instances(table, events)
        table.upsert(outdated, updated, _INSTANCE_COLUMNS, run_id)

    events = filter_participation_events(
        RawStreams(spark, data_dir).social_events()
    ).drop("event")
    return run_micro_batches(table, events, upsert_batch, interval).select(
        *_INSTANCE_COLUMNS
    )


def stream_session_creators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the session creators so that they match a full build.

    An earlier instance supersedes a session's creators. An event without a plausible timestamp can also
    retract a creator, so all instances are stored as candidates and searched only after such a retraction.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    PROPERTIES_STEP.build_if_missing(warehouse)
    instances = warehouse.table(CREATOR_CANDIDATES)
    creators = warehouse.table(LIVE_CREATORS)

    def upsert_batch(events: DataFrame, run_id: str) -> None:
        outdated, updated = _revise_instances(instances, events)
        updated = materialize(updated)
        if not creators.has_finished(run_id):
            old_creators, candidates = _find_creator_candidates(
                creators, instances, outdated, updated
            )
            new_creators = materialize(openers(filter_plausible_dates(candidates)))
            acquisitions = _refresh_acquisitions(warehouse).read_matching(new_creators)
            creators.upsert(
                old_creators,
                with_creator_details(new_creators, acquisitions, new_creators),
                SOCIAL_SESSION_KEY,
                run_id,
            )
        instances.upsert(outdated, updated, _INSTANCE_COLUMNS, run_id)

    events = filter_participation_events(
        RawStreams(spark, data_dir).social_events()
    ).drop("event")
    run_micro_batches(instances, events, upsert_batch, interval, [creators])
    return creators.read()


def _refresh_acquisitions(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the acquisitions table, rebuilding it only if it is missing or older than the session properties."""
    properties = warehouse.latest_properties()
    acquisitions = warehouse.table(ACQUISITIONS)
    version = f"properties_{properties.runs.written_at()}"
    if not (acquisitions.is_built() and acquisitions.has_finished(version)):
        acquisitions.overwrite(get_platform_acquisitions(properties.read()), version)
    return acquisitions


def _find_creator_candidates(
    creators: DayPartitionedTable,
    instances: DayPartitionedTable,
    outdated: DataFrame,
    updated: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored creators and the current creator candidates for sessions with updated instances."""
    new_candidates = updated.select(*_INSTANCE_COLUMNS)
    if not creators.is_built():
        return creators.read(), new_candidates
    old_creators = materialize(creators.read_matching(updated))
    retracted = semi_join(
        old_creators, anti_join(outdated, updated, _INSTANCE_COLUMNS), _INSTANCE_COLUMNS
    )
    retracted_keys = materialize(retracted.select(*SOCIAL_SESSION_KEY).distinct())
    candidates = old_creators.select(*_INSTANCE_COLUMNS)
    if not retracted_keys.isEmpty():
        stored = instances.read(instances.days_holding(retracted_keys))
        fallback_candidates = skew_join(
            stored, retracted_keys, SOCIAL_SESSION_KEY, "left_semi", nulls_match=True
        )
        candidates = candidates.union(
            fallback_candidates.select(*_INSTANCE_COLUMNS)
        ).distinct()
    return old_creators, materialize(
        anti_join(candidates, outdated, _INSTANCE_COLUMNS)
    ).union(new_candidates)


def _revise_instances(
    table: DayPartitionedTable, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored instances that ``events`` may supersede or duplicate, and their replacement rows."""
    if not table.is_built():
        return table.read(), _build_instances(events)
    first_events = materialize(get_first_events_per_feed_day(events))
    stored = table.read(table.days_holding(first_events))
    # The first filter enables data skipping on file statistics; the second enables partition pruning.
    maybe_superseded = stored.filter(
        col("last_feed_date") >= first_events.agg(F.min("date")).scalar()
    )
    maybe_duplicated = stored.filter(
        on_days("date", distinct_days(first_events, utc_day("time")))
    )
    outdated = materialize(
        semi_join(
            maybe_superseded.union(maybe_duplicated), first_events, PARTICIPANT_KEY
        ).distinct()
    )
    previous_first_events = outdated.withColumn("date", explode("feed_dates")).select(
        *first_events.columns
    )
    return outdated, _build_instances(first_events.union(previous_first_events))


def _build_instances(events: DataFrame) -> DataFrame:
    return (
        get_first_events_per_feed_day(events)
        .groupBy(*PARTICIPANT_KEY, "country_code", "time")
        .agg(
            sort_array(collect_list("date")).alias("feed_dates"),
            F.max("date").alias("last_feed_date"),
        )
        .withColumn("date", utc_day("time"))
    )
