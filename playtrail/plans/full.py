"""Full build jobs. Each job overwrites its table and returns the stored rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from playtrail.marts.events import ENRICHED_EVENTS, PLAY_EVENTS, enrich
from playtrail.marts.players import (
    PLAYER_VERSIONS,
    USER_PROPERTIES,
    USER_PROPERTIES_HISTORY,
    build_attribute_history,
    get_player_sessions,
)
from playtrail.marts.properties import SESSION_PROPERTIES
from playtrail.marts.warehouse import Warehouse
from playtrail.plans.staging import STAGING_STEP, enrich_days
from playtrail.plans.steps import (
    CHAIN,
    CREATORS_STEP,
    INSTANCES_STEP,
    INTERACTIONS_STEP,
    METRICS_STEP,
    PROPERTIES_STEP,
    Run,
    Step,
    for_each_step,
)
from playtrail.sources.feeds import PLAY_SOURCES, PlaySource

# The default sources, with the third source remapped to read from the second feed.
REMAPPED_SOURCES = tuple(
    replace(source, table="play_feed_2") if source.feed == 3 else source
    for source in PLAY_SOURCES
)
REMAPPED_PROPERTIES = replace(SESSION_PROPERTIES, name="session_properties_rebound")


def session_properties_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the first-seen values, milestones and experiment of each play session, with one row per channel."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.store(PROPERTIES_STEP.spec, PROPERTIES_STEP.all_rows(warehouse))


def session_properties_rebound_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sources: Sequence[PlaySource] = REMAPPED_SOURCES,
) -> DataFrame:
    """Build session properties from an alternative list of sources and write them to a separate table.

    By default, the third source rereads the second feed, keyed by its anonymous installation ID.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir, play_sources=sources)
    return warehouse.store(REMAPPED_PROPERTIES, PROPERTIES_STEP.all_rows(warehouse))


def social_instances_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the social instances, which record user participation by social session and day."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.store(INSTANCES_STEP.spec, INSTANCES_STEP.all_rows(warehouse))


def session_creators_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the inferred creators (earliest users) of each social session, with their acquisition dates."""
    return _rebuild_from_stored_inputs(
        Warehouse(spark, data_dir, warehouse_dir), CREATORS_STEP
    )


def session_interactions_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table of social session visits, with each session's creator, creation date and age in days."""
    return _rebuild_from_stored_inputs(
        Warehouse(spark, data_dir, warehouse_dir), INTERACTIONS_STEP
    )


def campaign_metrics_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily social installs and returning users by session age and the ad that acquired the creator."""
    return _rebuild_from_stored_inputs(
        Warehouse(spark, data_dir, warehouse_dir), METRICS_STEP
    )


def play_events_staged(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Union the five play feeds into one event table with a session key and the experiment fields.

    If ``days`` is given and the table exists, only those partitions are read and overwritten.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if days and warehouse.table(PLAY_EVENTS).is_built():
        STAGING_STEP.update(warehouse, Run(days))
    else:
        STAGING_STEP.rebuild(warehouse)
    return warehouse.table(PLAY_EVENTS).read()


def events_enriched(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Enrich each play event with its stored session properties, so consumers do not need a window function.

    If ``days`` is given and the table exists, only those partitions are read and overwritten.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    PROPERTIES_STEP.build_if_missing(warehouse)
    if not (days and warehouse.table(ENRICHED_EVENTS).is_built()):
        return warehouse.store(
            ENRICHED_EVENTS,
            enrich(warehouse.play_events(), warehouse.table(SESSION_PROPERTIES).read()),
        )
    enrich_days(warehouse, Run(days), warehouse.play_events(tuple(days)))
    return warehouse.table(ENRICHED_EVENTS).read()


def get_or_build_user_properties(warehouse: Warehouse) -> DataFrame:
    """Return the stored user properties, first building them and the session properties if missing."""
    PROPERTIES_STEP.build_if_missing(warehouse)
    if not any(
        warehouse.table(spec).is_built() for spec in (USER_PROPERTIES, PLAYER_VERSIONS)
    ):
        warehouse.store(USER_PROPERTIES, warehouse.fresh_players())
    return warehouse.players()


def user_properties_full(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each player's acquisition date and attributes from the stored sessions rather than the raw events."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    PROPERTIES_STEP.build_if_missing(warehouse)
    return warehouse.store(USER_PROPERTIES, warehouse.fresh_players())


def user_properties_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each player's country, channel and release.

    Unlike the user properties, which keep only the first values, this tracks changes over time. Sessions are
    assigned to their event date regardless of arrival delay, unless their timestamp is implausible. Each day takes
    the latest known value of each attribute, so unknown values are ignored. A row is valid from ``valid_from``
    (inclusive) to ``valid_until`` (exclusive), which is null for the current row.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.store(
        USER_PROPERTIES_HISTORY,
        build_attribute_history(get_player_sessions(warehouse.sessions())),
    )


def _rebuild_from_stored_inputs(warehouse: Warehouse, step: Step) -> DataFrame:
    """Rebuild one mart from its stored upstream tables, first building any that are missing."""
    upstream_groups = list(takewhile(lambda group: step not in group, CHAIN))
    for_each_step(
        warehouse,
        upstream_groups,
        lambda upstream_step: upstream_step.build_if_missing(warehouse),
    )
    return warehouse.store(step.spec, step.all_rows(warehouse))
