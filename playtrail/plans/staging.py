"""Daily incremental loads of the event-level tables. Only the staging step reads the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrail.marts.events import ENRICHED_EVENTS, PLAY_EVENTS, enrich
from playtrail.marts.properties import SESSION_PROPERTIES, session_properties
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.plans.calendar import DEFAULT_DAYS
from playtrail.plans.steps import (
    PROPERTIES_STEP,
    Run,
    Step,
    insert_unseen_sessions,
    run_each_day,
)


def staging_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Stage each day's play events, append new sessions to the session properties, and enrich that day's events.

    Other partitions are left unchanged, so an event keeps its null properties if its session is only inserted
    by a later run.
    """
    properties_step = replace(
        PROPERTIES_STEP,
        all_rows=lambda house: session_properties(_staged(house)),
        update=lambda house, run: insert_unseen_sessions(
            house, run, _staged(house, run.days)
        ),
    )
    enrichment_step = Step(
        ENRICHED_EVENTS,
        lambda house: enrich(_staged(house), house.table(SESSION_PROPERTIES).read()),
        lambda house, run: enrich_days(house, run, _staged(house, run.days)),
    )
    return run_each_day(
        Warehouse(spark, data_dir, warehouse_dir),
        days,
        [[STAGING_STEP], [properties_step], [enrichment_step]],
    )


def enrich_days(house: Warehouse, run: Run, events: DataFrame) -> None:
    """Overwrite the run's enriched event partitions, reading only the properties partitions for their sessions."""
    properties_table = house.table(SESSION_PROPERTIES)
    enriched_events = enrich(
        events,
        bloom_prefilter(
            properties_table.read(properties_table.days_holding(events)), events, ["id"]
        ),
    )
    house.table(ENRICHED_EVENTS).replace_days(enriched_events, run.days, run.name)


def _read_play_events(
    house: Warehouse, days: tuple[date, ...] | None = None
) -> DataFrame:
    return house.play_events(days).selectExpr(*PLAY_EVENTS.schema)


def _staged(house: Warehouse, days: Sequence[date] | None = None) -> DataFrame:
    return house.table(PLAY_EVENTS).read(days).filter(house.scope.admits("date"))


def _stage_days(house: Warehouse, run: Run) -> None:
    house.table(PLAY_EVENTS).replace_days(
        _read_play_events(house, run.days), run.days, run.name
    )


STAGING_STEP = Step(PLAY_EVENTS, _read_play_events, _stage_days)
