"""Daily incremental jobs that read only their own date partitions and never update a stored session or creator.

They are cheap to run, but late-arriving rows cause them to drift from a full build. ``incremental_drift_audit``
measures the drift, ``marts_backfill`` repairs a date range, and :mod:`playtrail.plans.merges`
provides daily jobs that do not drift.

Each job processes its ``days`` sequentially and returns the stored table. If a table is missing, the first run
builds it in full from the feed rows up to that day. Completed days are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtrail.marts.arrivals import interactions_so_far
from playtrail.marts.metrics import campaign_metrics
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.plans.calendar import DEFAULT_DAYS
from playtrail.plans.merges import (
    ARRIVED_INSTANCES_STEP,
    ARRIVED_OPENERS_STEP,
    SESSIONS_STEP,
)
from playtrail.plans.steps import (
    CREATORS_STEP,
    INSTANCES_STEP,
    INTERACTIONS_STEP,
    METRICS_STEP,
    PROPERTIES_STEP,
    Run,
    for_each_step,
    run_each_day,
)
from playtrail.storage.scratch import materialize

# Upstream tables of the interactions and metrics jobs. They are merged incrementally, so no day may be skipped.
_INCREMENTAL_INPUT_STEPS = (
    (SESSIONS_STEP, ARRIVED_INSTANCES_STEP),
    (ARRIVED_OPENERS_STEP,),
)


def session_properties_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Append each day's new sessions to the session properties without updating existing rows."""
    return run_each_day(
        Warehouse(spark, data_dir, warehouse_dir), days, [[PROPERTIES_STEP]]
    )


def social_instances_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Overwrite each day's social instances from its feed rows, appending late rows to their event date's partition."""
    return run_each_day(
        Warehouse(spark, data_dir, warehouse_dir), days, [[INSTANCES_STEP]]
    )


def session_creators_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """For each day, append the earliest users of each social session who are not yet stored as its creators.

    This reads the stored instances and session properties, which may already contain later days. A missing
    creators table is therefore initialized with only the sessions created up to the first day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    for_each_step(
        warehouse,
        [[PROPERTIES_STEP, INSTANCES_STEP]],
        lambda step: step.build_if_missing(warehouse),
    )
    table = warehouse.table(CREATORS_STEP.spec)
    first_run = Run([min(days)])
    if not table.is_built():
        table.overwrite(
            CREATORS_STEP.all_rows(warehouse).filter(col("date") <= first_run.last_day),
            first_run.name,
            first_run.last_day,
        )
    return run_each_day(warehouse, days, [[CREATORS_STEP]])


def session_interactions_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Overwrite the interactions for each day and the previous day, to capture rows that arrive one day late.

    Each run uses the same instances and creators as a full build as of that day, without reading earlier
    feed partitions.
    """
    step = replace(
        INTERACTIONS_STEP, all_rows=interactions_so_far, update=_replace_interactions
    )
    return run_each_day(
        Warehouse(spark, data_dir, warehouse_dir),
        days,
        [*_INCREMENTAL_INPUT_STEPS, [step]],
    )


def campaign_metrics_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Overwrite each day's campaign metrics, using interactions that match a full build as of that day."""
    step = replace(
        METRICS_STEP, all_rows=_compute_incremental_metrics, update=_replace_metrics
    )
    return run_each_day(
        Warehouse(spark, data_dir, warehouse_dir),
        days,
        [*_INCREMENTAL_INPUT_STEPS, [step]],
    )


def _replace_interactions(house: Warehouse, run: Run) -> None:
    house.table(INTERACTIONS_STEP.spec).replace_days(
        interactions_so_far(house, run.days), run.days, run.name
    )


def _compute_incremental_metrics(
    house: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    # Materialize the interactions because they are read twice: to detect skewed creator keys and to aggregate.
    interactions = materialize(interactions_so_far(house, days))
    labels = house.labels()
    if days is not None:
        labels = bloom_prefilter(
            labels, interactions.selectExpr("session_creator AS user_id"), ["user_id"]
        )
    return campaign_metrics(interactions, labels)


def _replace_metrics(house: Warehouse, run: Run) -> None:
    house.table(METRICS_STEP.spec).replace_days(
        _compute_incremental_metrics(house, run.days), run.days, run.name
    )
