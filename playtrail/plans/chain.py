"""Entry point for building the five marts, with a job for each run mode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from playtrail.marts.interactions import SESSION_INTERACTIONS
from playtrail.marts.metrics import CAMPAIGN_METRICS
from playtrail.marts.properties import SESSION_PROPERTIES
from playtrail.marts.warehouse import Warehouse
from playtrail.plans.calendar import (
    DEFAULT_DAYS,
    DEFAULT_DEVELOPMENT_START,
    DEFAULT_MISSED_DAYS,
)
from playtrail.plans.steps import (
    CHAIN,
    MARTS,
    Run,
    for_each_step,
    run_chain,
    chain_with_lookback_windows,
)
from playtrail.sources.feeds import PLAY_SOURCES, PlaySource, union_all
from playtrail.sources.scope import Scope

DEVELOPMENT_FOLDER = "dev"

# With these lookback windows, an instance that arrives three days late is still counted in its event date's metrics.
LOOKBACK_WINDOWS = {SESSION_INTERACTIONS.name: 5, CAMPAIGN_METRICS.name: 4}


class RunMode(StrEnum):
    """The refresh strategy used by :func:`run_marts`."""

    FULL = "full"
    DEV = "dev"
    DAILY = "daily"
    CATCH_UP = "catch-up"


def run_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    mode: RunMode | str,
    days: Sequence[date] = (),
    *,
    sources: Sequence[PlaySource] = PLAY_SOURCES,
    redo: bool = False,
    windows: Mapping[str, int] | None = None,
) -> Warehouse:
    """Update the five marts in dependency order, each from its stored upstream tables.

    * ``full`` rebuilds every table from all feed rows.
    * ``dev`` rebuilds them from the earliest of ``days`` onward, in the warehouse's ``dev`` folder.
    * ``daily`` executes one incremental run for each of ``days``. The first run builds missing tables in full.
    * ``catch-up`` builds missing tables up to the day before ``days``, then processes all ``days`` in a single run.

    Each table skips days that any run has already applied, unless ``redo`` is set. Use ``redo`` to reprocess the
    latest run if its input was still arriving when it ran. ``windows`` maps a mart name to its lookback window in
    days, including the run day. The default is two for interactions and one for the other marts.
    """
    mode = RunMode(mode)
    chain = chain_with_lookback_windows(windows or {})
    if mode is not RunMode.FULL and not days:
        raise ValueError(f"a {mode} run needs at least one day")
    warehouse = Warehouse(spark, data_dir, warehouse_dir, play_sources=sources)
    if mode is RunMode.DEV:
        warehouse = Warehouse(
            spark,
            data_dir,
            (warehouse.location / DEVELOPMENT_FOLDER).path,
            Scope(since=min(days)),
            sources,
        )

    if mode is RunMode.DAILY:
        for day in sorted(days):
            run_chain(warehouse, Run([day], redo), chain)
    elif mode is RunMode.CATCH_UP:
        run = Run(days, redo)
        build_missing_marts(warehouse.as_of(run.eve))
        run_chain(warehouse, run, chain)
    else:
        rebuild_marts(warehouse)
    return warehouse


def rebuild_marts(warehouse: Warehouse) -> None:
    """Overwrite all five marts with a full build."""
    for_each_step(warehouse, CHAIN, lambda step: step.rebuild(warehouse))


def build_missing_marts(warehouse: Warehouse) -> None:
    """Run a full build of each mart that does not exist yet."""
    for_each_step(warehouse, CHAIN, lambda step: step.build_if_missing(warehouse))


def partition_summary(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct sessions in each date partition of every mart."""
    mart_dfs = []
    for spec in MARTS:
        session_col = (
            "play_session_id" if spec is SESSION_PROPERTIES else "social_session_id"
        )
        df = warehouse.table(spec).read()
        mart_dfs.append(
            df.selectExpr(
                f"'{spec.name}' AS mart",
                f"{spec.day} AS day",
                f"{session_col} AS session",
            )
        )
    by_partition = union_all(mart_dfs).groupBy("mart", "day")
    return by_partition.agg(
        count("*").alias("row_count"), count_distinct("session").alias("sessions")
    )


def marts_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the five marts from the raw tables and return a summary of each partition."""
    return partition_summary(run_marts(spark, data_dir, warehouse_dir, RunMode.FULL))


def marts_dev_window(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = DEFAULT_DEVELOPMENT_START,
) -> DataFrame:
    """Build the five marts for development from recent data only and return the campaign metrics.

    Feed partitions before ``since`` are skipped, and the production tables are neither read nor modified.
    """
    return (
        run_marts(spark, data_dir, warehouse_dir, RunMode.DEV, [since])
        .table(CAMPAIGN_METRICS)
        .read()
    )


def marts_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Update all five marts one day at a time and return the campaign metrics."""
    return (
        run_marts(spark, data_dir, warehouse_dir, RunMode.DAILY, days)
        .table(CAMPAIGN_METRICS)
        .read()
    )


def marts_lookback_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
    windows: Mapping[str, int] = LOOKBACK_WINDOWS,
) -> DataFrame:
    """Update all five marts one day at a time with per-mart lookback windows and return the campaign metrics.

    Use ``late_arrival_profile`` to size the windows so that they capture most late-arriving rows.
    """
    return (
        run_marts(spark, data_dir, warehouse_dir, RunMode.DAILY, days, windows=windows)
        .table(CAMPAIGN_METRICS)
        .read()
    )


def marts_catch_up(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_MISSED_DAYS,
) -> DataFrame:
    """Update all five marts for multiple missed days in a single run and return the campaign metrics."""
    return (
        run_marts(spark, data_dir, warehouse_dir, RunMode.CATCH_UP, days)
        .table(CAMPAIGN_METRICS)
        .read()
    )
