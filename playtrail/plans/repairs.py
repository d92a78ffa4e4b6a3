"""Recovery jobs that backfill late-arriving data and test restarting a failed run."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from playtrail.concurrency import run_concurrently
from playtrail.marts.instances import SOCIAL_INSTANCES
from playtrail.marts.interactions import SESSION_INTERACTIONS
from playtrail.marts.metrics import CAMPAIGN_METRICS, campaign_metrics
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.counts import compare_rows
from playtrail.plans.calendar import DEFAULT_BACKFILL_DAYS, DEFAULT_DAYS
from playtrail.plans.chain import build_missing_marts, partition_summary
from playtrail.plans.steps import CHAIN, INTERACTIONS_STEP, Run, run_chain
from playtrail.sources.feeds import union_all
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import DayPartitionedTable, TableSpec


def marts_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_BACKFILL_DAYS,
) -> DataFrame:
    """Backfill instances, interactions and metrics for ``days`` to match a full build, and report the changes.

    Rows are recomputed from the raw tables only, because their events may have arrived on any day and the
    stored creators and properties ignore late-arriving rows. All other partitions are left unchanged.
    Missing tables are first built as of the last backfill day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(days)
    _, backfills = run_concurrently(
        spark,
        lambda: build_missing_marts(warehouse.as_of(run.last_day)),
        lambda: _compute_full_build_rows(Warehouse(spark, data_dir), run.days),
    )
    return union_all(
        run_concurrently(
            spark,
            *(
                partial(_repair_partitions, warehouse.table(spec), rows, run)
                for spec, rows in backfills
            ),
        )
    )


def _compute_full_build_rows(
    empty_warehouse: Warehouse, days: Sequence[date]
) -> list[tuple[TableSpec, DataFrame]]:
    interactions = materialize(empty_warehouse.interactions(days))
    return [
        (SOCIAL_INSTANCES, empty_warehouse.all_instances(days)),
        (SESSION_INTERACTIONS, interactions),
        (
            CAMPAIGN_METRICS,
            materialize(campaign_metrics(interactions, empty_warehouse.labels())),
        ),
    ]


def _repair_partitions(
    table: DayPartitionedTable, rows: DataFrame, run: Run
) -> DataFrame:
    """Overwrite the run's partitions with ``rows`` and return diff counts for each day, including empty days."""
    date_spine = table.spark.range(1).select(
        explode(lit(list(run.days))).alias(table.spec.day)
    )
    diff_counts = compare_rows(table.read(run.days), rows, table.spec.day)
    report = materialize(
        date_spine.join(diff_counts, table.spec.day, "left")
        .fillna(0)
        .selectExpr(
            f"'{table.spec.name}' AS mart",
            f"{table.spec.day} AS day",
            "in_both + only_left AS rows_before",
            "in_both + only_right AS rows_after",
            "only_left AS rows_removed",
            "only_right AS rows_added",
        )
    )
    table.replace_days(rows, run.days, f"backfill_{run.name}")
    return report


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash during a restart test."""


def marts_daily_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Test recovery by failing and restarting a daily run, then return a summary of each partition.

    The run for the second-to-last day fails while overwriting its interactions. Each run reopens the
    warehouse, so it relies only on persisted state, and the last day is run twice. The resulting tables
    must match those of ``marts_daily_run``. Use this job to validate a new file system or output committer.
    """
    *earlier_days, failing_day, last_day = days
    warehouse_path = Warehouse(spark, data_dir, warehouse_dir).location.path
    open_warehouse = partial(Warehouse, spark, data_dir, warehouse_path)
    failing_step = replace(INTERACTIONS_STEP, update=_simulate_partial_commit)
    failing_chain = [
        [failing_step if step is INTERACTIONS_STEP else step for step in group]
        for group in CHAIN
    ]

    for day in earlier_days:
        run_chain(open_warehouse(), Run([day]))
    with suppress(InjectedFailure):
        run_chain(open_warehouse(), Run([failing_day]), failing_chain)
    for day in (failing_day, last_day, last_day):
        run_chain(open_warehouse(), Run([day]))
    return partition_summary(open_warehouse())


def _simulate_partial_commit(house: Warehouse, run: Run) -> None:
    """Simulate a mid-commit crash that leaves one partition empty and the other not yet overwritten."""
    table = house.table(SESSION_INTERACTIONS)
    table.replace_days(table.read([]), [run.eve], f"drill_{run.name}")
    raise InjectedFailure(f"stopped the run for {run.name} on purpose")
