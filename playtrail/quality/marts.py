"""Audits of the marts produced by the daily runs. They do not modify existing tables.

If the warehouse has no marts, the daily runs for ``days`` populate it first. Having only some marts is an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from playtrail.concurrency import run_concurrently
from playtrail.marts.instances import PARTICIPANT_KEY, SOCIAL_SESSION_KEY
from playtrail.marts.metrics import SESSION_AGES
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.counts import compare_rows
from playtrail.plans.calendar import DEFAULT_DAYS
from playtrail.plans.chain import rebuild_marts
from playtrail.plans.steps import MARTS, run_each_day
from playtrail.sources.feeds import union_all
from playtrail.storage.tables import MissingTable


def mart_integrity_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Check the stored marts for duplicate keys, multiple creators per session and invalid session ages.

    Failed checks are reported without failing the job; some failures are a known limitation of insert-only runs.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if _all_marts_missing(warehouse):
        run_each_day(warehouse, days)
    properties, instances, creators, interactions, metrics = (
        warehouse.table(spec).read() for spec in MARTS
    )
    creators_per_session = creators.groupBy(*SOCIAL_SESSION_KEY).agg(
        count_distinct("id").alias("count")
    )
    age_bucket_sum = " + ".join(f"d{age}_social_retarget" for age in SESSION_AGES)
    return union_all(
        [
            _run_check(
                "properties_id_unique", properties.groupBy("id").count(), "count > 1"
            ),
            _run_check(
                "creators_id_unique", creators.groupBy("id").count(), "count > 1"
            ),
            _run_check(
                "one_instance_per_day",
                instances.groupBy("date", *PARTICIPANT_KEY).count(),
                "count > 1",
            ),
            _run_check("one_creator_per_session", creators_per_session, "count > 1"),
            _run_check("creator_has_acquisition", creators, "acquisition_date IS NULL"),
            _run_check("age_not_negative", interactions, "session_age < 0"),
            _run_check(
                "ages_within_total",
                metrics,
                f"{age_bucket_sum} > total_social_retarget",
            ),
        ]
    )


def _run_check(name: str, df: DataFrame, violation_expr: str) -> DataFrame:
    counts = df.selectExpr(
        f"'{name}' AS check_name",
        "count(*) AS checked",
        f"count_if({violation_expr}) AS violations",
    )
    return counts.withColumn("passed", col("violations") == 0)


def incremental_drift_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = DEFAULT_DAYS,
) -> DataFrame:
    """Compare each stored partition with a full rebuild as of the latest of ``days``, to decide when to refresh.

    Whole rows are compared, so a changed row counts in both ``only_daily`` and ``only_full``.
    """
    incremental = Warehouse(spark, data_dir, warehouse_dir)
    rebuilt = Warehouse(spark, data_dir).as_of(max(days))
    days_to_run = days if _all_marts_missing(incremental) else ()
    run_concurrently(
        spark,
        lambda: run_each_day(incremental, days_to_run),
        lambda: rebuild_marts(rebuilt),
    )
    return union_all(
        [
            compare_rows(
                incremental.table(spec).read(),
                rebuilt.table(spec).read(),
                spec.day,
                few_repeats=True,
            ).selectExpr(
                f"'{spec.name}' AS mart",
                f"{spec.day} AS day",
                "in_both AS same_rows",
                "only_left AS only_daily",
                "only_right AS only_full",
            )
            for spec in MARTS
        ]
    )


def _all_marts_missing(warehouse: Warehouse) -> bool:
    missing = [spec.name for spec in MARTS if not warehouse.table(spec).is_built()]
    if 0 < len(missing) < len(MARTS):
        raise MissingTable(f"{warehouse.location.path} lacks {', '.join(missing)}")
    return bool(missing)
