"""Erasure of user data from the stored marts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from playtrail.concurrency import run_concurrently
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.plans.calendar import DEFAULT_DORMANCY_CUT_OFF
from playtrail.plans.chain import build_missing_marts
from playtrail.plans.steps import MARTS
from playtrail.sources.feeds import union_all
from playtrail.sources.schemas import SOCIAL_FEED
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import DayPartitionedTable, distinct_days


def marts_user_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = DEFAULT_DORMANCY_CUT_OFF,
) -> DataFrame:
    """Erase users with no feed activity since ``cut_off`` from the five marts and return a per-partition report.

    The users' own rows are deleted. In other users' visits to sessions they created, only the creator ID is masked,
    so those visits and all counts are preserved. Unaffected partitions are not rewritten. The users remain in the
    raw feeds and other tables, so a later full build restores them.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    user_activity = union_all(
        [
            feed.select("user_id", "date")
            for feed in (warehouse.play_events(), warehouse.raw.table(SOCIAL_FEED))
        ]
    )
    last_seen = (
        user_activity.filter("user_id != ''")
        .groupBy("user_id")
        .agg(F.max("date").alias("date"))
    )
    dormant_users = last_seen.filter(col("date") < cut_off).select("user_id")
    users, _ = run_concurrently(
        spark,
        lambda: materialize(dormant_users),
        lambda: build_missing_marts(warehouse),
    )
    erasure_tasks = (
        partial(erase_users, warehouse.table(spec), users, f"erasure_{cut_off}")
        for spec in MARTS
    )
    return union_all(run_concurrently(spark, *erasure_tasks))


def erase_users(table: DayPartitionedTable, users: DataFrame, run: str) -> DataFrame:
    """Erase ``users``, which must be distinct, from one mart and return the affected row counts per partition."""
    table.recover()
    partition_col = table.spec.day
    report = materialize(
        _flag_user_rows(table.read(), users)
        .groupBy(lit(table.spec.name).alias("mart"), col(partition_col).alias("day"))
        .agg(
            count("*").alias("rows_before"),
            expr("count_if(NOT is_deleted) AS rows_after"),
            expr("count_if(is_deleted) AS rows_deleted"),
            expr("count_if(is_masked AND NOT is_deleted) AS rows_masked"),
        )
    )
    affected_days = distinct_days(
        report.filter("rows_deleted + rows_masked > 0"), "day"
    )
    retained_rows = _flag_user_rows(table.read(affected_days), users).filter(
        "NOT is_deleted"
    )
    if "session_creator" in table.spec.schema:
        retained_rows = retained_rows.withColumn(
            "session_creator", expr("IF(is_masked, NULL, session_creator)")
        )
    table.rewrite_days(retained_rows.select(*table.spec.schema), affected_days, run)
    return report


def _flag_user_rows(df: DataFrame, users: DataFrame) -> DataFrame:
    user_col = "user_id" if "user_id" in df.columns else "first_user_id"
    flagged_rows = df
    for flag_col, join_key in (
        ("is_deleted", user_col),
        ("is_masked", "session_creator"),
    ):
        if join_key in df.columns:
            lookup = users.selectExpr(f"user_id AS {join_key}", f"true AS {flag_col}")
            flagged_rows = skew_join(
                flagged_rows, lookup, [join_key], "left", measured_on=df
            ).fillna({flag_col: False})
        else:
            flagged_rows = flagged_rows.withColumn(flag_col, lit(False))
    return flagged_rows
