"""Window operators for ordered groups that may be far too large for a single task.

Each operator splits a group into buckets along its sort order, processes the buckets independently, and then
combines them using a window over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct, when

from playtrail.functions.dates import micros_between


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, bucket: Column
) -> DataFrame:
    """Return ``keys``, ``value_col`` and ``next_<value_col>`` per row; the next value is null for a group's last row.

    Rows are sorted by ``order_col`` and then ``value_col``, both of which must be non-null. ``bucket`` must be
    non-decreasing in ``order_col``.
    """
    next_col = f"next_{value_col}"
    bucketed = df.select(
        *keys, order_col, value_col, bucket.alias("_slot")
    ).repartition(*keys, "_slot")
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(order_col, value_col)
    within_buckets = bucketed.select(
        *keys, value_col, lead(value_col).over(bucket_window).alias(next_col)
    )

    sort_key = struct(order_col, value_col)
    bounds = bucketed.groupBy(*keys, "_slot").agg(
        F.min(sort_key)[value_col].alias("_first"),
        F.max(sort_key)[value_col].alias(value_col),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slot")
    across_buckets = bounds.select(
        *keys, value_col, lead("_first").over(group_window).alias(next_col)
    )
    return within_buckets.filter(col(next_col).isNotNull()).unionByName(across_buckets)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running sum, minimum or maximum, ordered by ``order_col``.

    ``order_col`` must be non-null. Tied rows are included in each other's window frame. ``df`` is read twice.
    """
    bucketed = df.withColumn("_slot", bucket)
    per_bucket = bucketed.groupBy(*keys, "_slot").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = per_bucket.withColumns(
        {
            name: agg_fn(name).over(preceding_buckets)
            for name, agg_fn in aggregates.items()
        }
    )

    # Carryover rows have a null order column, so they sort before the bucket's own rows.
    running_window = Window.partitionBy(*keys, "_slot").orderBy(order_col)
    return (
        bucketed.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(col(order_col).isNotNull())
        .drop("_slot")
    )


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Replace each interval's ``start_time`` and ``end_time`` with the bounds of its session.

    Within a group, a gap of more than ``max_gap`` microseconds starts a new session. Pass one interval
    per bucket of that width rather than one per event, since no such gap can occur within a bucket.
    """
    window = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    gap = micros_between(
        F.max("end_time").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "start_time",
    )
    return (
        intervals.withColumn(
            "_opens_at", when(gap.isNull() | (gap > max_gap), col("start_time"))
        )
        .withColumn("start_time", F.max("_opens_at").over(window))
        .withColumn(
            "end_time", F.max("end_time").over(Window.partitionBy(*keys, "start_time"))
        )
        .drop("_opens_at")
    )
