"""Audits of the raw feeds. They cover every delivered row, including those before a feed's start date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    lead,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from playtrail.concurrency import run_concurrently
from playtrail.functions.dates import utc_day
from playtrail.functions.json_text import strict_object_keys
from playtrail.functions.text import is_missing
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.sources.feeds import RawTables, union_all
from playtrail.sources.schemas import FEEDS, PLAY_FEEDS
from playtrail.sources.scope import Scope
from playtrail.storage.locations import Location
from playtrail.storage.scratch import materialize
from playtrail.storage.splits import small_splits

VALIDATED_FOLDER = "validated"
MAX_LAG_DAYS = 7
BASELINE_DAYS = 7


def feed_validation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Validate every delivered row, quarantine invalid rows, and count rows by feed, day and status.

    Full rows, plus ``feed`` and ``status``, are written to ``validated/<feed>/date=<day>/verdict=accepted`` or
    ``verdict=quarantine`` in the warehouse. If ``days`` is given, only those days are read and overwritten. If any
    feed's files do not match its declared schema, the job fails before writing anything.
    """
    warehouse = Warehouse(
        spark, data_dir, warehouse_dir, Scope(days=tuple(days) if days else None)
    )
    run_concurrently(
        spark,
        *(partial(warehouse.raw.check_schema, feed, warehouse.scope) for feed in FEEDS),
    )
    with small_splits(spark):
        counts = union_all(
            run_concurrently(
                spark, *(partial(_validate_feed, warehouse, feed) for feed in FEEDS)
            )
        )
    return counts.groupBy("feed", "date", "status").agg(
        F.sum("delivered").alias("row_count"), F.sum("repeated").alias("repeated_rows")
    )


def _validate_feed(house: Warehouse, feed: str) -> DataFrame:
    """Write one feed partitioned by verdict, and return its ``delivered`` and ``repeated`` (duplicate) row counts."""
    raw_df = house.raw.table(feed).filter(house.scope.admits("date"))
    validated_df = raw_df.withColumns(
        {
            "feed": lit(feed),
            "status": _validation_status(needs_session=feed in PLAY_FEEDS),
        }
    )
    _write_by_verdict(
        validated_df, house.location / VALIDATED_FOLDER / feed, house.scope.days
    )

    # Count by row hash, so only the few rows with a duplicate hash are shuffled in full for exact comparison.
    hashed_df = validated_df.withColumn("row_hash", xxhash64(*raw_df.columns))
    hash_counts = materialize(
        hashed_df.groupBy("feed", "date", "status", "row_hash").count()
    )
    exact_counts = (
        bloom_prefilter(hashed_df, hash_counts.filter("count > 1"), ["row_hash"])
        .groupBy(*validated_df.columns)
        .count()
    )
    delivered_counts = hash_counts.selectExpr(
        "feed", "date", "status", "count AS delivered", "0L AS repeated"
    )
    return delivered_counts.union(
        exact_counts.selectExpr("feed", "date", "status", "0L", "count - 1")
    )


def _write_by_verdict(
    validated_df: DataFrame, output_dir: Location, days: Sequence[date] | None
) -> None:
    def write_partitions(
        df: DataFrame, target: Location, partition_cols: list[str]
    ) -> None:
        df = df.withColumn(
            "verdict", expr("IF(status = 'ok', 'accepted', 'quarantine')")
        )
        df.write.option("partitionOverwriteMode", "static").parquet(
            target.path, "overwrite", partition_cols
        )

    if days is None:
        write_partitions(validated_df, output_dir, ["date", "verdict"])
    for day in days or ():
        write_partitions(
            validated_df.filter(col("date") == day).drop("date"),
            output_dir / f"date={day}",
            ["verdict"],
        )


def _validation_status(needs_session: bool) -> Column:
    is_session_missing = is_missing("play_session_id") if needs_session else lit(False)
    return (
        when(col("time").isNull(), "no_time")
        .when(is_missing("event"), "no_event")
        .when(is_missing("game"), "no_game")
        .when(is_session_missing, "no_session")
        .when(_lag_days() < 0, "clock_ahead")
        .when(_lag_days() > MAX_LAG_DAYS, "too_late")
        .otherwise("ok")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's lag in days from event time to arrival, to help size the daily lookback window.

    ``cumulative_share`` is the fraction of the feed's timestamped rows with a lag of at most ``lag_days``.
    """
    events = _union_feeds(RawTables(spark, data_dir), FEEDS, "date", "time")
    lag_counts = events.groupBy("feed", _lag_days().alias("lag_days")).agg(
        count("*").alias("row_count")
    )
    timestamped_count = F.sum(when(col("lag_days").isNotNull(), col("row_count")))
    window = Window.partitionBy("feed")
    return lag_counts.withColumn(
        "cumulative_share",
        timestamped_count.over(window.orderBy("lag_days"))
        / timestamped_count.over(window),
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a feed's row count is under half or over twice its median for the previous seven days.

    Days without rows are also reported, and count as 0 in the median.
    """
    window = Window.partitionBy("feed").orderBy("date")
    daily_counts = (
        _union_feeds(RawTables(spark, data_dir), FEEDS, "date")
        .groupBy("feed", "date")
        .count()
    )
    gap_filled_counts = (
        daily_counts.withColumn(
            "until", coalesce(date_sub(lead("date").over(window), 1), "date")
        )
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "date"))))
        .selectExpr(
            "feed",
            "date_add(date, offset) AS date",
            "IF(offset = 0, count, 0) AS row_count",
        )
    )
    trailing_counts = sort_array(
        collect_list("row_count").over(window.rowsBetween(-BASELINE_DAYS, -1))
    )
    baseline = when(
        size(trailing_counts) == BASELINE_DAYS, get(trailing_counts, BASELINE_DAYS // 2)
    )
    status = expr("""CASE
            WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
            WHEN 2 * row_count < baseline THEN 'low'
            WHEN row_count > 2 * baseline THEN 'high'
            ELSE 'normal'
        END""")
    return gap_filled_counts.withColumn("baseline", baseline).withColumn(
        "status", status
    )


def event_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event's parameter keys, when they were seen, and how often the payload is unusable.

    ``shape`` is ``object`` for strictly valid JSON objects, which count once under each top-level key,
    ``missing`` for null, and ``other`` for anything else.
    """
    params = col("_params")
    events = _union_feeds(
        RawTables(spark, data_dir), PLAY_FEEDS, "date", "event", "_params"
    )
    # Append a null so every object yields at least one element, and a null position means a non-object.
    # This way the JSON is parsed only once for both its shape and its keys.
    keys = array_append(strict_object_keys(params), lit(None).cast("string"))
    exploded_df = events.select(
        "date", "event", params.isNull().alias("is_null"), posexplode_outer(keys)
    )
    shape = expr(
        "CASE WHEN is_null THEN 'missing' WHEN pos IS NULL THEN 'other' ELSE 'object' END"
    )
    return (
        exploded_df.filter("col IS NOT NULL OR coalesce(pos, 0) = 0")
        .groupBy("event", shape.alias("shape"), col("col").alias("param_key"))
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _lag_days() -> Column:
    return datediff("date", utc_day("time"))


def _union_feeds(raw: RawTables, feeds: Iterable[str], *columns: str) -> DataFrame:
    return union_all(
        [raw.table(feed).selectExpr(f"'{feed}' AS feed", *columns) for feed in feeds]
    )
