"""Streaming sessionization of social session events into activity bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    isnull,
    sequence,
)

from playtrail.functions.dates import MINUTE, bucket_start, time_bucket, utc_day
from playtrail.marts.instances import (
    PARTICIPANT_KEY,
    SOCIAL_SESSION_KEY,
    filter_participation_events,
)
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.operators.sequences import sessionize_intervals
from playtrail.sources.feeds import RawStreams
from playtrail.sources.schemas import parse_schema
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import DayPartitionedTable, TableSpec, distinct_days
from playtrail.streaming.runner import run_micro_batches

BURST_GAP = 30 * MINUTE

BURSTS = TableSpec(
    "live_social_bursts",
    parse_schema(
        "game string, social_session_id string, start_time timestamp, end_time timestamp, users bigint, day date"
    ),
    day="day",
    indexed_by=SOCIAL_SESSION_KEY,
)

# Users per session and time slot. Slots are BURST_GAP wide, so all events in a slot belong to the same burst.
PRESENCE = TableSpec(
    "live_social_presence",
    parse_schema(
        "day date, game string, social_session_id string, slot bigint, user_id string"
    ),
    day="day",
    appendable=True,
)


def stream_social_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group each social session's events into bursts separated by more than 30 minutes of inactivity.

    A late event may extend a burst or merge two. Only the bursts affected by a batch are recomputed.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    bursts = warehouse.table(BURSTS)
    presence = warehouse.table(PRESENCE)

    def upsert_batch(events: DataFrame, run_id: str) -> None:
        user_intervals = materialize(
            events.groupBy(
                *PARTICIPANT_KEY, time_bucket("time", BURST_GAP).alias("slot")
            ).agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"))
        )
        presence_df = user_intervals.withColumn("day", utc_day("start_time")).select(
            *PRESENCE.schema
        )
        presence.append(presence_df, run_id, days=distinct_days(presence_df, "day"))
        outdated_df, bounds_df = _find_affected_bursts(bursts, user_intervals)
        bursts.upsert(
            outdated_df,
            _with_user_counts(bounds_df, presence),
            [*SOCIAL_SESSION_KEY, "start_time"],
            run_id,
        )

    events = filter_participation_events(RawStreams(spark, data_dir).social_events())
    valid_events = events.filter("time IS NOT NULL AND game IS NOT NULL").select(
        *PARTICIPANT_KEY, "time"
    )
    return run_micro_batches(
        bursts, valid_events, upsert_batch, interval, [presence]
    ).drop("day")


def _find_affected_bursts(
    bursts: DayPartitionedTable, user_intervals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing bursts within ``BURST_GAP`` of the new intervals, and the merged bursts' time bounds."""
    new_intervals = user_intervals.groupBy(*SOCIAL_SESSION_KEY, "slot").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
    )
    is_candidate = (
        col("end_time")
        >= user_intervals.agg(bucket_start(F.min("slot") - 1, BURST_GAP)).scalar()
    )
    existing_df = bursts.read_matching(user_intervals).filter(is_candidate)
    old_intervals = existing_df.selectExpr(
        *SOCIAL_SESSION_KEY, "start_time", "end_time", "struct(*) AS stored"
    )
    merged_df = sessionize_intervals(
        new_intervals.unionByName(old_intervals, allowMissingColumns=True),
        SOCIAL_SESSION_KEY,
        BURST_GAP,
    )
    is_affected = bool_or(isnull("stored")).over(
        Window.partitionBy(*SOCIAL_SESSION_KEY, "start_time")
    )
    affected_df = materialize(
        merged_df.withColumn("is_reached", is_affected).filter("is_reached")
    )
    bounds_df = affected_df.select(
        *SOCIAL_SESSION_KEY, "start_time", "end_time"
    ).distinct()
    return affected_df.filter("stored IS NOT NULL").select("stored.*"), bounds_df


def _with_user_counts(bounds_df: DataFrame, presence: DayPartitionedTable) -> DataFrame:
    slot_range = sequence(
        time_bucket("start_time", BURST_GAP), time_bucket("end_time", BURST_GAP)
    )
    slots_df = bounds_df.withColumn("slot", explode(slot_range))
    presence_df = presence.read(
        distinct_days(slots_df, utc_day(bucket_start(col("slot"), BURST_GAP)))
    )
    return (
        skew_join(presence_df, slots_df, [*SOCIAL_SESSION_KEY, "slot"])
        .groupBy(*bounds_df.columns)
        .agg(count_distinct("user_id").alias("users"))
        .withColumn("day", utc_day("start_time"))
    )
