"""Stream-stream join of social session entries with subsequent purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from playtrail.functions.dates import HOUR, micros_between, time_bucket, utc_day
from playtrail.marts.players import PLAYER_KEY, filter_player_rows
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.sources.feeds import PURCHASE_EVENT, RawStreams
from playtrail.sources.schemas import parse_schema
from playtrail.storage.tables import TableSpec, distinct_days
from playtrail.streaming.runner import run_micro_batches

MAX_DELAY = HOUR

MATCHES = TableSpec(
    "live_social_purchases",
    parse_schema(
        """user_id string, game string, social_session_id string, entry_time timestamp, purchase_time timestamp,
        delay_micros bigint, day date"""
    ),
    day="day",
    appendable=True,
)

# Join state: all distinct entries and purchases so far. Purchases have a null social_session_id.
ENTRIES_AND_PURCHASES = TableSpec(
    "live_entries_and_purchases",
    parse_schema(
        "day date, user_id string, game string, time timestamp, social_session_id string"
    ),
    day="day",
    appendable=True,
)


def stream_social_to_purchase(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each purchase to the buyer's social session entries in the preceding hour.

    Either side may arrive days after the other, so both are kept in a state table. Each batch reads only
    its own and adjacent day partitions. A match is appended by the batch in which its second side arrives.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    matches_table = warehouse.table(MATCHES)
    state_table = warehouse.table(ENTRIES_AND_PURCHASES)

    def append_matches(batch_df: DataFrame, run_id: str) -> None:
        state_table.append_unseen(batch_df, run_id)
        new_df = state_table.read_added(run_id)
        existing_df = state_table.read_before(
            run_id, distinct_days(new_df, expr("explode(array(day - 1, day, day + 1))"))
        )
        matches_table.append(
            _join_entries_to_purchases(new_df, existing_df.union(new_df)).union(
                _join_entries_to_purchases(existing_df, new_df)
            ),
            run_id,
        )

    feeds = RawStreams(spark, data_dir)
    entries = feeds.social_events().filter(
        "event = 'context_change' AND social_session_id IS NOT NULL"
    )
    purchases = (
        feeds.play_events()
        .filter(col("event") == PURCHASE_EVENT)
        .select(*PLAYER_KEY, "time")
    )
    events = filter_player_rows(
        entries.unionByName(purchases, allowMissingColumns=True)
    ).filter("time IS NOT NULL")
    stream = events.withColumn("day", utc_day("time")).select(
        *ENTRIES_AND_PURCHASES.schema
    )
    return run_micro_batches(matches_table, stream, append_matches, interval).drop(
        "day"
    )


def _join_entries_to_purchases(
    entry_source_df: DataFrame, purchase_source_df: DataFrame
) -> DataFrame:
    """Range-join entries to purchases by player, with the hour bucket in the join key to limit candidate pairs."""
    hour = time_bucket("time", MAX_DELAY)
    entries = entry_source_df.filter("social_session_id IS NOT NULL").select(
        *PLAYER_KEY,
        "social_session_id",
        col("time").alias("entry_time"),
        hour.alias("hour"),
    )
    purchases = purchase_source_df.filter("social_session_id IS NULL").select(
        *PLAYER_KEY,
        "day",
        col("time").alias("purchase_time"),
        explode(array(hour - 1, hour)).alias("hour"),
    )
    return (
        skew_join(entries, purchases, [*PLAYER_KEY, "hour"])
        .withColumn("delay_micros", micros_between("entry_time", "purchase_time"))
        .filter(col("delay_micros").between(0, MAX_DELAY))
        .select(*MATCHES.schema)
    )
