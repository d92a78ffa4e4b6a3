"""Approximate metrics based on sketches: fixed-size, mergeable summaries that each task builds independently.

Only the sketches are shuffled, so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from playtrail.analytics.campaigns import get_campaign_visits
from playtrail.functions.dates import micros_between
from playtrail.marts.players import filter_player_rows
from playtrail.marts.warehouse import Warehouse
from playtrail.sources.feeds import RawTables
from playtrail.sources.schemas import SOCIAL_FEED, parse_schema
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import TableSpec

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    parse_schema("date date, game string, users binary"),
    day="date",
)

# Sketch sizes. 2**14 registers or entries give a standard error of 0.8% on a distinct count, and the
# quantile sketch has a rank error below 0.1%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 4096

# Minimum estimated share of rows for a key to be reported. Tracking this many keys keeps the error
# below 0.04% of all rows, so no key at or above 0.2% is missed and none under 0.1% is reported.
HOT_KEY_MIN_SHARE = 0.0015
MAX_TRACKED_KEYS = 10_000

# Number of per-task sketches in each intermediate merge, used when every task has a sketch for the same group.
SKETCHES_PER_MERGE = 512

# Games are hashed into this many blocks so that no task has to hold every game's sketch.
GAME_BLOCKS = 8


def approx_active_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per game. A null game marks the total across all games.

    Stores one sketch per day and game, and merges those sketches to produce every estimate.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    sketches = (
        filter_player_rows(warehouse.play_events())
        .groupBy("date", "game")
        .agg(_user_sketch().alias("users"))
    )
    period_sketches = warehouse.store(DAILY_USER_SKETCHES, sketches).selectExpr(
        "stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month')) AS (period, period_start)",
        "game",
        "users",
    )
    period_key = ["period", "period_start"]
    return period_sketches.groupingSets(
        [[*period_key, "game"], period_key], *period_key, "game"
    ).agg(hll_sketch_estimate(hll_union_agg("users")).alias("users"))


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative distinct users reached by each campaign."""
    visits = get_campaign_visits(Warehouse(spark, data_dir, warehouse_dir))
    daily_sketches = visits.groupBy("campaign_name", "date_interaction").agg(
        _user_sketch().alias("users")
    )
    cumulative_sketch = hll_union_agg("users").over(
        Window.partitionBy("campaign_name").orderBy("date_interaction")
    )
    return daily_sketches.select(
        "campaign_name",
        "date_interaction",
        hll_sketch_estimate("users").alias("users_day"),
        hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def approx_session_length_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of session length (first to last event) per game and channel."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    events = warehouse.play_events().filter("time IS NOT NULL")
    lengths = events.groupBy("play_session_id").agg(
        micros_between(F.min("time"), F.max("time")).alias("length")
    )
    sketch = kll_sketch_agg_bigint("length", QUANTILE_SKETCH_SIZE)
    percentiles = (
        kll_sketch_get_quantile_bigint(sketch, lit(percentile / 100)).alias(
            f"p{percentile}_micros"
        )
        for percentile in (50, 90, 99)
    )
    sessions = warehouse.sessions().join(lengths, "play_session_id")
    return sessions.groupBy("first_game", "first_channel").agg(
        count("*").alias("sessions"), *percentiles
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot session and user keys in the feeds, such as those from stuck clients and viral sessions."""
    raw = RawTables(spark, data_dir)
    play_hot_keys = _find_hot_keys(
        "play", raw.play_events(), "play_session_id", "user_id"
    )
    return play_hot_keys.unionByName(
        _find_hot_keys("social", raw.table(SOCIAL_FEED), "social_session_id", "user_id")
    )


def _find_hot_keys(source: str, df: DataFrame, *columns: str) -> DataFrame:
    # Use twice the maximum number of keys that can meet the threshold, so the top-k limit drops none of them.
    top_k = int(2 / HOT_KEY_MIN_SHARE)
    sketches = (
        expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_KEYS}) AS {column}")
        for column in columns
    )
    top_keys_sql = ", ".join(
        f"'{column}', approx_top_k_estimate(approx_top_k_combine({column}, {MAX_TRACKED_KEYS}), {top_k})"
        for column in columns
    )
    return (
        df.groupBy(_partition_group_id())
        .agg(count("*").alias("rows"), *sketches)
        .groupBy(lit(source).alias("source"))
        .agg(
            F.sum("rows").alias("source_rows"), expr(f"map({top_keys_sql}) AS leaders")
        )
        .selectExpr("source", "source_rows", "explode(leaders) AS (key_name, keys)")
        .selectExpr(
            "source",
            "key_name",
            "inline(keys) AS (key_value, row_estimate)",
            "source_rows",
        )
        .filter(
            f"key_value IS NOT NULL AND row_estimate >= {HOT_KEY_MIN_SHARE} * source_rows"
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users each pair of games shares, to guide cross-promotion.

    The self-join runs on per-game sketches rather than on users or events, with one pair per output row.
    """
    player_events = filter_player_rows(RawTables(spark, data_dir).play_events())
    audience_sketch = theta_sketch_agg(_user_key(), DISTINCT_SKETCH_BITS)
    partial_sketches = player_events.groupBy("game", _partition_group_id()).agg(
        audience_sketch.alias("part")
    )
    game_sketches = materialize(
        partial_sketches.groupBy("game").agg(
            theta_union_agg("part", DISTINCT_SKETCH_BITS).alias("audience")
        )
    )
    hash_block = f"pmod(hash(game), {GAME_BLOCKS})"
    all_blocks = f"explode(sequence(0, {GAME_BLOCKS - 1}))"
    join_key = ["block_a", "block_b"]
    left = game_sketches.selectExpr("*", hash_block, all_blocks).toDF(
        "game_a", "audience_a", *join_key
    )
    right = game_sketches.selectExpr("*", all_blocks, hash_block).toDF(
        "game_b", "audience_b", *join_key
    )
    pairs = (
        left.repartition(GAME_BLOCKS, *join_key)
        .join(right, join_key)
        .filter("game_a < game_b")
    )
    return pairs.select(
        "game_a",
        "game_b",
        theta_sketch_estimate(theta_intersection("audience_a", "audience_b")).alias(
            "shared_users"
        ),
        theta_sketch_estimate(
            theta_union("audience_a", "audience_b", DISTINCT_SKETCH_BITS)
        ).alias("either_users"),
    )


def _partition_group_id() -> Column:
    return expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}")


def _user_sketch() -> Column:
    return hll_sketch_agg(_user_key(), DISTINCT_SKETCH_BITS)


def _user_key() -> Column:
    # Hash the ID because sketches ignore empty strings, which are valid user IDs here.
    return xxhash64("user_id")
