"""Player retention and revenue by acquisition source: paid, social referral or organic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from playtrail.analytics.virality import recruits
from playtrail.functions.text import string_param, integer_param
from playtrail.marts.metrics import paid_players
from playtrail.marts.players import (
    PLAYER_KEY,
    is_retained,
    filter_player_rows,
    with_active_dates,
)
from playtrail.marts.warehouse import Warehouse
from playtrail.sources.feeds import PURCHASE_EVENT
from playtrail.storage.scratch import materialize

REVENUE_AGES = (0, 1, 7, 14, 30)

# Prices can be any bigint, so sum them as decimals to avoid overflow.
_CENTS = "decimal(38, 0)"
_ACQUISITION_SOURCE_KEY = ("game", "source", "campaign_name")


def acquisition_source_retention(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare first-week retention and payer conversion across paid, socially recruited and organic players."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    player_days = warehouse.player_days()
    eligible = _get_players_with_source(warehouse).filter(
        datediff(warehouse.last_play_day(), "acquisition_date") >= 7
    )
    return (
        with_active_dates(eligible, player_days)
        .groupBy(*_ACQUISITION_SOURCE_KEY)
        .agg(
            count("*").alias("players"),
            count_if(is_retained(1)).alias("retained_d1"),
            count_if(is_retained(7)).alias("retained_d7"),
            count_if(datediff("first_purchase_date", "acquisition_date") <= 7).alias(
                "payers_d7"
            ),
        )
    )


def acquisition_source_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute cumulative revenue per player by source, campaign and age, for comparison with cost per install.

    Each ``age`` includes only players who have reached it. Purchase events are deduplicated on session, time,
    SKU and price. ``unpriced_purchases`` counts purchases whose price cannot be parsed, which are excluded
    from revenue. Revenue is null if it overflows a bigint.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    daily_spend = _aggregate_daily_spend(warehouse.play_events())
    spend_history = daily_spend.groupBy(*PLAYER_KEY).agg(
        expr("collect_list(struct(date, cents, unpriced)) AS spending")
    )
    spend_to_date = F.filter(
        "spending", lambda day: datediff(day["date"], "acquisition_date") <= col("age")
    )
    total_cents = aggregate("spent.cents", lit(0).cast(_CENTS), lambda acc, x: acc + x)
    revenue_by_age = (
        _get_players_with_source(warehouse)
        .join(spend_history, list(PLAYER_KEY), "left")
        .withColumn("age", explode(lit(list(REVENUE_AGES))))
        .filter(date_add("acquisition_date", "age") <= warehouse.last_play_day())
        .withColumn("spent", coalesce(spend_to_date, array()))
        .groupBy(*_ACQUISITION_SOURCE_KEY, "age")
        .agg(
            count("*").alias("players"),
            expr("count_if(size(spent) > 0) AS payers"),
            F.sum(total_cents).try_cast("bigint").alias("revenue_cents"),
            expr(
                "sum(aggregate(spent.unpriced, 0L, (total, count) -> total + count)) AS unpriced_purchases"
            ),
        )
    )
    return revenue_by_age.withColumn(
        "cents_per_player", col("revenue_cents") / col("players")
    )


def _get_players_with_source(warehouse: Warehouse) -> DataFrame:
    """Return one row per player with their acquisition ``source``. Paid attribution takes precedence over social."""
    players = materialize(
        warehouse.players().select(
            *PLAYER_KEY, "acquisition_date", "first_purchase_date"
        )
    )
    source = (
        when(isnotnull("campaign_name"), "paid")
        .when(isnotnull("recruiter"), "social")
        .otherwise("organic")
    )
    return (
        players.join(paid_players(warehouse.labels()), list(PLAYER_KEY), "left")
        .join(
            recruits(warehouse, players).select(*PLAYER_KEY, "recruiter"),
            list(PLAYER_KEY),
            "left",
        )
        .withColumn("source", source)
    )


def _aggregate_daily_spend(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated purchases by player and first delivery date."""
    price = integer_param("_params", "price_cents")
    return (
        filter_player_rows(events)
        .filter(col("event") == PURCHASE_EVENT)
        .groupBy(
            *PLAYER_KEY,
            "play_session_id",
            "time",
            string_param("_params", lit("sku")),
            price.alias("price"),
        )
        .agg(F.min("date").alias("date"))
        .groupBy(*PLAYER_KEY, "date")
        .agg(
            expr(f"coalesce(sum(price::{_CENTS}), 0) AS cents"),
            expr("count_if(price IS NULL) AS unpriced"),
        )
    )
