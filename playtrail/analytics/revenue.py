"""The purchase ledger and the daily revenue report derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    try_divide,
)

from playtrail.functions.json_text import get_unique_integer, get_unique_string
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.joins import skew_join
from playtrail.plans.full import get_or_build_user_properties
from playtrail.sources.feeds import PURCHASE_EVENT
from playtrail.sources.schemas import parse_schema
from playtrail.storage.scratch import materialize
from playtrail.storage.tables import TableSpec

PURCHASE_LEDGER = TableSpec(
    "purchase_ledger",
    parse_schema(
        """user_id string, game string, play_session_id string, time timestamp, sku string, price_cents bigint,
        date date, deliveries bigint, age int, status string"""
    ),
    day="date",
    cluster_by=("game",),
)


def purchase_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one row per purchase, with its SKU, price, buyer and the buyer's ``age`` in days since acquisition.

    Events are deduplicated on buyer, game, session, time, SKU and price, keeping the first delivery date. A missing
    buyer or game is filled in from the session. ``status`` flags purchases with ``no_price`` or ``no_buyer``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return warehouse.store(PURCHASE_LEDGER, _build_purchase_ledger(warehouse))


def game_revenue_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each game's daily revenue, payers, first-time payers and revenue per active user from the stored ledger.

    Revenue includes refunds and purchases by unknown buyers. Days without purchases are reported with zeros.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ledger = warehouse.table(PURCHASE_LEDGER)
    if not ledger.is_built():
        ledger.overwrite(_build_purchase_ledger(warehouse))
    daily_sales = (
        ledger.read()
        .groupBy(*PLAYER_KEY, "date")
        .agg(
            count("*").alias("purchases"),
            count_if(isnull("price_cents")).alias("unpriced"),
            F.sum(col("price_cents").cast("decimal(28, 0)")).alias("cents"),
        )
        .withColumn("first_date", F.min("date").over(Window.partitionBy(*PLAYER_KEY)))
        .groupBy("game", "date")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("unpriced").alias("unpriced"),
            count("user_id").alias("payers"),
            expr("count_if(user_id IS NOT NULL AND date = first_date) AS new_payers"),
            expr("double(sum(cents)) / 100 AS revenue"),
        )
    )
    daily_activity = (
        warehouse.player_days().filter("game IS NOT NULL").groupBy("game", "date")
    )
    report = (
        daily_activity.agg(count("user_id").alias("active_users"))
        .join(daily_sales, ["game", "date"], "left")
        .fillna(0)
    )
    return report.withColumn("revenue_per_user", try_divide("revenue", "active_users"))


def _build_purchase_ledger(warehouse: Warehouse) -> DataFrame:
    players = get_or_build_user_properties(warehouse).select(
        *PLAYER_KEY, "acquisition_date"
    )
    params = col("_params")
    purchase_key = [*PLAYER_KEY, "play_session_id", "time", "sku", "price_cents"]
    purchase_events = materialize(
        warehouse.play_events()
        .filter(col("event") == PURCHASE_EVENT)
        .withColumns(
            {
                "sku": get_unique_string(params, "sku"),
                "price_cents": get_unique_integer(params, "price_cents"),
            }
        )
        .select(*purchase_key, "date")
    )
    session_players = warehouse.sessions().select(
        "play_session_id", "first_user_id", "first_game"
    )
    purchases = materialize(
        skew_join(purchase_events, session_players, ["play_session_id"], "left")
        .withColumns({name: coalesce(name, f"first_{name}") for name in PLAYER_KEY})
        .groupBy(*purchase_key)
        .agg(F.min("date").alias("date"), count("*").alias("deliveries"))
    )
    return skew_join(purchases, players, PLAYER_KEY, "left").selectExpr(
        *purchases.columns,
        "datediff(date, acquisition_date) AS age",
        """CASE
            WHEN price_cents IS NULL THEN 'no_price' WHEN user_id IS NULL OR game IS NULL THEN 'no_buyer' ELSE 'ok'
        END AS status""",
    )
