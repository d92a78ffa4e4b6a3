"""Active users, churn and reactivation per game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from playtrail.functions.dates import event_day, week_start
from playtrail.marts.players import PLAYER_KEY, active_days, filter_player_rows
from playtrail.marts.warehouse import Warehouse
from playtrail.sources.feeds import PURCHASE_EVENT, RawTables

ACTIVE_WINDOW_DAYS = (1, 7, 28)

# A player has lapsed after this many days without an event.
LAPSE_DAYS = 7


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users per game, plus ``stickiness`` (daily / 28-day).

    Each active day adds 1 to a window's count, then subtracts 1 when the window expires or the user is
    next active. A running sum of these deltas avoids exploding each active day into 28 rows.
    """
    days = active_days(RawTables(spark, data_dir).play_events())
    days = days.withColumn(
        "next_date", lead("date").over(Window.partitionBy(*PLAYER_KEY).orderBy("date"))
    )
    gap_days = least(datediff("next_date", "date"), lit(max(ACTIVE_WINDOW_DAYS)))
    gap_counts = days.groupBy("game", "date", gap_days.alias("pause")).count()

    deltas = gap_counts.withColumn(
        "span", explode(lit(list(ACTIVE_WINDOW_DAYS)))
    ).selectExpr(
        "game",
        "span",
        "stack(2, date, count, date_add(date, least(pause, span)), -count) AS (date, change)",
    )
    daily_deltas = deltas.groupBy("game", "date").agg(
        *(
            F.sum(when(col("span") == span, col("change"))).alias(f"users_{span}d")
            for span in ACTIVE_WINDOW_DAYS
        )
    )
    running_window = Window.partitionBy("game").orderBy("date")
    return (
        daily_deltas.withColumns(
            {
                f"users_{span}d": F.sum(f"users_{span}d").over(running_window)
                for span in ACTIVE_WINDOW_DAYS
            }
        )
        .filter("users_1d > 0")
        .withColumn("stickiness", col("users_1d") / col("users_28d"))
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned users per game and week."""
    events = RawTables(spark, data_dir).play_events()
    weeks = (
        filter_player_rows(events)
        .select(*PLAYER_KEY, week_start("date").alias("week_start"))
        .distinct()
    )
    previous_week = lag("week_start").over(
        Window.partitionBy(*PLAYER_KEY).orderBy("week_start")
    )
    gap_groups = weeks.withColumn(
        "pause", datediff("week_start", previous_week)
    ).groupBy("game", "week_start", "pause")
    # Count each user as active in the current week and as a churn candidate in the following week.
    weekly_counts = gap_groups.count().selectExpr(
        "game",
        "pause",
        "stack(2, week_start, count, 0L, date_add(week_start, 7), 0L, count) AS (week_start, now, before)",
    )

    def count_active_if(condition: str) -> Column:
        return expr(f"sum(IF({condition}, now, 0))")

    return (
        weekly_counts.filter(col("week_start") <= events.agg(F.max("date")).scalar())
        .groupBy("game", "week_start")
        .agg(
            count_active_if("pause IS NULL").alias("new_users"),
            count_active_if("pause = 7").alias("retained_users"),
            count_active_if("pause > 7").alias("resurrected_users"),
            (F.sum("before") - count_active_if("pause = 7")).alias("churned_users"),
        )
    )


def lapsed_player_comebacks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report weekly reactivations of lapsed players by trigger, along with their subsequent retention.

    ``prompt`` is ``social`` if the player visited another player's session that day, else ``notification``
    if they opened one, else ``other``. ``stayed`` counts players who were active again within a week,
    and ``undecided`` counts those who have not returned but have been observed for less than a week.

    Events are dated by event time, so late or duplicate deliveries do not count as reactivations. Events with
    an implausible timestamp fall back to their first delivery date.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("date")
    reactivations = (
        filter_player_rows(warehouse.play_events())
        .groupBy(*PLAYER_KEY, "play_session_id", "time", "event")
        .agg(F.min("date").alias("arrival"))
        .groupBy(*PLAYER_KEY, event_day("arrival", "time").alias("date"))
        .agg(
            expr("bool_or(event = 'local_notification_open') AS was_notified"),
            expr(f"bool_or(event = '{PURCHASE_EVENT}') AS has_paid"),
        )
        .withColumns(
            {
                "previous_date": lag("date").over(player_window),
                "next_date": lead("date").over(player_window),
            }
        )
        .filter(datediff("date", "previous_date") > LAPSE_DAYS)
        .withColumn("days_observed", datediff(warehouse.last_play_day(), "date"))
    )
    social_days = warehouse.guest_visits().selectExpr(
        *PLAYER_KEY, "date", "true AS has_visited"
    )
    trigger = expr(
        "CASE WHEN has_visited THEN 'social' WHEN was_notified THEN 'notification' ELSE 'other' END"
    )
    return (
        reactivations.join(social_days.distinct(), [*PLAYER_KEY, "date"], "left")
        .groupBy(
            "game", week_start("date").alias("week_start"), trigger.alias("prompt")
        )
        .agg(
            count("*").alias("comebacks"),
            count_if("has_paid").alias("purchased"),
            count_if(datediff("next_date", "date") <= LAPSE_DAYS).alias("stayed"),
            count_if(isnull("next_date") & (col("days_observed") < LAPSE_DAYS)).alias(
                "undecided"
            ),
        )
    )
