"""First-day player features and outcome labels for the following week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playtrail.marts.players import PLAYER_KEY, filter_player_rows
from playtrail.marts.warehouse import Warehouse
from playtrail.sources.feeds import PURCHASE_EVENT

OUTCOME_DAYS = 7

# Event types whose first-day counts are used as engagement features.
COUNTED_EVENTS = (
    "session_start",
    "game_play_start",
    "level_complete",
    "level_fail",
    "shop_open",
    "iap_request_payment",
    PURCHASE_EVENT,
    "ad_show",
    "local_notification_open",
    "client_error",
)

_ENGAGEMENT_EXPRS = {
    "log_events": "log1p(count(*))",
    "log_minutes": "log1p((unix_seconds(max(time)) - unix_seconds(min(time))) / 60)",
    **{
        f"log_{event}": f"log1p(count_if(event = '{event}'))"
        for event in COUNTED_EVENTS
    },
}

# Models only need to distinguish categories, so values are hashed to avoid a sort-based aggregation.
# Packing the time into the high bits and the hash into the low bits lets min() pick the first entry point and break ties.
_ENTRY_POINT_SORT_KEY = (
    "unix_seconds(time) * 65536 + pmod(xxhash64(lower(entry_point)), 65536)"
)
_CONTEXT_EXPRS = {
    "entry_point": f"pmod(min({_ENTRY_POINT_SORT_KEY}) FILTER (WHERE entry_point IS NOT NULL), 65536)",
    "device_tier": "max(IF(event = 'device_info', xxhash64(get_json_object(_params, '$.tier')), NULL))",
}

ENGAGEMENT_FEATURES = tuple(_ENGAGEMENT_EXPRS)
CATEGORICAL_FEATURES = ("game", "first_country_code", "first_channel", *_CONTEXT_EXPRS)


def build_first_day_profiles(warehouse: Warehouse) -> DataFrame:
    """Build one row per player with ``ENGAGEMENT_FEATURES`` and ``CATEGORICAL_FEATURES`` for their acquisition date.

    The ``returned`` and ``purchased`` labels cover the following seven days. Events are aggregated
    to one row per player and day before the join, so heavy users do not cause skew.
    """
    feature_exprs = {**_ENGAGEMENT_EXPRS, **_CONTEXT_EXPRS}
    daily_features = (
        filter_player_rows(warehouse.play_events())
        .groupBy(*PLAYER_KEY, "date")
        .agg(
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in feature_exprs.items())
        )
    )
    players = warehouse.players().select(
        *PLAYER_KEY, "acquisition_date", "first_country_code", "first_channel"
    )
    in_outcome_window = f"datediff(date, acquisition_date) BETWEEN 1 AND {OUTCOME_DAYS}"
    return (
        players.join(daily_features, list(PLAYER_KEY), "left")
        .groupBy(*players.columns)
        .agg(
            expr(f"count_if({in_outcome_window}) > 0 AS returned"),
            expr(
                f"count_if({in_outcome_window} AND log_{PURCHASE_EVENT} > 0) > 0 AS purchased"
            ),
            *(
                expr(f"max(IF(date = acquisition_date, {name}, NULL)) AS {name}")
                for name in feature_exprs
            ),
        )
    )
