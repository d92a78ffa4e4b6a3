"""Incremental instance and creator tables, loaded per feed day, that reproduce a full build as of any day.

An instance is the first event within its own feed day, so later days can only add instances. For the same reason,
a session's creators are always among its earliest users on some feed day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtrail.functions.dates import utc_day
from playtrail.marts.creators import openers, with_creator_details
from playtrail.marts.instances import (
    SOCIAL_INSTANCES,
    SOCIAL_SESSION_KEY,
    get_first_events_per_feed_day,
    filter_participation_events,
    filter_plausible_dates,
)
from playtrail.marts.interactions import session_interactions
from playtrail.marts.merged_sessions import MERGED_SESSIONS
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.properties import get_platform_acquisitions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.operators.firsts import earliest_rows
from playtrail.storage.scratch import materialize

INSTANCES_BY_ARRIVAL = replace(
    SOCIAL_INSTANCES,
    name="social_instances_arrived",
    schema={**SOCIAL_INSTANCES.schema, "arrived": "date"},
)
OPENERS_BY_ARRIVAL = replace(
    INSTANCES_BY_ARRIVAL,
    name="session_openers_arrived",
    cluster_by=(),
    indexed_by=SOCIAL_SESSION_KEY,
)


def get_instances_by_arrival(social_events: DataFrame) -> DataFrame:
    """Return instances with a plausible event date, with one row per feed day on which they ``arrived``."""
    first_events = get_first_events_per_feed_day(
        filter_participation_events(social_events)
    )
    return filter_plausible_dates(
        first_events.withColumns({"arrived": col("date"), "date": utc_day("time")})
    )


def get_openers_by_arrival(instances: DataFrame) -> DataFrame:
    return earliest_rows(instances, [*SOCIAL_SESSION_KEY, "arrived"])


def with_merged_details(house: Warehouse, first_instances: DataFrame) -> DataFrame:
    """Build creator rows from each session's earliest instances, using acquisition dates from merged sessions."""
    creators = materialize(first_instances)
    acquisitions = bloom_prefilter(
        get_platform_acquisitions(house.table(MERGED_SESSIONS).read()),
        creators,
        PLAYER_KEY,
    )
    return with_creator_details(creators, acquisitions, measured_on=creators)


def interactions_so_far(
    house: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Return interactions for ``days`` (default: all) from feed days in the warehouse scope, without reading feeds."""

    def filter_to_scope(df: DataFrame) -> DataFrame:
        return df.filter(house.scope.admits("arrived")).drop("arrived").distinct()

    instances = house.table(INSTANCES_BY_ARRIVAL).read(days)
    openers_table = house.table(OPENERS_BY_ARRIVAL)
    first_instances = openers(
        filter_to_scope(
            openers_table.read()
            if days is None
            else openers_table.read_matching(instances)
        )
    )
    return session_interactions(
        filter_to_scope(instances), with_merged_details(house, first_instances)
    )
