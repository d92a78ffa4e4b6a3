"""Session creators. Social sessions have no creation event, so the earliest user is treated as the creator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtrail.functions.text import surrogate_key
from playtrail.marts.instances import SOCIAL_INSTANCES, SOCIAL_SESSION_KEY
from playtrail.operators.firsts import earliest_rows
from playtrail.operators.joins import skew_join
from playtrail.storage.tables import TableSpec

SESSION_CREATORS = TableSpec(
    "session_creators",
    {**SOCIAL_INSTANCES.schema, "id": "string", "acquisition_date": "date"},
    day="date",
    appendable=True,
)


def with_creator_id(instances: DataFrame) -> DataFrame:
    """Add ``id``, the surrogate key for a user in a social session."""
    return instances.withColumn(
        "id", surrogate_key("user_id", "game", "social_session_id")
    )


def openers(instances: DataFrame) -> DataFrame:
    """Return the earliest instances of each social session, including ties."""
    return earliest_rows(instances, SOCIAL_SESSION_KEY)


def session_creators(instances: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Return each session's earliest instances with the creator ``id`` and, if known, the acquisition date."""
    return with_creator_details(openers(instances), acquisitions, measured_on=instances)


def with_creator_details(
    creators: DataFrame, acquisitions: DataFrame, measured_on: DataFrame
) -> DataFrame:
    """Build creator rows from each session's earliest instances, detecting skewed join keys in ``measured_on``."""
    enriched = skew_join(
        creators, acquisitions, ["user_id", "game"], "left", measured_on=measured_on
    )
    return with_creator_id(enriched).selectExpr(*SESSION_CREATORS.schema)
