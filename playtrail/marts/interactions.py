"""Session interactions: each visit to a social session, with the session's creator and its age."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtrail.operators.joins import skew_join
from playtrail.sources.schemas import parse_schema
from playtrail.storage.tables import TableSpec

SESSION_INTERACTIONS = TableSpec(
    "session_interactions",
    parse_schema(
        """date_interaction date, game string, country_code string, user_id string, acquisition_date date,
        social_session_id string, session_creation_date date, session_creator string, session_age int"""
    ),
    day="date_interaction",
    cluster_by=("game", "country_code"),
)


def session_interactions(instances: DataFrame, creators: DataFrame) -> DataFrame:
    """Join each instance to its session's creators in the same country.

    On the creation date, the user and creator must be non-null and different, since creating a
    session is not an interaction. Extra columns from either side, such as the creator's
    ``acquisition_date``, are passed through.
    """
    visits = instances.drop("time").withColumnRenamed("date", "date_interaction")
    session_creators = creators.drop("time", "id").withColumnsRenamed(
        {"date": "session_creation_date", "user_id": "session_creator"}
    )
    return (
        skew_join(
            visits, session_creators, ["social_session_id", "game", "country_code"]
        )
        .selectExpr(
            "*", "datediff(date_interaction, session_creation_date) AS session_age"
        )
        .filter("session_age != 0 OR user_id != session_creator")
    )


def filter_visitor_interactions(interactions: DataFrame) -> DataFrame:
    """Filter to interactions where the user and session creator are non-null and different."""
    return interactions.filter("user_id != session_creator")


def guest_visits(instances: DataFrame, creators: DataFrame) -> DataFrame:
    """Join each instance to its session's creators in any country, excluding self-visits and null users."""
    join_keys = ["game", "social_session_id"]
    session_creators = creators.selectExpr(
        *join_keys, "user_id AS session_creator"
    ).distinct()
    return filter_visitor_interactions(
        skew_join(
            instances.select(*join_keys, "user_id", "date"), session_creators, join_keys
        )
    )
