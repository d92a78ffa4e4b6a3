"""Declared schemas of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def parse_schema(ddl: str) -> Schema:
    """Parse ``"name type, name type"`` into a :data:`Schema`. Only simple types are supported."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for ``spark.read.schema``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_schema(df: DataFrame, schema: Schema, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the declared columns and types."""
    actual_schema = dict(df.dtypes)
    mismatches = [
        f"{name}: declared {schema.get(name, 'absent')}, found {actual_schema.get(name, 'absent')}"
        for name in {**schema, **actual_schema}
        if schema.get(name) != actual_schema.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(
            f"{table} does not match its schema ({'; '.join(mismatches)})"
        )


def _play_feed_schema(
    installation_ids: str,
    user_id_type: str = "bigint",
    entry_point: str = "entry_point",
) -> Schema:
    return parse_schema(
        f"""date date, time timestamp, {installation_ids}, user_id {user_id_type}, country_code string,
        country_name string, play_session_id string, channel string, game string, app_version string,
        app_build bigint, event string, web_url string, {entry_point} string, _params string"""
    )


PLAY_FEEDS: Mapping[str, Schema] = {
    "play_feed_1": _play_feed_schema("global_user_id string"),
    "play_feed_2": _play_feed_schema("global_user_id string, anonymous_user_id string"),
    "play_feed_3": _play_feed_schema("anonymous_user_id string"),
    "play_feed_4": _play_feed_schema("global_user_id string"),
    "play_feed_5": _play_feed_schema(
        "global_user_id string",
        user_id_type="string",
        entry_point="facebook_entrypoint",
    ),
}

SOCIAL_FEED = "social_feed"
LABELS = "acquisition_labels"

FEEDS: Mapping[str, Schema] = {
    **PLAY_FEEDS,
    SOCIAL_FEED: parse_schema(
        """date date, time timestamp, user_id string, game string, country_code string,
        social_session_id string, event string"""
    ),
}

RAW_TABLES: Mapping[str, Schema] = {
    **FEEDS,
    LABELS: parse_schema(
        """cohort date, campaign_name string, adset_id string, ad_id string, ad_name string,
        country_code string, game string, user_id string"""
    ),
}
