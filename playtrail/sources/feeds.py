"""Batch and streaming readers that normalize the raw feeds to a common schema."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.text import experiment_name, string_param, surrogate_key
from playtrail.sources.schemas import (
    LABELS,
    PLAY_FEEDS,
    RAW_TABLES,
    SOCIAL_FEED,
    SchemaMismatch,
    to_ddl,
    parse_schema,
    require_schema,
)
from playtrail.sources.scope import FULL_HISTORY, Scope, on_or_after
from playtrail.storage.locations import Location

# Earliest dates with usable data for the play feeds, the third play feed and the social feed.
PLAY_START_DATE = date(2020, 9, 10)
THIRD_FEED_START_DATE = date(2022, 4, 1)
SOCIAL_START_DATE = date(2022, 1, 1)

PURCHASE_EVENT = "iap_request_payment_success"

# Columns present in every play feed, though the source name or type may differ.
COMMON_COLUMNS = parse_schema(
    """date date, time timestamp, global_user_id string, user_id string, country_code string,
    country_name string, play_session_id string, channel string, game string, app_version string,
    app_build bigint, event string, web_url string, entry_point string"""
)


@dataclass(frozen=True)
class PlaySource:
    """A source of play events: a raw table, its start date (``floor``) and its column name overrides.

    ``columns`` maps a common column name to its name in this table.
    """

    feed: int
    table: str
    floor: date = PLAY_START_DATE
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        schema = PLAY_FEEDS.get(self.table, {})
        missing = [
            name
            for name in COMMON_COLUMNS
            if self.columns.get(name, name) not in schema
        ]
        if missing:
            raise SchemaMismatch(
                f"source {self.feed}: {self.table} declares no column for {', '.join(missing)}"
            )


PLAY_SOURCES = (
    PlaySource(1, "play_feed_1"),
    PlaySource(2, "play_feed_2"),
    PlaySource(
        3, "play_feed_3", THIRD_FEED_START_DATE, {"global_user_id": "anonymous_user_id"}
    ),
    PlaySource(4, "play_feed_4"),
    PlaySource(5, "play_feed_5", columns={"entry_point": "facebook_entrypoint"}),
)


def parse_sources(toml: str) -> tuple[PlaySource, ...]:
    """Parse each ``[[source]]`` TOML table into a :class:`PlaySource`."""
    return tuple(PlaySource(**fields) for fields in tomllib.loads(toml)["source"])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


class RawTables:
    """Batch reader for the raw tables under ``data_dir``, each a file or directory named ``<table>.parquet``.

    Each table's files are listed once, so all steps of a run see the same snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        play_sources: Sequence[PlaySource] = PLAY_SOURCES,
    ):
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self.play_sources = tuple(play_sources)
        self._tables: dict[str, DataFrame] = {}
        self._play_events: dict[date | None, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a raw table, unfiltered, with its declared schema."""
        if name not in self._tables:
            self._tables[name] = self._read(
                self._location(name), to_ddl(RAW_TABLES[name])
            )
        return self._tables[name]

    def check_schema(self, name: str, scope: Scope = FULL_HISTORY) -> None:
        """Raise ``SchemaMismatch`` unless the table's files have the declared columns and types.

        For a date-partitioned table, only the partitions for the days in ``scope`` are opened.
        """
        location = self._location(name)
        reader, directories = self.spark.read.option("mergeSchema", True), [location]
        if scope.days and location.glob("date=*", at_most=1):
            reader = reader.option("basePath", location.path)
            directories = [
                directory
                for day in scope.days
                for directory in location.glob(f"date={day}")
            ]
        if directories:
            require_schema(
                reader.parquet(*(directory.path for directory in directories)),
                RAW_TABLES[name],
                name,
            )

    def play_events(self, scope: Scope = FULL_HISTORY) -> DataFrame:
        """Union all play sources, adding experiment columns and a surrogate key per session and channel."""
        if scope.since not in self._play_events:
            events = union_all(
                [self._harmonised(source, scope) for source in self.play_sources]
            )
            self._play_events[scope.since] = events.withColumns(
                {
                    "id": surrogate_key("play_session_id", "channel"),
                    "ab_test": experiment_name("event"),
                    "ab_group": string_param("_params", "event"),
                }
            )
        return self._play_events[scope.since].filter(scope.admits("date"))

    def social_events(self, scope: Scope = FULL_HISTORY) -> DataFrame:
        """Read the social feed within ``scope``, by default from the feed's start date."""
        return self.table(SOCIAL_FEED).filter(
            on_or_after("date", scope.first_day(SOCIAL_START_DATE))
            & scope.admits("date")
        )

    def labels(self) -> DataFrame:
        """Return the acquisition labels, which are always read in full."""
        return self.table(LABELS)

    def _harmonised(self, source: PlaySource, scope: Scope) -> DataFrame:
        columns = [
            f"CAST({source.columns.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in COMMON_COLUMNS.items()
        ]
        df = self.table(source.table).selectExpr(
            f"{source.feed} AS feed", *columns, "_params"
        )
        return df.filter(on_or_after("date", scope.first_day(source.floor)))

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def _read(self, location: Location, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(location.path)


class RawStreams(RawTables):
    """Streaming reader for the raw tables that ingests each new file in a table's directory.

    ``max_bytes_per_trigger`` limits how much a micro-batch reads from each feed, so the backlog
    from a long history or extended downtime is processed over multiple batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        max_bytes_per_trigger: int = 64 * 2**30,
    ):
        super().__init__(spark, data_dir)
        self.max_bytes_per_trigger = max_bytes_per_trigger

    def _read(self, location: Location, schema: str) -> DataFrame:
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        path = (
            re.sub(r".$", r"[\g<0>]", location.path)
            if location.is_file()
            else location.path
        )
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_bytes_per_trigger)
            .option("maxFileAge", "36500d")
            .parquet(path)
        )
