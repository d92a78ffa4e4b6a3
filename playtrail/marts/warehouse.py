"""Data access layer through which all jobs read raw tables and marts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.concurrency import run_concurrently
from playtrail.marts.creators import SESSION_CREATORS, openers, session_creators
from playtrail.marts.instances import (
    SOCIAL_INSTANCES,
    participations,
    social_instances,
    filter_plausible_dates,
)
from playtrail.marts.interactions import (
    SESSION_INTERACTIONS,
    guest_visits,
    session_interactions,
)
from playtrail.marts.players import (
    PLAYER_DAYS,
    PLAYER_VERSIONS,
    USER_PROPERTIES,
    get_current_players,
    player_days,
    get_player_sessions,
    user_properties,
)
from playtrail.marts.properties import (
    SESSION_PROPERTIES,
    deduplicate_sessions,
    get_platform_acquisitions,
    sessions,
)
from playtrail.sources.feeds import PLAY_SOURCES, PlaySource, RawTables
from playtrail.sources.scope import FULL_HISTORY, Scope, on_days
from playtrail.storage.locations import Location
from playtrail.storage.scratch import materialize, scratch_folder
from playtrail.storage.tables import DayPartitionedTable, TableSpec


class Warehouse:
    """Provides access to the raw tables under ``data_dir`` and the stored tables under ``warehouse_dir``.

    A mart is read from its stored table if that has been built. Otherwise it is derived from the feed
    days in ``scope``, so every job can also run on raw data alone. Without ``warehouse_dir``, tables
    are written to a new shared scratch directory that exists for the lifetime of the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        scope: Scope = FULL_HISTORY,
        play_sources: Sequence[PlaySource] = PLAY_SOURCES,
    ):
        self.spark = spark
        self.raw = RawTables(spark, data_dir, play_sources)
        self.location = (
            scratch_folder(spark)
            if warehouse_dir is None
            else Location(spark, warehouse_dir)
        )
        self.scope = scope
        self._tables: dict[str, DayPartitionedTable] = {}
        self._derived: dict[str, DataFrame] = {}

    def as_of(self, day: date) -> Warehouse:
        """Return a copy of this warehouse that excludes feed rows that arrived after ``day``."""
        scoped_warehouse = copy(self)
        scoped_warehouse.scope, scoped_warehouse._derived = (
            replace(self.scope, until=day),
            {},
        )
        return scoped_warehouse

    def table(self, spec: TableSpec) -> DayPartitionedTable:
        """Return the table for ``spec``, which may not be built yet."""
        return self._tables.setdefault(spec.name, spec.open(self.location))

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.table(spec).overwrite(df)
        return self.table(spec).read()

    def play_events(self, days: tuple[date, ...] | None = None) -> DataFrame:
        """Return the normalized play events in scope, optionally only those that arrived on ``days``."""
        return self.raw.play_events(replace(self.scope, days=days))

    def social_events(self, days: tuple[date, ...] | None = None) -> DataFrame:
        """Return the social events in scope, optionally only those that arrived on ``days``."""
        return self.raw.social_events(replace(self.scope, days=days))

    def labels(self) -> DataFrame:
        """Return all acquisition labels."""
        return self.raw.labels()

    def player_days(self) -> DataFrame:
        """Return the active days per user and game, including rows with null keys."""
        derive = partial(
            self._derived_once, "player_days", lambda: player_days(self.play_events())
        )
        return self._stored_or(PLAYER_DAYS, derive).filter(self.scope.admits("date"))

    def last_play_day(self) -> Column:
        """Return the latest play event arrival date as a scalar subquery on the smallest available table."""
        has_player_days = (
            "player_days" in self._derived or self.table(PLAYER_DAYS).is_built()
        )
        return (
            (self.player_days() if has_player_days else self.play_events())
            .agg(F.max("date"))
            .scalar()
        )

    def latest_properties(self) -> DayPartitionedTable:
        """Reopen the session properties table, so that a long-running stream sees the latest writes."""
        return SESSION_PROPERTIES.open(self.location).require_built()

    def sessions(self) -> DataFrame:
        """Return one row of session properties per non-null ``play_session_id``."""
        table = self.table(SESSION_PROPERTIES)
        df = (
            deduplicate_sessions(table.read())
            if table.is_built()
            else sessions(self.play_events())
        )
        return df.filter("play_session_id IS NOT NULL")

    def players(self) -> DataFrame:
        """Return user properties from an up-to-date full build, falling back to daily versions, then sessions."""
        full_build = self.table(USER_PROPERTIES)
        versions = self.table(PLAYER_VERSIONS)
        related_tables = (versions, self.table(SESSION_PROPERTIES))
        if full_build.is_built() and all(
            full_build.runs.written_at() >= table.runs.written_at()
            for table in related_tables
        ):
            return full_build.read()
        return (
            get_current_players(versions.read()).drop("changed_on")
            if versions.is_built()
            else self.fresh_players()
        )

    def fresh_players(self) -> DataFrame:
        """Recompute user properties from sessions, even if a stored table exists."""
        return user_properties(get_player_sessions(self.sessions()))

    def acquisitions(self) -> DataFrame:
        """Return each player's acquisition date on the social platform."""
        table = self.table(SESSION_PROPERTIES)
        if table.is_built():
            return get_platform_acquisitions(table.read())
        return self._derived_once(
            "acquisitions",
            lambda: get_platform_acquisitions(sessions(self.play_events())),
        )

    def all_instances(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the social instances, including those with null or implausible dates."""
        derive = partial(
            self._derived_once,
            "instances",
            lambda: social_instances(self.social_events()),
        )
        return self._stored_or(SOCIAL_INSTANCES, derive, days)

    def instances(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the social instances with plausible dates, used to derive creators and interactions."""
        return filter_plausible_dates(self.all_instances(days), self.scope)

    def participations(self) -> DataFrame:
        """Return all instances without country. These are cheaper to derive but may contain duplicates."""
        derive = partial(
            self._derived_once,
            "participations",
            lambda: participations(self.social_events()),
        )
        return self._stored_or(SOCIAL_INSTANCES, derive).drop("country_code")

    def creators(self) -> DataFrame:
        """Return the session creators."""
        return self._stored_or(SESSION_CREATORS, self.fresh_creators)

    def fresh_creators(self) -> DataFrame:
        """Recompute creators from instances and session properties, even if a stored table exists."""
        return session_creators(
            *run_concurrently(self.spark, self.instances, self.acquisitions)
        )

    def interactions(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the session interactions."""
        return self._stored_or(SESSION_INTERACTIONS, self.fresh_interactions, days)

    def fresh_interactions(self) -> DataFrame:
        """Recompute interactions from instances and creators, even if a stored table exists."""
        creators = self.creators()
        return session_interactions(self.instances(), creators)

    def openers(self) -> DataFrame:
        """Return creators without ``id`` and ``acquisition_date``; deriving them requires only the social feed."""
        return self._stored_or(
            SESSION_CREATORS, lambda: openers(self.instances())
        ).drop("id", "acquisition_date")

    def visits(self) -> DataFrame:
        """Return interactions without ``acquisition_date``; deriving them requires only the social feed."""
        df = self._stored_or(
            SESSION_INTERACTIONS,
            lambda: session_interactions(self.instances(), self.openers()),
        )
        return df.drop("acquisition_date")

    def guest_visits(self) -> DataFrame:
        """Return every visit by a known user to another known user's session, regardless of country."""
        return guest_visits(self.instances(), self.openers())

    def _stored_or(
        self,
        spec: TableSpec,
        derive: Callable[[], DataFrame],
        days: Sequence[date] | None = None,
    ) -> DataFrame:
        table = self.table(spec)
        if table.is_built():
            return table.read(days)
        return derive() if days is None else derive().filter(on_days(spec.day, days))

    def _derived_once(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        """Materialize and cache a small result of a costly scan; jobs often read it for both visitors and creators."""
        if name not in self._derived:
            self._derived[name] = materialize(derive())
        return self._derived[name]
