"""Date filters that determine which days a run reads."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Scope:
    """Filters on the feeds' arrival date. By default, each feed is read from its own start date.

    ``since`` overrides that start date, ``until`` is an inclusive upper bound, and ``days`` selects only
    the listed dates. All are inlined as literals, so Spark prunes partitions and row groups.
    """

    since: date | None = None
    until: date | None = None
    days: tuple[date, ...] | None = None

    def first_day(self, start_date: date) -> date:
        """Return the first day to read: ``since`` if set, otherwise the source's ``start_date``."""
        return self.since or start_date

    def admits(self, column: str) -> Column:
        """Return a predicate that applies ``until`` and ``days`` to ``column``."""
        predicate = expr(
            "true" if self.until is None else f"{column} <= DATE '{self.until}'"
        )
        return (
            predicate if self.days is None else predicate & on_days(column, self.days)
        )


FULL_HISTORY = Scope()


def on_or_after(column: str, start_date: date) -> Column:
    """Return a predicate that is true where ``column`` is on or after ``start_date``."""
    return expr(f"{column} >= DATE '{start_date}'")


def on_days(column: str, days: Iterable[date | str | None]) -> Column:
    """Return a predicate that is true where ``column`` is in ``days``; ``None`` matches null dates."""
    days = list(days)
    literals = ", ".join(f"DATE '{day}'" for day in days if day is not None)
    conditions = [f"{column} IN ({literals})"] if literals else []
    if None in days:
        conditions.append(f"{column} IS NULL")
    return expr(" OR ".join(conditions) or "false")


def day_range(start_date: date, end_date: date) -> tuple[date, ...]:
    """Return every day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it starts on {start_date}"
        )
    return tuple(
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )


def with_lookback(days: Iterable[date], lookback: int) -> tuple[date, ...]:
    """Return the given days plus the ``lookback`` days before each, deduplicated and sorted."""
    return tuple(
        sorted(
            {
                day - timedelta(days=offset)
                for day in days
                for offset in range(lookback + 1)
            }
        )
    )
