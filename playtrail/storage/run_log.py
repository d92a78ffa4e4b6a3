"""Run history of a stored table, kept as marker files alongside its data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from playtrail.storage.locations import Location

FULL_BUILD = "full"


class RunLog:
    """Tracks the runs finished since a table's last full build, and which run each day is assigned to."""

    def __init__(self, table: Location):
        self._table = table

    def is_built(self) -> bool:
        return bool(self._build())

    def has_finished(self, run: str) -> bool:
        return (self._runs() / run).exists()

    def run_of(self, day: date) -> str | None:
        """Return the run that claimed ``day``, finished or not, or else ``FULL_BUILD`` if the full build covers it."""
        _, _, last_day = self._build().partition("_")
        return (self._runs() / f"day_{day}").read_text() or (
            FULL_BUILD if str(day) <= last_day else None
        )

    def has_applied(self, day: date) -> bool:
        """Return whether the feed rows for ``day`` have been applied to the table."""
        run = self.run_of(day)
        return run == FULL_BUILD or (run is not None and self.has_finished(run))

    def latest(self) -> str:
        """Return the most recently finished run."""
        return (self._table / "_latest").read_text()

    def written_at(self) -> int:
        """Return the latest run's finish time in milliseconds (file system clock), or 0 if no run has finished."""
        marker = self._table / "_latest"
        return marker.modified_at() if marker.exists() else 0

    def claim(self, run: str, days: Iterable[date]) -> None:
        """Record that ``run`` is about to apply ``days``."""
        runs_dir = self._runs()
        for day in days:
            (runs_dir / f"day_{day}").write_text(run)

    def finish(self, run: str) -> None:
        (self._table / "_latest").write_text(run)
        (self._runs() / run).write_text()

    def finish_build(self, run: str, last_day: date | None) -> None:
        """Start a new run log for a full build, which covers feed rows up to ``last_day`` if known."""
        build_id = f"{uuid4().hex}_{last_day or ''}"
        (self._table / "_latest").write_text(run)
        (self._table / "_finished" / build_id / run).write_text()
        (self._table / "_built").write_text(build_id)

    def _build(self) -> str:
        return (self._table / "_built").read_text()

    def _runs(self) -> Location:
        return self._table / "_finished" / (self._build() or "none")
