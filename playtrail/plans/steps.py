"""The five steps of the mart pipeline, each defining a table's full build and incremental update."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from playtrail.concurrency import run_concurrently
from playtrail.marts.creators import (
    SESSION_CREATORS,
    openers,
    with_creator_details,
    with_creator_id,
)
from playtrail.marts.instances import (
    SOCIAL_INSTANCES,
    SOCIAL_SESSION_KEY,
    social_instances,
)
from playtrail.marts.interactions import SESSION_INTERACTIONS, session_interactions
from playtrail.marts.metrics import CAMPAIGN_METRICS, campaign_metrics
from playtrail.marts.players import PLAYER_KEY
from playtrail.marts.properties import (
    PROPERTIES_KEY,
    SESSION_PROPERTIES,
    summarize_channels,
    merge_summaries,
    summaries_to_properties,
    session_properties,
)
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.bloom import bloom_prefilter
from playtrail.operators.joins import anti_join
from playtrail.sources.scope import with_lookback
from playtrail.storage.run_log import FULL_BUILD
from playtrail.storage.scratch import scratch_scope
from playtrail.storage.tables import DayPartitionedTable, TableSpec

_log = logging.getLogger(__name__)


class Run:
    """An incremental run over a set of days. Its ``name`` is derived deterministically from those days.

    If ``redo`` is set, completed steps are rerun and their previous output is replaced.
    """

    def __init__(self, days: Iterable[date], redo: bool = False):
        self.days = tuple(sorted(set(days)))
        self.redo = redo
        if not self.days:
            raise ValueError("a run needs at least one day")
        self.eve = self.days[0] - timedelta(days=1)
        self.last_day = self.days[-1]
        checksum = zlib.crc32(",".join(map(str, self.days)).encode())
        self.name = (
            str(self.last_day)
            if len(self.days) == 1
            else f"{self.days[0]}_{self.last_day}_{checksum:08x}"
        )

    def widened(self, window_days: int) -> Run:
        """Return a copy of this run that also covers the ``window_days - 1`` days before each run day."""
        lookback_run = copy(self)
        lookback_run.days = with_lookback(self.days, window_days - 1)
        return lookback_run


@dataclass(frozen=True)
class Step:
    """A pipeline step that defines the full build and incremental update of one table.

    The update covers a lookback ``window`` of days ending on each run day, to capture late-arriving rows. If
    ``needs_every_day`` is set, the step rejects a run unless the preceding day has been applied.
    """

    spec: TableSpec
    all_rows: Callable[[Warehouse], DataFrame]
    update: Callable[[Warehouse, Run], None]
    window: int = 1
    needs_every_day: bool = False

    def rebuild(self, house: Warehouse, run: str = FULL_BUILD) -> None:
        """Overwrite the table with a full build."""
        house.table(self.spec).overwrite(self.all_rows(house), run, house.scope.until)

    def build_if_missing(self, house: Warehouse) -> None:
        """Run a full build if the table does not exist yet."""
        if not house.table(self.spec).is_built():
            self.rebuild(house)

    def apply(self, house: Warehouse, run: Run) -> None:
        """Process the days of ``run`` not yet applied to the table, or run a full build if the table is missing."""
        table = house.table(self.spec)
        table.recover()
        is_full_build_rerun = (
            run.redo
            and table.runs.run_of(run.last_day) == FULL_BUILD
            and table.runs.latest() == run.name
        )
        if is_full_build_rerun or not table.is_built():
            self.rebuild(house.as_of(run.last_day), run.name)
            return
        pending_days = [
            day for day in run.days if run.redo or not table.runs.has_applied(day)
        ]
        if not pending_days:
            _log.info(
                "%s: skipped run %s, whose days have been applied before",
                self.spec.name,
                run.name,
            )
            return
        run = Run(pending_days, run.redo)
        self._refuse_overlaps_and_gaps(table, run)
        table.runs.claim(run.name, run.days)
        with scratch_scope(house.spark):
            self.update(house.as_of(run.last_day), run.widened(self.window))

    def _refuse_overlaps_and_gaps(self, table: DayPartitionedTable, run: Run) -> None:
        for day in run.days:
            if (existing_run := table.runs.run_of(day)) not in (None, run.name):
                raise ValueError(
                    f"{self.spec.name}: {day} belongs to run {existing_run}; start that one again instead"
                )
        if self.needs_every_day and not table.runs.has_applied(run.eve):
            raise ValueError(
                f"{self.spec.name} would lack the rows of {run.eve}; run that day first"
            )


def insert_unseen_sessions(
    house: Warehouse, run: Run, events: DataFrame | None = None
) -> None:
    """Insert sessions whose IDs are not in the table yet, deriving their properties from the run's ``events`` only."""
    table = house.table(SESSION_PROPERTIES)
    events = house.play_events(run.days) if events is None else events
    summaries = anti_join(
        summarize_channels(events),
        bloom_prefilter(table.read_before(run.name), events, ["id"]),
        ["id"],
    )
    table.append(
        summaries_to_properties(merge_summaries(summaries), *PROPERTIES_KEY), run.name
    )


def _reload_instances(house: Warehouse, run: Run) -> None:
    """Overwrite the run's partitions, appending late or clock-skewed instances to their own date partitions."""
    house.table(SOCIAL_INSTANCES).append(
        social_instances(house.social_events(run.days)), run.name, run.days
    )


def _insert_new_creators(house: Warehouse, run: Run) -> None:
    """Insert the earliest users not yet stored for each session, even if the session already has a creator."""
    table = house.table(SESSION_CREATORS)
    instances = with_creator_id(house.instances(run.days))
    candidates = anti_join(
        instances,
        bloom_prefilter(table.read_before(run.name), instances, ["id"]),
        ["id"],
    )
    acquisitions = bloom_prefilter(house.acquisitions(), instances, PLAYER_KEY)
    table.append(
        with_creator_details(openers(candidates), acquisitions, measured_on=instances),
        run.name,
    )


def _replace_interactions(house: Warehouse, run: Run) -> None:
    creators = house.creators()
    instances = house.instances(run.days)
    interactions = session_interactions(
        instances, bloom_prefilter(creators, instances, SOCIAL_SESSION_KEY)
    )
    house.table(SESSION_INTERACTIONS).replace_days(interactions, run.days, run.name)


def _replace_metrics(house: Warehouse, run: Run) -> None:
    interactions = house.interactions(run.days)
    labels = bloom_prefilter(
        house.labels(),
        interactions.selectExpr("session_creator AS user_id"),
        ["user_id"],
    )
    house.table(CAMPAIGN_METRICS).replace_days(
        campaign_metrics(interactions, labels), run.days, run.name
    )


PROPERTIES_STEP = Step(
    SESSION_PROPERTIES,
    lambda house: session_properties(house.play_events()),
    insert_unseen_sessions,
)
INSTANCES_STEP = Step(
    SOCIAL_INSTANCES,
    lambda house: social_instances(house.social_events()),
    _reload_instances,
)
CREATORS_STEP = Step(SESSION_CREATORS, Warehouse.fresh_creators, _insert_new_creators)
INTERACTIONS_STEP = Step(
    SESSION_INTERACTIONS, Warehouse.fresh_interactions, _replace_interactions, window=2
)
METRICS_STEP = Step(
    CAMPAIGN_METRICS,
    lambda house: campaign_metrics(house.interactions(), house.labels()),
    _replace_metrics,
)

Chain = Sequence[Sequence[Step]]
"""Groups of steps in dependency order. A step depends only on tables from earlier groups."""

CHAIN: Chain = (
    (PROPERTIES_STEP, INSTANCES_STEP),
    (CREATORS_STEP,),
    (INTERACTIONS_STEP,),
    (METRICS_STEP,),
)
MARTS = tuple(step.spec for group in CHAIN for step in group)


def chain_with_lookback_windows(windows: Mapping[str, int]) -> Chain:
    """Return the default chain with the lookback window, in days, overridden for each mart in ``windows``."""
    unknown_marts = windows.keys() - {spec.name for spec in MARTS}
    if unknown_marts or any(days < 1 for days in windows.values()):
        raise ValueError(
            f"windows are one day or more of {', '.join(spec.name for spec in MARTS)}"
        )
    return [
        [
            replace(step, window=windows.get(step.spec.name, step.window))
            for step in group
        ]
        for group in CHAIN
    ]


def for_each_step(
    house: Warehouse, chain: Chain, action: Callable[[Step], None]
) -> None:
    """Call ``action`` on every step, concurrently within each group. A failure prevents later groups from running."""
    for group in chain:
        run_concurrently(house.spark, *(partial(action, step) for step in group))


def run_chain(house: Warehouse, run: Run, chain: Chain = CHAIN) -> None:
    """Apply one run to every table in ``chain``. A restarted run resumes where it stopped."""
    for_each_step(house, chain, lambda step: step.apply(house, run))


def run_each_day(
    house: Warehouse, days: Iterable[date], chain: Chain = CHAIN
) -> DataFrame:
    """Run ``chain`` once per day and return the output table of its last step."""
    for day in sorted(days):
        run_chain(house, Run([day]), chain)
    return house.table(chain[-1][-1].spec).read()
