"""Materialized views derived from silver and refreshed incrementally.

Before a job modifies silver, it records the affected dates and trips in a change journal. Each view
checkpoints the last entry it applied and recomputes the rows affected by later entries. This is
idempotent, so a view also catches up after an interruption or a missed merge. A view is fully
rebuilt if it is new or encounters a gap in the journal.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.plans.upsert import upsert
from curblake.session import run_concurrently
from curblake.sources.day_index import DayIndex
from curblake.sources.journal import Journal
from curblake.sources.scratch import temporary_scratch
from curblake.sources.table import Table

_CHANGE_JOURNAL_SCHEMA = schemas.schema(
    event_date=schemas.DATE, trip_id=schemas.STRING, event_type=schemas.STRING
)


def change_journal(silver: Table) -> Journal:
    """Return the journal of dates, trips and event types affected by each change to silver."""
    return Journal(silver.workspace, "changes", _CHANGE_JOURNAL_SCHEMA)


def record_change(silver: Table, inserts: DataFrame, deletes: DataFrame) -> None:
    """Record pending inserts and deletes in silver's change journal."""
    changes = inserts.select(_CHANGE_JOURNAL_SCHEMA.names).unionByName(
        deletes.select(_CHANGE_JOURNAL_SCHEMA.names)
    )
    change_journal(silver).add(changes.distinct())


def id_index(silver: Table) -> DayIndex:
    """Return the index that maps event and trip IDs to silver's date partitions."""
    return DayIndex(silver, ["event_id", "trip_id"])


@dataclass(frozen=True)
class MaterializedView(ABC):
    """A table that stores the result of ``derive(silver)``."""

    table: Table
    derive: Callable[[DataFrame], DataFrame]

    def state(self) -> dict:
        """Return the checkpoint: the last applied ``change`` and whether the view is ``complete``."""
        return self.table.workspace.read_note("shows")

    def mark(self, change_id: int | None, complete: bool) -> None:
        """Write the checkpoint returned by :meth:`state`."""
        self.table.workspace.write_note("shows", change=change_id, complete=complete)

    def refresh(self, silver: Table, index: DayIndex) -> None:
        """Apply all pending changes from silver to the view."""
        journal = change_journal(silver)
        applied_id = self.state().get("change")
        latest_id = journal.last()
        has_valid_checkpoint = (
            self.table.recover().root.exists()
            and applied_id is not None
            and applied_id <= latest_id
        )
        if has_valid_checkpoint and applied_id == latest_id:
            return
        if has_valid_checkpoint and journal.lists(
            pending_ids := range(applied_id + 1, latest_id + 1)
        ):
            self.mark(applied_id, complete=False)
            self._revise(silver, journal.read(pending_ids), index)
            self.mark(latest_id, complete=True)
        else:
            build_views([self], silver.read(), latest_id)

    @abstractmethod
    def _revise(self, silver: Table, changes: DataFrame, index: DayIndex) -> None:
        """Recompute only the rows affected by the journal records in ``changes``."""


@dataclass(frozen=True)
class DayView(MaterializedView):
    """A view in which each row depends only on events with the same ``event_date``."""

    def _revise(self, silver: Table, changes: DataFrame, index: DayIndex) -> None:
        changed_days = changes.select("event_date").distinct()
        upsert(
            self.table, changed_days, self.derive(silver.read(silver.days_of(changes)))
        )


@dataclass(frozen=True)
class TripView(MaterializedView):
    """A view in which each row depends only on its trip's events of the given ``types``.

    Each row is stored in the date partition of one of those events, or in the null partition. A trip
    is recomputed from all of those events so that values from a superseded retry are retracted.
    """

    types: Collection[str]

    def _revise(self, silver: Table, changes: DataFrame, index: DayIndex) -> None:
        is_relevant = F.col("event_type").isin(*self.types)
        changes = changes.filter(is_relevant)
        if not (changed_days := silver.days_of(changes)):
            return
        with temporary_scratch(self.table.spark) as scratch:
            trip_ids = scratch.materialize(changes.select("trip_id").distinct())
            trip_days = index.days_with(trip_ids, "trip_id")
            derived = self.derive(silver.read(trip_days).filter(is_relevant))
            updates = derived.join(trip_ids, "trip_id", "left_semi")
            upsert(
                self.table,
                trip_ids,
                scratch.materialize(updates),
                {*trip_days, *changed_days, None},
            )


def build_views(
    views: Sequence[MaterializedView], silver: DataFrame, change_id: int | None = None
) -> None:
    """Rebuild the views from ``silver``. If any build fails, all existing views are left unchanged."""
    with ExitStack() as stack:
        existing_tables = [
            view.table for view in views if view.table.recover().root.names()
        ]
        staging_tables = {
            table: stack.enter_context(table.staging()) for table in existing_tables
        }

        def write_view(view: MaterializedView) -> None:
            if view.table not in staging_tables:
                view.mark(None, complete=False)
            staging_tables.get(view.table, view.table).overwrite(view.derive(silver))

        run_concurrently(
            silver.sparkSession, *(partial(write_view, view) for view in views)
        )
        for view in views:
            view.mark(None, complete=False)
        for table, staging_table in staging_tables.items():
            table.swap_in(staging_table)
    for view in views:
        view.mark(change_id, complete=True)


def sync_views(views: Sequence[MaterializedView], silver: Table) -> None:
    """Rebuild the views from a stored silver table and checkpoint them for incremental refresh."""
    build_views(
        views, silver.recover().existing().read(), change_journal(silver).last()
    )


def refresh_views(views: Sequence[MaterializedView], silver: Table) -> None:
    """Bring the views up to date with a stored silver table."""
    index = id_index(silver)
    run_concurrently(
        silver.spark, *(partial(view.refresh, silver, index) for view in views)
    )
