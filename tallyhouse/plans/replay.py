"""Replay a feed's history as a sequence of loads, each as of its logical run time."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.ingest.raw import ingest, latest_arrivals
from tallyhouse.model.crm import PLANS, Entity
from tallyhouse.model.table import Table
from tallyhouse.model.tables import DQ_LOG, LOADED_TABLES
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.load import Load, require_same_tables
from tallyhouse.plans.runs import Run, next_run
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Release, Warehouse

logger = logging.getLogger(__name__)

# The built-in jobs run an initial load up to FIRST_CLOCK, then load the following year incrementally.
FIRST_CLOCK = datetime(2026, 1, 1)
SECOND_CLOCK = datetime(2027, 1, 1)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run and the release visible to readers immediately afterwards."""

    run: Run
    release: Release
    completed: bool
    violation: ConstraintViolation | None = None


def start_load(
    warehouse: Warehouse,
    feed: Feed | None,
    clock: datetime,
    tables: Collection[Table] = LOADED_TABLES,
    retry_refused: bool = False,
    strict: bool = False,
) -> Load:
    """Start a load of `tables` from the feed as of `clock`, or from the existing raw layer if `feed` is None.

    Only the data quality log and retries read rows outside the run's window. Without them, the raw
    layer need not be persisted, and the run reads its window directly from the feed.
    """
    require_same_tables(warehouse.release(), tables)
    if feed is None:
        raw_reader = warehouse.release().raw
    elif DQ_LOG in tables or retry_refused:
        raw_reader = ingest(warehouse, feed, clock).raw
    else:
        raw_reader = partial(
            _get_rows_to_load, feed, next_run(warehouse.release(), clock)
        )
    return Load(
        warehouse, raw_reader, clock, retry_refused=retry_refused, strict=strict
    )


def finish_load(load: Load, tables: Collection[Table] = LOADED_TABLES) -> RunOutcome:
    """Build and publish a started run. A constraint violation is logged and returned in the outcome, not raised."""
    try:
        load.build(tables)
        return RunOutcome(load.run, load.publish(), completed=True)
    except ConstraintViolation as violation:
        load.draft.scratch.discard()
        logger.warning("run %d published nothing: %s", load.run.run_id, violation)
        return RunOutcome(
            load.run, load.draft.base, completed=False, violation=violation
        )


def backfill(
    warehouse: Warehouse,
    feed: Feed | None,
    run_times: Iterable[datetime],
    tables: Collection[Table] = LOADED_TABLES,
    retry_refused: bool = False,
    strict: bool = False,
) -> list[RunOutcome]:
    """Run one load per run time, skipping those covered by completed runs so the backfill can be resumed.

    An aborted run doesn't stop the backfill, since a later source update may fix the constraint violation.
    """
    run_times = sorted(run_times)
    watermark = next_run(warehouse.release(), run_times[0]).lower
    pending_times = [clock for clock in run_times if clock > watermark]
    return [
        finish_load(
            start_load(warehouse, feed, clock, tables, retry_refused, strict), tables
        )
        for clock in pending_times
    ]


def run_initial_and_incremental(
    feed: Feed, tables: Collection[Table] = LOADED_TABLES
) -> list[RunOutcome]:
    """Run an initial and an incremental load into a temporary warehouse."""
    return backfill(
        Warehouse.temporary(feed.spark), feed, [FIRST_CLOCK, SECOND_CLOCK], tables
    )


def _get_rows_to_load(feed: Feed, run: Run, entity: Entity) -> DataFrame:
    return latest_arrivals(
        feed, entity, None if entity is PLANS else run.lower, run.clock
    )
