"""ETL run log and the watermarks that define each incremental load window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, is_true
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.ingest.raw import ingested_between
from tallyhouse.model.policy import COMPLETED, INITIAL_WATERMARK, RUN_STATUSES, RUNNING
from tallyhouse.model.tables import ETL_RUNS
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.ordered import with_preceding_max
from tallyhouse.sources.warehouse import (
    Draft,
    IncompatibleLoadError,
    Release,
    Warehouse,
)


@dataclass(frozen=True)
class Run:
    """A single attempt to load the rows ingested in the watermark window (`lower`, `clock`].

    `clock` is also the timestamp for every row the run writes, which keeps task retries deterministic.
    """

    run_id: int
    lower: datetime
    clock: datetime

    @property
    def now(self) -> Column:
        return timestamp_ntz_lit(self.clock)

    @property
    def window(self) -> Column:
        """Predicate matching raw rows ingested within this run's watermark window."""
        return ingested_between(self.lower, self.clock)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def next_run(release: Release, run_time: datetime) -> Run:
    """Return the next run. Only completed runs advance the watermark, so incomplete windows are reprocessed."""
    last_run_id = watermark = None
    if release.has(ETL_RUNS):
        completed_upper_bound = F.when(
            F.col("status") == COMPLETED, F.col("watermark_upper_bound")
        )
        last_run_id, watermark = (
            release.read(ETL_RUNS)
            .select(F.max("run_id"), F.max(completed_upper_bound))
            .first()
        )
    return Run((last_run_id or 0) + 1, watermark or INITIAL_WATERMARK, run_time)


def last_completed_run(release: Release) -> Run | None:
    """Return the latest completed run in the release, or None if there is none."""
    row = (
        release.read(ETL_RUNS)
        .filter(F.col("status") == COMPLETED)
        .orderBy(F.desc("run_id"))
        .first()
    )
    return (
        Run(row.run_id, row.watermark_lower_bound, row.watermark_upper_bound)
        if row
        else None
    )


def start_run(warehouse: Warehouse, run_time: datetime) -> tuple[Run, Release]:
    """Log the next run as RUNNING in a separate release, so the entry persists even if the run never finishes."""
    draft = warehouse.draft()
    run = next_run(draft, run_time)
    entry_df = create_literal_df(
        warehouse.spark,
        F.lit(run.run_id).alias("run_id"),
        run.now.alias("started_at"),
        F.lit(None).alias("ended_at"),
        F.lit(RUNNING).alias("status"),
        F.lit(run_time.date()).alias("batch_effective_date"),
        timestamp_ntz_lit(run.lower).alias("watermark_lower_bound"),
        run.now.alias("watermark_upper_bound"),
    )
    draft.append(ETL_RUNS, entry_df)
    return run, draft.publish()


def complete_run(draft: Draft, run: Run, ended_at: datetime) -> None:
    """Mark the run COMPLETED in the draft that holds its tables, so status and data are published atomically."""
    is_current_run = F.col("run_id") == run.run_id
    log_df = draft.read(ETL_RUNS).withColumns(
        {
            "status": F.when(is_current_run, COMPLETED).otherwise(F.col("status")),
            "ended_at": F.when(is_current_run, timestamp_ntz_lit(ended_at)).otherwise(
                F.col("ended_at")
            ),
        }
    )
    # The log has one row per run, so it fits in a single file.
    draft.replace(ETL_RUNS, log_df.coalesce(1))


def import_run_log(
    warehouse: Warehouse, log_df: DataFrame, strict: bool = False
) -> Release:
    """Import another system's run log unchanged, so the next run resumes from its watermark.

    An unknown status triggers a warning. With `strict`, it raises `ConstraintViolation` and nothing is stored.
    """
    draft = warehouse.draft(strict)
    if draft.has(ETL_RUNS):
        raise IncompatibleLoadError("the warehouse has a run log of its own already")
    draft.replace(ETL_RUNS, log_df)
    draft.check_keys([ETL_RUNS])
    return draft.publish()


def audit_run_log(log_df: DataFrame) -> DataFrame:
    """Return each run's `expected_lower_bound`, based on earlier completed runs, and its most severe `finding`."""
    status = F.col("status")
    lower = F.col("watermark_lower_bound")
    upper = F.col("watermark_upper_bound")
    expected_lower = F.coalesce("loaded_until", timestamp_ntz_lit(INITIAL_WATERMARK))
    is_completed = status == COMPLETED
    conditions = {
        "UNKNOWN_STATUS": ~is_true(status.isin(*RUN_STATUSES)),
        "STALE": (status == RUNNING)
        & (F.col("run_id") < log_df.select(F.max("run_id")).scalar()),
        "BAD_WINDOW": is_completed & ~is_true(lower <= upper),
        "GAP": is_completed & (lower > expected_lower),
        "OVERLAP": is_completed & (lower < expected_lower),
        "OK": F.lit(True),
    }
    chunked_df = log_df.withColumn("chunk", F.shiftright("run_id", 16))
    return with_preceding_max(
        chunked_df, "loaded_until", F.when(is_completed, upper), [], ["run_id"]
    ).select(
        "run_id",
        status,
        expected_lower.alias("expected_lower_bound"),
        first_matching_label(conditions).alias("finding"),
    )
