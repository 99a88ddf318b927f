"""Audit jobs for the initial load and for the warehouse after an initial and an incremental run."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import drift, losses, recovery
from tallyhouse.ingest.raw import ingest
from tallyhouse.model.table import Table
from tallyhouse.model.tables import CLEAN_TABLES, SALES_MART
from tallyhouse.plans.replay import (
    FIRST_CLOCK,
    SECOND_CLOCK,
    run_initial_and_incremental,
)
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Release, Warehouse


def silent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported rows that a load drops without logging an issue, with the reject reason.

    This accounts for every raw row: it is in the clean layer, the issue log, or this result.
    """
    return losses.silent_rejects(Feed(spark, data_dir).records)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile successful payments between the export and the mart by month, to the cent.

    Explains why the mart's totals are lower than the payment provider's.
    """
    return losses.payment_reconciliation(Feed(spark, data_dir).records)


def duplicate_parent_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap subscriptions of duplicate customers and plans to the surviving records and report recovered payments."""
    return recovery.recover_from_duplicates(
        Warehouse.temporary(spark), Feed(spark, data_dir).records
    )


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that reached the clean layer because each run only deduplicates its own load window."""
    return drift.cross_batch_duplicates(
        run_initial_and_incremental(Feed(spark, data_dir), CLEAN_TABLES)[-1].release
    )


def late_parent_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows permanently rejected by the initial run whose parent arrived or was corrected later."""
    return drift.late_parent_losses(
        _build_audit_release(Feed(spark, data_dir), CLEAN_TABLES), FIRST_CLOCK
    )


def stale_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean-layer values that no longer match the source because a later update was rejected or ignored."""
    return drift.stale_clean_rows(
        _build_audit_release(Feed(spark, data_dir), CLEAN_TABLES)
    )


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the incremental run restated months already reported by the initial run.

    Late payments, backdated cancellations and plan category changes all alter historical figures.
    """
    before, after = (
        outcome.release.read(SALES_MART)
        for outcome in run_initial_and_incremental(Feed(spark, data_dir), [SALES_MART])
    )
    return drift.mart_restatement(before, after, f"{FIRST_CLOCK:%Y-%m}")


def incremental_vs_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the incremental mart and a full rebuild, to decide when a rebuild is needed."""
    return drift.incremental_vs_rebuild(
        _build_audit_release(Feed(spark, data_dir), [SALES_MART])
    )


def _build_audit_release(feed: Feed, tables: Collection[Table]) -> Release:
    """Build a release with `tables` after two runs and the raw layer as of the second run."""
    return ingest(
        run_initial_and_incremental(feed, tables)[-1].release.warehouse,
        feed,
        SECOND_CLOCK,
    )
