"""Jobs that build the warehouse's tables, and jobs that report on runs.

There are three kinds: jobs that compute a table for an initial load of the export without persisting
upstream layers; jobs that read a stored table after an initial and an incremental load; and end-to-end
loads, including scenarios that demonstrate rerun, restart and abort behavior.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.ingest.batch import insert_batch
from tallyhouse.ingest.raw import load_export
from tallyhouse.model import tables
from tallyhouse.model.crm import (
    CRM_BATCH_LINES,
    CUSTOMERS,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
)
from tallyhouse.model.table import Table
from tallyhouse.operators.constraints import ViolatedConstraint, ConstraintViolation
from tallyhouse.operators.frames import create_empty_df, union_all
from tallyhouse.plans import intake_reports, mart, run_reports, star
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.load import Load, run_load
from tallyhouse.plans.replay import (
    FIRST_CLOCK,
    SECOND_CLOCK,
    RunOutcome,
    backfill,
    finish_load,
    start_load,
    run_initial_and_incremental,
)
from tallyhouse.plans.runs import audit_run_log, import_run_log, start_run, utc_now
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Release, Warehouse

logger = logging.getLogger(__name__)

_THIRD_CLOCK = SECOND_CLOCK + timedelta(days=1)
_RUN_COLUMNS = ("run_id", "status", "watermark_lower_bound", "watermark_upper_bound")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete customer records with a plausible signup date, deduplicated by company.

    Keeps the valid record with the lowest id for each company, with its source values unchanged.
    """
    return _build_initial_clean_table(spark, data_dir, CUSTOMERS)


def clean_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans with a known type and category and a positive price and cycle, deduplicated by name and type."""
    return _build_initial_clean_table(spark, data_dir, PLANS)


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated paid subscriptions that have consistent dates and reference a clean customer and plan.

    Subscriptions whose customer or plan was dropped as a duplicate are dropped too.
    """
    return _build_initial_clean_table(spark, data_dir, SUBSCRIPTIONS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments within the term of a clean subscription, deduplicated by subscription, date and status."""
    return _build_initial_clean_table(spark, data_dir, TRANSACTIONS)


def fact_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscription with date keys, duration and payment totals."""
    facts = _build_initial_subscription_facts(
        spark, CleanLayer.from_export(spark, data_dir).reusing_subscriptions()
    )
    return facts.select(*_get_output_columns(tables.FACT_SUBSCRIPTION))


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted payment with its subscription's customer version and plan.

    Inheriting the keys keeps a subscription's payments in one segment, even if the customer changes country.
    """
    clean = CleanLayer.from_export(spark, data_dir).reusing_subscriptions()
    facts = star.build_transaction_facts(
        clean.table(TRANSACTIONS), _build_initial_subscription_facts(spark, clean)
    )
    return facts.select(
        *_get_output_columns(tables.FACT_TRANSACTION, *tables.AUDIT_COLUMNS)
    )


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's underlying detail: one row per subscription and active calendar month."""
    return mart.subscription_months(CleanLayer.from_export(spark, data_dir))


def payment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful payments by subscription and month, flagging whether the mart includes them."""
    return mart.payment_months(CleanLayer.from_export(spark, data_dir))


def dm_sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales mart: active, new and churned subscriptions, contract value and collections.

    One row per month, plan category and country. Refunds are not subtracted from collections.
    """
    mart_df = mart.build_mart_from_clean(CleanLayer.from_export(spark, data_dir))
    return Warehouse.temporary(spark).replace(tables.SALES_MART, mart_df)


def clean_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean customers after an incremental upsert, which ignores case-only changes."""
    return _read_after_incremental_load(spark, data_dir, tables.CLEAN_CUSTOMERS)


def clean_plans_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean plans after a second run reconciles the full catalogue, upserting only new or changed rows."""
    return _read_after_incremental_load(spark, data_dir, tables.CLEAN_PLANS)


def clean_subscriptions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean subscriptions after an incremental run upserts new, closed and updated records.

    Rows are never deleted: if an update makes a subscription invalid, its last valid values are retained.
    """
    return _read_after_incremental_load(spark, data_dir, tables.CLEAN_SUBSCRIPTIONS)


def clean_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean payments after an incremental run upserts new, settled and corrected records."""
    return _read_after_incremental_load(spark, data_dir, tables.CLEAN_TRANSACTIONS)


def dim_plan_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 plan dimension after an incremental run overwrites changed attributes."""
    return _read_after_incremental_load(spark, data_dir, tables.DIM_PLAN)


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension after an incremental run.

    A change of name, country or industry creates a new version, so past sales keep their original country.
    """
    return _read_after_incremental_load(spark, data_dir, tables.DIM_CUSTOMER)


def fact_subscription_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription facts after an incremental run refreshes customer versions and payment totals."""
    return _read_after_incremental_load(spark, data_dir, tables.FACT_SUBSCRIPTION)


def fact_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction facts after an incremental run updates rows whose values or inherited keys changed."""
    return _read_after_incremental_load(spark, data_dir, tables.FACT_TRANSACTION)


def etl_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full export into an empty warehouse and report each published table's row count and total amount."""
    release = run_load(
        Warehouse.temporary(spark), Feed(spark, data_dir).records, is_new=F.lit(True)
    )
    return run_reports.table_totals(release)


def etl_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load of every layer and return the published mart.

    The second run starts from the stored tables and merges only records that arrived after the first run's watermark.
    """
    return run_initial_and_incremental(Feed(spark, data_dir))[-1].release.read(
        tables.SALES_MART
    )


def etl_rerun_no_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a third load with no new data and report each run's inserts and updates per table.

    The load is idempotent if the third run only records in the data quality log that open issues persist.
    """
    run_times = [FIRST_CLOCK, SECOND_CLOCK, _THIRD_CLOCK]
    outcomes = backfill(Warehouse.temporary(spark), Feed(spark, data_dir), run_times)
    return run_reports.table_changes(
        _index_releases_by_run_id(outcomes),
        [*tables.CLEAN_TABLES, *tables.STAR_TABLES, tables.DQ_LOG],
    )


def etl_retry_late_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads followed by a repair run, and report what the repair added to each table.

    A regular run never retries a subscription or payment that was rejected for a missing parent.
    The repair run loads those whose parents have since arrived and propagates them to the facts and the mart.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    baseline = backfill(warehouse, feed, [FIRST_CLOCK, SECOND_CLOCK])[-1]
    repair = finish_load(start_load(warehouse, feed, _THIRD_CLOCK, retry_refused=True))
    changes = run_reports.table_changes(
        _index_releases_by_run_id([baseline, repair]),
        [*tables.CLEAN_TABLES, *tables.STAR_TABLES],
    )
    return changes.filter(F.col("run_id") == repair.run.run_id).drop("run_id")


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after it writes the clean layer, restart from storage, and report the published state per run.

    The interrupted run's files are never published, and the next run covers its window without any repair.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    initial = finish_load(start_load(warehouse, feed, FIRST_CLOCK))

    interrupted_load = start_load(warehouse, feed, datetime(2026, 4, 1))
    interrupted_load.build(tables.CLEAN_TABLES)
    interrupted = RunOutcome(interrupted_load.run, warehouse.release(), completed=False)

    restarted = finish_load(
        start_load(Warehouse(spark, warehouse.root.location), feed, SECOND_CLOCK)
    )
    metrics = [
        "clean_transactions",
        "dim_customer",
        "fact_subscription",
        "dq_log",
        "total_collected",
    ]
    report = run_reports.run_figures(
        _index_releases_by_run_id([initial, interrupted, restarted]), metrics
    )
    return report.select(
        *_RUN_COLUMNS, F.isnotnull("ended_at").alias("has_ended"), *metrics
    )


def etl_abort_on_bad_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads and count the backdated customer changes that cause a run to abort without publishing.

    Such a change would end a customer version before it begins. Readers still see the last published release.
    """
    run_times = [FIRST_CLOCK, datetime(2026, 5, 15), SECOND_CLOCK]
    outcomes = backfill(Warehouse.temporary(spark), Feed(spark, data_dir), run_times)
    valid_to_constraint = ViolatedConstraint(
        tables.DIM_CUSTOMER.full_name, "valid_to", "RANGE"
    )
    violation_counts = (
        F.when(
            F.col("run_id") == outcome.run.run_id,
            outcome.violation.counts.get(valid_to_constraint),
        )
        for outcome in outcomes
        if outcome.violation
    )
    metrics = [
        "clean_customers",
        "dim_customer",
        "fact_transaction",
        "dq_log",
        "total_collected",
    ]
    report = run_reports.run_figures(_index_releases_by_run_id(outcomes), metrics)
    return report.select(
        *_RUN_COLUMNS,
        F.coalesce(*violation_counts, F.lit(0)).cast("long").alias("bad_versions"),
        *metrics,
    )


def etl_backfill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse in five yearly incremental runs and report its metrics after each."""
    run_times = [datetime(year, 1, 1) for year in range(2023, 2028)]
    outcomes = backfill(Warehouse.temporary(spark), Feed(spark, data_dir), run_times)
    count_metrics = [
        "clean_customers",
        "clean_subscriptions",
        "clean_transactions",
        "dim_customer",
        "fact_transaction",
    ]
    metrics = [*count_metrics, "open_issues", "active_subscriptions", "total_collected"]
    return run_reports.run_figures(_index_releases_by_run_id(outcomes), metrics).select(
        *_RUN_COLUMNS, *metrics
    )


def etl_load_delivered_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a batch of text records through to the mart and report each line's outcome.

    The batch is delivered twice to simulate a retry after a timeout; the second delivery must add nothing.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_export(warehouse, feed)
    run_load(warehouse, is_new=F.lit(True))
    for _ in range(2):
        insert_batch(warehouse, feed.read(CRM_BATCH_LINES), utc_now())
    return intake_reports.line_outcomes(
        run_load(warehouse, is_new=F.isnotnull("delivery_id"))
    )


def etl_strict_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and its text records in default and strict mode; report length violations and published rows.

    Use this to preview what strict mode would reject before a system with fixed column widths reads the tables.
    """
    feed = Feed(spark, data_dir)
    staging = Warehouse.temporary(spark)
    load_export(staging, feed)
    insert_batch(staging, feed.read(CRM_BATCH_LINES), utc_now(), any_length=True)

    def load_and_report(mode: str) -> DataFrame:
        load = Load(
            Warehouse.temporary(spark),
            staging.release().raw,
            utc_now(),
            F.lit(True),
            strict=mode == "STRICT",
        )
        report = intake_reports.text_lengths(
            finish_load(load), dict(load.draft.notices)
        )
        return report.select(F.lit(mode).alias("mode"), "*")

    return union_all(
        run_concurrently(
            spark, (partial(load_and_report, mode) for mode in ("WARN", "STRICT"))
        )
    )


def etl_import_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a run log in default and strict mode; report unknown statuses, stale runs and non-contiguous windows."""
    run_log = Feed(spark, data_dir).read(tables.ETL_RUNS)
    report = audit_run_log(run_log)
    for column, strict in (("in_default_store", False), ("in_strict_store", True)):
        warehouse = Warehouse.temporary(spark)
        try:
            import_run_log(warehouse, run_log, strict)
        except ConstraintViolation as violation:
            logger.warning("the run log was not imported: %s", violation)
        imported_runs = warehouse.read(tables.ETL_RUNS).select(
            "run_id", F.lit(True).alias(column)
        )
        report = report.join(imported_runs, "run_id", "left").fillna({column: False})
    return report


def report_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the incremental run in one row: status, row counts per layer, and new and persisting issues."""
    summary = run_reports.run_figures(
        _index_releases_by_run_id(
            run_initial_and_incremental(Feed(spark, data_dir))[-1:]
        )
    )
    run_columns = (
        F.col(column).alias(f"run_{column}")
        for column in ("started_at", "ended_at", "status")
    )
    return summary.select("run_id", *run_columns, *run_reports.SUMMARY_FIGURES)


def etl_run_window(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Start the next run on a copy of an existing run log and report its window and pending rows."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    import_run_log(warehouse, feed.read(tables.ETL_RUNS))
    run, _ = start_run(warehouse, clock)
    return run_reports.pending_rows(feed, run)


def run_window_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for each logged run's window and, if it was interrupted, the run that recovered it."""
    feed = Feed(spark, data_dir)
    entities = (CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS)
    runs = feed.read(tables.ETL_RUNS)
    return (
        runs.select("run_id", "status")
        .join(run_reports.window_volumes(runs, feed, entities), "run_id", "left")
        .fillna(0, [f"{entity.name}_rows" for entity in entities])
        .join(run_reports.recoveries(runs), "run_id", "left")
    )


def _get_output_columns(table: Table, *excluded_columns: str) -> list[str]:
    """Return all columns except `excluded_columns` and surrogate foreign keys; source ids identify the parents."""
    surrogate_keys = (
        field.name
        for field in table.fields
        if field.references and field.references.surrogate
    )
    return table.columns_except(*surrogate_keys, *excluded_columns)


def _build_initial_clean_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    clean_df = CleanLayer.from_export(spark, data_dir).table(entity)
    return clean_df.select(*_get_output_columns(entity.clean, *tables.AUDIT_COLUMNS))


def _build_initial_subscription_facts(
    spark: SparkSession, clean: CleanLayer
) -> DataFrame:
    empty_dim = create_empty_df(spark, tables.DIM_CUSTOMER.schema)
    versions = star.customer_versions(
        empty_dim, clean.table(CUSTOMERS), timestamp_ntz_lit(utc_now()), empty_dim
    )
    subscriptions, payments, plans = map(
        clean.table, (SUBSCRIPTIONS, TRANSACTIONS, PLANS)
    )
    return star.build_subscription_facts(
        subscriptions, payments, versions, plans, clean.resellers
    )


def _read_after_incremental_load(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return (
        run_initial_and_incremental(Feed(spark, data_dir), [table])[-1]
        .release.read(table)
        .select(*_get_output_columns(table))
    )


def _index_releases_by_run_id(outcomes: Iterable[RunOutcome]) -> dict[int, Release]:
    return {outcome.run.run_id: outcome.release for outcome in outcomes}
