"""Jobs that validate the CRM export and report on the data quality log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.crm import CUSTOMERS, ENTITIES, PLANS, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.tables import DQ_LOG
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.replay import run_initial_and_incremental
from tallyhouse.quality import arrivals, checks, log, orders, profile, reports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import Feed


def dq_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check customers for missing values, out-of-range signup dates and duplicates.

    Duplicates match on signup date and, case-insensitively, on name and country.
    """
    return checks.raw_issues(CUSTOMERS, Feed(spark, data_dir).records)


def dq_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check plans for missing values, unknown types or categories, invalid numeric values and duplicates."""
    return checks.raw_issues(PLANS, Feed(spark, data_dir).records)


def dq_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check subscriptions for missing values, invalid dates or amounts, orphaned foreign keys and duplicates.

    A parent only has to exist: its own issues are logged against it and do not propagate to child records.
    """
    return checks.raw_issues(SUBSCRIPTIONS, Feed(spark, data_dir).records)


def dq_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check payments for missing values, invalid statuses, dates or amounts, unknown subscriptions and duplicates.

    Duplicates match on subscription, date and status; a resubmitted charge may have a different amount.
    """
    return checks.raw_issues(TRANSACTIONS, Feed(spark, data_dir).records)


def dq_issues_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues a load would log for all four tables, to validate an export before loading it."""
    return checks.raw_findings(Feed(spark, data_dir).records)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, flagged and accepted rows per table and month, to track feed quality over time."""
    return reports.scorecard(Feed(spark, data_dir).records)


def dq_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality log after an initial and an incremental run.

    Every run revalidates the full raw layer, so an issue is open if and only if the latest run detected it.
    """
    return run_initial_and_incremental(Feed(spark, data_dir), [DQ_LOG])[
        -1
    ].release.read(DQ_LOG)


def verify_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent facts and clean rows missing from the published fact tables after two runs.

    The usual cause is a subscription that starts before its customer's first version. Findings are
    logged but do not fail the run.
    """
    latest = [
        outcome
        for outcome in run_initial_and_incremental(Feed(spark, data_dir), [DQ_LOG])
        if outcome.completed
    ][-1]
    findings_df = latest.release.read(DQ_LOG).filter(
        log.is_seen_in_run(latest.run) & ~log.is_raw_issue()
    )
    return findings_df.select(
        "table_name", "record_id", "issue_type", "detail_key", "detail"
    )


def report_dq_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and recurring issues detected by the incremental run, by table and issue type."""
    latest = run_initial_and_incremental(Feed(spark, data_dir), [DQ_LOG])[-1]
    return log.issues_by_type(latest.release.read(DQ_LOG), latest.run)


def dq_resolved_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw issues resolved as of the incremental run, with each record's load status.

    A record fixed by a late-arriving parent is outside the run's watermark window, so it remains unloaded.
    The result is empty if the run was rejected.
    """
    latest = run_initial_and_incremental(Feed(spark, data_dir), [DQ_LOG])[-1]
    resolved_df = log.resolved_issues(latest.release, latest.run)
    return resolved_df if latest.completed else resolved_df.limit(0)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported rows that would violate each column constraint of the clean layer."""
    return reports.constraint_violations(Feed(spark, data_dir).records)


def contract_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys with their first and last ingestion times."""
    return reports.find_duplicate_natural_keys(Feed(spark, data_dir).records)


def contract_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report references to missing customers, plans and subscriptions, with affected row counts and amounts."""
    return reports.find_missing_parents(Feed(spark, data_dir).records)


def payment_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted payments of at least ten times the subscription price.

    An amount entered in cents passes validation but is overstated 100x in the mart's collections.
    """
    return reports.implausible_payments(CleanLayer.from_export(spark, data_dir))


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per table and month, to show how long monthly figures remain provisional."""
    return arrivals.arrival_delays(Feed(spark, data_dir).records)


def feed_edited_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns CRM updates change, clear or populate, to decide which need history tracking."""
    feed = Feed(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            (partial(arrivals.edited_columns, feed, entity) for entity in ENTITIES),
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscription, customer and plan keys that are frequent enough to cause data skew in a load."""
    return profile.find_hot_parent_keys(Feed(spark, data_dir).records)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts and approximate distinct counts per column and year, to detect drift in the feed."""
    return profile.yearly_profile(Feed(spark, data_dir).records)


def dq_rules_other_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines against their orders, applying the same rule types to a non-CRM schema."""
    feed = Feed(spark, data_dir)
    return orders.order_line_violations(
        feed.read(orders.ORDER_LINES), feed.read(orders.ORDERS)
    )
