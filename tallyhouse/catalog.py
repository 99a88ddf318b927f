"""Registries of the export jobs, warehouse reports and streams that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import dunning, retention, revenue, subscriptions
from tallyhouse.analytics import jobs as analytics_jobs
from tallyhouse.audits import drift, losses
from tallyhouse.audits import jobs as audit_jobs
from tallyhouse.customers import jobs as customer_jobs
from tallyhouse.ingest import jobs as ingest_jobs
from tallyhouse.learning import jobs as learning_jobs
from tallyhouse.model.crm import SUBSCRIPTIONS
from tallyhouse.plans import jobs as load_jobs
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.runs import Run
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.quality import log, reports
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Release, Warehouse
from tallyhouse.streaming import edits, matching, monitors, payments
from tallyhouse.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]
Report = Callable[[Release, Run], DataFrame]
Stream = Callable[[Warehouse, Feed], DataFrame]

_JOB_MODULES = (
    ingest_jobs,
    quality_jobs,
    load_jobs,
    customer_jobs,
    audit_jobs,
    analytics_jobs,
    streaming_jobs,
    learning_jobs,
)

# Each job takes a SparkSession and an export directory.
JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def _on_clean_layer(report: Callable[[CleanLayer], DataFrame]) -> Report:
    return lambda release, run: report(CleanLayer.from_release(release))


def _on_day_of_run(report: Callable[[CleanLayer, date], DataFrame]) -> Report:
    return lambda release, run: report(
        CleanLayer.from_release(release), run.clock.date()
    )


def _with_export_clean_layer(
    stream: Callable[[Warehouse, Feed, CleanLayer], DataFrame],
) -> Stream:
    return lambda warehouse, feed: stream(
        warehouse, feed, CleanLayer.from_raw(feed.records)
    )


# Each report takes a release and its last completed run, and mirrors the job of the same name.
REPORTS: dict[str, Report] = {
    "approx_paying_customers": _on_clean_layer(revenue.paying_customers),
    "approx_payment_quantiles": _on_clean_layer(revenue.payment_quantiles),
    "churn_rate_monthly": _on_clean_layer(retention.monthly_churn),
    "cohort_retention": _on_clean_layer(retention.cohort_retention),
    "cross_batch_duplicates": lambda release, run: drift.cross_batch_duplicates(
        release
    ),
    "customer_lifetime_value": _on_clean_layer(revenue.lifetime_value),
    "daily_active_subscriptions": _on_clean_layer(retention.daily_active),
    "daily_collections": _on_clean_layer(revenue.daily_collections),
    "dq_resolved_issues": log.resolved_issues,
    "dq_scorecard": lambda release, run: reports.scorecard(release.raw),
    "failed_payment_recovery": _on_clean_layer(dunning.failure_recoveries),
    "incremental_vs_rebuild": lambda release, run: drift.incremental_vs_rebuild(
        release
    ),
    "late_parent_losses": lambda release, run: drift.late_parent_losses(
        release, run.lower
    ),
    "net_revenue_retention": _on_clean_layer(retention.revenue_retention),
    "overlapping_subscriptions": _on_clean_layer(subscriptions.overlaps),
    "payment_amount_outliers": _on_clean_layer(reports.implausible_payments),
    "payment_failure_rates": _on_clean_layer(dunning.failure_rates),
    "plan_migrations": _on_clean_layer(subscriptions.plan_migrations),
    "plan_price_realisation": _on_clean_layer(subscriptions.price_realisation),
    "recurring_revenue_movements": _on_clean_layer(retention.revenue_movements),
    "refund_matching": _on_clean_layer(dunning.matched_refunds),
    "revenue_recognition": _on_day_of_run(revenue.recognised_revenue),
    "sales_rollup": _on_clean_layer(revenue.sales_rollup),
    "silent_rejects": lambda release, run: losses.silent_rejects(release.raw),
    "stale_clean_rows": lambda release, run: drift.stale_clean_rows(release),
    "subscription_renewal_chains": _on_clean_layer(subscriptions.renewal_chains),
    "subscription_survival": _on_day_of_run(retention.survival),
    "top_customers_by_country": _on_clean_layer(revenue.top_customers),
    "unpaid_billing_periods": _on_day_of_run(dunning.unpaid_periods),
}

# Each stream loads files that arrived since its last call into a warehouse and returns its target table.
STREAMS: dict[str, Stream] = {
    "stream_clean_transactions": _with_export_clean_layer(payments.clean_payments),
    "stream_customer_scd2": edits.follow_customer_history,
    "stream_dq_monitor": monitors.feed_health,
    "stream_failure_streaks": monitors.failure_streaks,
    "stream_monthly_collections": _with_export_clean_layer(
        payments.monthly_collections
    ),
    "stream_payment_match": matching.match_payments,
    "stream_raw_upsert": partial(edits.follow_edits, entity=SUBSCRIPTIONS),
}
