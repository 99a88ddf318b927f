"""Business report jobs, run on the export rows that an initial load would accept."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import dunning, retention, revenue, subscriptions
from tallyhouse.plans.clean import CleanLayer

# Default as-of date for ageing and other date-dependent reports.
REPORT_DATE = date(2026, 6, 30)


def churn_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report opening, new, churned and closing subscriptions and the churn rate per month, category and billing type.

    Subscriptions that start and end in the same month are counted, but don't affect the rate.
    """
    return retention.monthly_churn(CleanLayer.from_export(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by month of first subscription, to show whether newer cohorts stay longer.

    Reactivated customers count as active again.
    """
    return retention.cohort_retention(CleanLayer.from_export(spark, data_dir))


def recurring_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split changes in monthly recurring revenue (MRR) into new, reactivation, expansion, contraction and churn.

    Changes are classified per customer, so a plan switch is neither churn nor new business.
    """
    return retention.revenue_movements(CleanLayer.from_export(spark, data_dir))


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report twelve-month net and gross MRR retention, to measure growth excluding new business."""
    return retention.revenue_retention(CleanLayer.from_export(spark, data_dir))


def subscription_survival(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report survival curves per category and billing type, treating active subscriptions as right-censored."""
    return retention.survival(CleanLayer.from_export(spark, data_dir), report_date)


def daily_active_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active subscriptions and their contract value per day and category, including days with no changes."""
    return retention.daily_active(CleanLayer.from_export(spark, data_dir))


def subscription_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each subscription to the one it renews and to the original contract.

    The CRM records a renewal as an unrelated subscription; the chains show a contract's full duration.
    """
    return subscriptions.renewal_chains(CleanLayer.from_export(spark, data_dir))


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renewals, upgrades and downgrades between plan categories, with their MRR impact."""
    return subscriptions.plan_migrations(CleanLayer.from_export(spark, data_dir))


def overlapping_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that start while the customer is still on the same plan and may be double-billed."""
    return subscriptions.overlaps(CleanLayer.from_export(spark, data_dir))


def plan_price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contracted amounts with the list price, to show which plans only sell at a discount."""
    return subscriptions.price_realisation(CleanLayer.from_export(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's subscriptions, payments and lifetime value to date, net of refunds."""
    return revenue.lifetime_value(CleanLayer.from_export(spark, data_dir))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers by amount paid per country and year, to show customer concentration."""
    return revenue.top_customers(CleanLayer.from_export(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collected, refunded and net amounts with subtotals by year, quarter, category and country."""
    return revenue.sales_rollup(CleanLayer.from_export(spark, data_dir))


def daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily collections and refunds to the date dimension for slicing by weekday, ISO week or quarter."""
    return revenue.daily_collections(CleanLayer.from_export(spark, data_dir))


def revenue_recognition(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report collected, recognised and deferred revenue per month and category.

    The mart counts an annual payment in the month it is made; accrual accounting spreads it over the year it covers.
    """
    return revenue.recognised_revenue(
        CleanLayer.from_export(spark, data_dir), report_date
    )


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per month and category, and over the trailing twelve months."""
    return revenue.paying_customers(CleanLayer.from_export(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of successful payments per year, category and billing type."""
    return revenue.payment_quantiles(CleanLayer.from_export(spark, data_dir))


def payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment counts by status, and failure and refund rates, per month, country and billing type.

    Each retry counts as an attempt. Refunds count in the month they are issued, so a refund rate can exceed 1.
    """
    return dunning.failure_rates(CleanLayer.from_export(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each failed payment was recovered within 30 days, to measure retry effectiveness."""
    return dunning.failure_recoveries(CleanLayer.from_export(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, to find refunded amounts that were never collected."""
    return dunning.matched_refunds(CleanLayer.from_export(spark, data_dir))


def unpaid_billing_periods(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report completed billing periods without a successful payment, with days overdue for collections."""
    return dunning.unpaid_periods(CleanLayer.from_export(spark, data_dir), report_date)
