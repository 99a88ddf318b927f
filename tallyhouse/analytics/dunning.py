"""Dunning reports: payment failures, recoveries, refunds and unpaid billing periods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import (
    billing_period,
    is_charge,
    is_failure,
    is_refund,
    is_success,
    period_start,
    safe_divide,
)
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.operators.ordered import frame_through_current_row
from tallyhouse.plans.clean import CleanLayer


def failure_rates(clean: CleanLayer) -> DataFrame:
    """Return payment counts by status, and failure and refund rates, per month, country and billing type."""
    return (
        clean.payments.groupBy(
            month_start("tx_date").alias("calendar_month"), "country", "plan_type"
        )
        .agg(
            F.count_if(is_success()).alias("success_count"),
            F.count_if(is_failure()).alias("failed_count"),
            F.count_if(is_refund()).alias("refunded_count"),
            safe_divide(F.count_if(is_failure()), F.count_if(is_charge())).alias(
                "failure_rate"
            ),
            safe_divide(
                sum_if(is_refund(), "amount"), sum_if(is_success(), "amount")
            ).alias("refund_rate"),
        )
        .withColumn("calendar_month", month_label("calendar_month"))
    )


def failure_recoveries(clean: CleanLayer, within_days: int = 30) -> DataFrame:
    """Return each failed payment with its subscription's first success 0 to `within_days` days later, if any.

    A window in descending date order avoids joining failures to successes. A clean subscription has at
    most one payment per day and status, so the date range bounds the size of each window partition.
    """
    descending_window = frame_through_current_row(
        Window.partitionBy("sub_id").orderBy(
            F.desc("tx_date"), is_failure(), F.desc("tx_id")
        )
    )
    successful_payment = F.when(is_success(), F.struct("tx_id", "tx_date", "amount"))
    days_to_recover = F.datediff("recovery.tx_date", "tx_date")
    return (
        clean.payments.filter(is_charge())
        .withColumn(
            "recovery",
            F.last(successful_payment, ignorenulls=True).over(descending_window),
        )
        .filter(is_failure())
        .withColumn(
            "recovery", F.when(days_to_recover <= within_days, F.col("recovery"))
        )
        .select(
            "tx_id",
            "sub_id",
            "tx_date",
            F.col("recovery.tx_id").alias("recovery_tx_id"),
            days_to_recover.alias("days_to_recover"),
            F.col("recovery.amount").alias("recovered_amount"),
        )
    )


def matched_refunds(clean: CleanLayer) -> DataFrame:
    """Attribute each refund to the subscription's latest successful charge on or before the refund date.

    `outcome` compares that charge with its cumulative refunds: PARTIAL, FULL or EXCESS, or UNMATCHED
    if there was no charge. As in `failure_recoveries`, the date range bounds the size of each window partition.
    """
    subscription_window = frame_through_current_row(
        Window.partitionBy("sub_id").orderBy("tx_date", is_refund(), "tx_id")
    )
    charge_window = frame_through_current_row(
        Window.partitionBy("sub_id", "charge.tx_id").orderBy("tx_date", "tx_id")
    )
    successful_payment = F.when(is_success(), F.struct("tx_id", "tx_date", "amount"))
    balance = F.col("charge.amount") - F.col("refunded_so_far")
    outcome = (
        F.when(balance > 0, "PARTIAL")
        .when(balance == 0, "FULL")
        .when(balance < 0, "EXCESS")
    )
    return (
        clean.payments.filter(~is_failure())
        .withColumn(
            "charge",
            F.last(successful_payment, ignorenulls=True).over(subscription_window),
        )
        .filter(is_refund())
        .withColumn("refunded_so_far", F.sum("amount").over(charge_window))
        .select(
            "tx_id",
            "sub_id",
            "tx_date",
            "amount",
            F.col("charge.tx_id").alias("charge_tx_id"),
            F.col("charge.amount").alias("charge_amount"),
            F.datediff("tx_date", "charge.tx_date").alias("days_after_charge"),
            outcome.otherwise("UNMATCHED").alias("outcome"),
        )
    )


def unpaid_periods(clean: CleanLayer, report_date: date) -> DataFrame:
    """Return billing periods that ended by `report_date` without a successful payment.

    Each payment's period is derived from its date, so periods and payments can be matched with an equi-join.
    """
    clean = clean.reusing_subscriptions("billing_cycle_months")
    period = F.col("period")
    last_completed_period = billing_period(F.lit(report_date + timedelta(days=1))) - 1
    periods = (
        clean.subscriptions.withColumn(
            "last_period", F.least(last_completed_period, billing_period("end_date"))
        )
        .filter(F.col("last_period") >= 0)
        .withColumn("period", F.explode(F.sequence(F.lit(0), "last_period")))
    )
    attempts = (
        clean.payments.filter(is_charge())
        .groupBy("sub_id", billing_period("tx_date").alias("period"))
        .agg(
            F.count_if(is_success()).alias("successes"),
            F.count_if(is_failure()).alias("failures"),
        )
    )
    return (
        periods.join(attempts, ["sub_id", "period"], "left")
        .filter(F.zeroifnull("successes") == 0)
        .select(
            "sub_id",
            period_start(period).alias("period_start"),
            F.date_sub(period_start(period + 1), 1).alias("period_end"),
            "amount",
            F.zeroifnull("failures").alias("failed_attempts"),
            F.datediff(F.lit(report_date), period_start(period)).alias("days_overdue"),
        )
    )
