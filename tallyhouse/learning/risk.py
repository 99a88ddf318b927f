"""Risk models for subscription churn and payment failure."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import (
    billing_period,
    is_charge,
    is_failure,
    is_success,
)
from tallyhouse.functions.columns import is_true
from tallyhouse.learning.classifier import smoothed_log_odds, score_risk
from tallyhouse.plans.clean import CleanLayer

# Only a smoothing prior for subscriptions with few charges; the model fits its own intercept.
_PRIOR_FAILURE_RATE = 0.1
# A charge within this many days of a declined charge counts as a retry.
_RETRY_DAYS = 10
# Lookback window for declined charges, which remain a churn signal for about this long.
_RECENT_DAYS = 60


def churn_risk(
    clean: CleanLayer, as_of: date, horizon_days: int = 180, training_periods: int = 3
) -> DataFrame:
    """Return the `churned` label and predicted `risk` over the horizon for each subscription active on `as_of`.

    The model trains on point-in-time snapshots of the subscriptions active 1 to `training_periods`
    horizons earlier, so every training label was known on `as_of`.
    """
    clean = clean.reusing_subscriptions(
        "category", "plan_type", "billing_cycle_months", "industry"
    )
    snapshot_dates = [
        as_of - timedelta(horizon_days * offset)
        for offset in range(training_periods + 1)
    ]
    snapshot_date = F.col("day")

    def explode_active_snapshots(df: DataFrame) -> DataFrame:
        snapshots = df.withColumn("day", F.explode(F.lit(snapshot_dates)))
        return snapshots.filter(
            (F.col("start_date") <= snapshot_date)
            & ~is_true(F.col("end_date") <= snapshot_date)
        )

    recent_failures = (
        explode_active_snapshots(
            clean.payments.filter(is_failure() & (F.col("tx_date") <= as_of))
        )
        .filter(F.datediff(snapshot_date, "tx_date").between(0, _RECENT_DAYS - 1))
        .groupBy("sub_id", "day")
        .agg(F.count("*").alias("failures"))
    )
    examples = (
        explode_active_snapshots(clean.subscriptions)
        .join(recent_failures, ["sub_id", "day"], "left")
        .withColumn(
            "churned", is_true(F.datediff("end_date", snapshot_date) <= horizon_days)
        )
    )
    is_renewal_due = billing_period(
        F.date_add(snapshot_date, horizon_days + 1)
    ) > billing_period(F.date_add(snapshot_date, 1))
    features = {
        # Customers churn when a billing cycle ends, so an annual plan is only at risk near its renewal date.
        "renewal_due": F.concat_ws(" ", "plan_type", is_renewal_due),
        "tenure": F.log1p(F.datediff(snapshot_date, "start_date") / 90),
        "tier": F.col("category"),
        "sector": F.col("industry"),
        "recent_failures": F.least(F.zeroifnull("failures"), F.lit(3)),
    }
    return score_risk(
        examples, "sub_id", "churned", features, is_past=snapshot_date < as_of
    )


def payment_failure_risk(clean: CleanLayer, cutoff_date: date) -> DataFrame:
    """Return the `failed` label and predicted `risk` for each charge on or after `cutoff_date`.

    Payment history features use only the days before each charge. A clean subscription has at most two charges
    a day, so the date range bounds the size of each window partition.
    """
    subscription_window = Window.partitionBy("sub_id").orderBy(F.unix_date("tx_date"))
    history_window = subscription_window.rangeBetween(Window.unboundedPreceding, -1)
    examples = clean.payments.filter(is_charge()).withColumns(
        {
            "failed": is_failure(),
            "charges": F.count("*").over(history_window),
            "failures": F.count_if(is_failure()).over(history_window),
            "last_failure": F.max(F.when(is_failure(), F.col("tx_date"))).over(
                history_window
            ),
            "last_success": F.max(F.when(is_success(), F.col("tx_date"))).over(
                history_window
            ),
        }
    )
    billing_status = (
        F.when(F.col("charges") == 0, "first charge")
        .when(
            F.isnull("last_failure") | (F.col("last_success") > F.col("last_failure")),
            "paid up",
        )
        .when(F.datediff("tx_date", "last_failure") <= _RETRY_DAYS, "retry")
        .otherwise("in arrears")
    )
    features = {
        "situation": billing_status,
        "failure_odds": smoothed_log_odds("failures", "charges", _PRIOR_FAILURE_RATE),
        "market": F.upper("country"),
        "tier": F.col("category"),
        "sector": F.col("industry"),
        "is_weekend": F.weekday("tx_date") >= 5,
    }
    return score_risk(
        examples, "tx_id", "failed", features, is_past=F.col("tx_date") < cutoff_date
    )
