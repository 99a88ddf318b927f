"""The monthly sales mart and its underlying monthly subscription detail.

A subscription is active in every month its term overlaps. Open-ended subscriptions run through the month of the
reporting cutoff (the latest end date or open-ended start date), so results don't depend on the current date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_success, money
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import (
    explode_months,
    date_from_key,
    month_label,
    month_start,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.sources.scratch import ScratchSpace


def reporting_cutoff(subscriptions: DataFrame) -> Column:
    """Return the latest end date as a scalar subquery, using the start date for open-ended subscriptions."""
    return subscriptions.select(F.max(F.coalesce("end_date", "start_date"))).scalar()


def term_months() -> list[Column]:
    """Return the `start_month` and `end_month` columns; `end_month` is null for open-ended subscriptions."""
    return [
        month_start("start_date").alias("start_month"),
        month_start("end_date").alias("end_month"),
    ]


def explode_active_months(terms: DataFrame, cutoff_date: Column) -> DataFrame:
    """Explode terms into one row per `month` from `start_month` through `end_month`, or `cutoff_date` if open-ended."""
    bounded_terms = terms.withColumn(
        "_last_month", F.coalesce("end_month", month_start(cutoff_date))
    )
    return bounded_terms.withColumn(
        "month", explode_months("start_month", "_last_month")
    ).drop("_last_month")


def explode_grouped_months(
    subscriptions: DataFrame, group_columns: Sequence[str], cutoff_date: Column
) -> DataFrame:
    """Aggregate count `n` and total `value` by `group_columns` and term months, then apply `explode_active_months`.

    Aggregating first makes the exploded row count scale with the date range rather than the number of subscriptions.
    """
    terms = subscriptions.groupBy(*group_columns, *term_months()).agg(
        F.count("*").alias("n"), F.sum("amount").alias("value")
    )
    return explode_active_months(terms, cutoff_date)


def subscription_months(clean: CleanLayer) -> DataFrame:
    """Return one row per subscription and active month, each with the full subscription amount."""
    subscriptions = clean.reusing_subscriptions("category", "country").subscriptions
    month = F.col("month")
    return explode_active_months(
        subscriptions.select("*", *term_months()), reporting_cutoff(subscriptions)
    ).select(
        "sub_id",
        month.alias("month_start"),
        F.col("category").alias("plan_category"),
        "country",
        "amount",
        (month == F.col("start_month")).alias("is_new"),
        month.eqNullSafe(F.col("end_month")).alias("is_churned"),
    )


def is_in_mart(cutoff_date: Column) -> Column:
    """Return whether a payment falls in one of its subscription's active months, through the cutoff month."""
    return _is_in_term_months() & (F.col("tx_date") <= F.last_day(cutoff_date))


def payment_months(clean: CleanLayer) -> DataFrame:
    """Aggregate successful payments by subscription and month, flagging whether the mart includes them."""
    clean = clean.reusing_subscriptions()
    return (
        clean.payments.filter(is_success())
        .withColumn("in_mart", is_in_mart(reporting_cutoff(clean.subscriptions)))
        .groupBy("sub_id", month_start("tx_date").alias("month_start"))
        .agg(
            F.count("*").alias("payment_count"),
            money(F.sum("amount")).alias("monthly_payments"),
            F.bool_and("in_mart").alias("in_mart"),
        )
    )


def sales_performance(
    subscriptions: DataFrame, successful_payments: DataFrame, cutoff_date: Column
) -> DataFrame:
    """Build the mart from subscriptions and successful payments; both must include category, country and term dates.

    Each input is reduced to months and segments separately, which avoids exploding individual subscriptions.
    """
    segment_columns = ["category", "country"]
    month = F.col("month")
    activity = explode_grouped_months(subscriptions, segment_columns, cutoff_date)
    collections = successful_payments.filter(_is_in_term_months()).select(
        month_start("tx_date").alias("month"),
        *segment_columns,
        F.col("amount").alias("collected"),
    )
    return (
        union_all([activity, collections])
        .groupBy(month, *segment_columns)
        .agg(
            F.sum("n").alias("active_subscriptions"),
            sum_if(month == F.col("start_month"), "n").alias("new_subscriptions"),
            sum_if(month == F.col("end_month"), "n").alias("churned_subscriptions"),
            money(F.sum("value")).alias("total_contract_value"),
            money(F.sum("collected"), digits=30).alias("total_collected"),
        )
        # Drop months after the cutoff, which may have payments but have no active subscriptions.
        .filter(F.isnotnull("active_subscriptions"))
        .withColumn("month", month_label(month))
        .withColumnsRenamed({"month": "calendar_month", "category": "plan_category"})
    )


def build_mart_from_clean(clean: CleanLayer) -> DataFrame:
    """Build the mart for an initial load, in which every customer has a single version."""
    clean = clean.reusing_subscriptions("category", "country")
    return sales_performance(
        clean.subscriptions,
        clean.payments.filter(is_success()),
        reporting_cutoff(clean.subscriptions),
    )


def build_mart_from_star(
    subscription_facts: DataFrame,
    transaction_facts: DataFrame,
    dim_customer: DataFrame,
    dim_plan: DataFrame,
    hot_customers: HotKeys | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Build the mart by the country of each subscription's referenced customer version and its plan's current category.

    Both the counts and the collections need these segments; pass `scratch` to materialize the lookup once.
    """
    dated_facts = _with_dates(subscription_facts)
    versions = dim_customer.select(
        "source_customer_id", F.col("customer_id").alias("version_id"), "country"
    )
    subscriptions = (
        salted_join(
            dated_facts,
            versions,
            ["source_customer_id"],
            "inner",
            ["sub_id"],
            hot_customers,
        )
        .filter(F.col("customer_id") == F.col("version_id"))
        .join(dim_plan.select("plan_id", "category"), "plan_id")
    )
    if scratch:
        terms = subscriptions.select(
            "sub_id", "category", "country", "start_date", "end_date", "amount"
        )
        subscriptions = scratch.store(terms)
    return sales_performance(
        subscriptions,
        _get_successful_payments(transaction_facts, subscriptions),
        reporting_cutoff(dated_facts),
    )


def payments_in_mart(
    subscription_facts: DataFrame, transaction_facts: DataFrame
) -> DataFrame:
    """Return `tx_id` and `amount` for the payments that the mart counts as collected."""
    dated_facts = _with_dates(subscription_facts)
    return (
        _get_successful_payments(transaction_facts, dated_facts)
        .filter(is_in_mart(reporting_cutoff(dated_facts)))
        .select("tx_id", "amount")
    )


def _with_dates(subscription_facts: DataFrame) -> DataFrame:
    return subscription_facts.withColumns(
        {name: date_from_key(f"{name}_key") for name in ("start_date", "end_date")}
    )


def _get_successful_payments(
    transaction_facts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    payments = transaction_facts.filter("is_success").withColumn(
        "tx_date", date_from_key("date_key")
    )
    return payments.select("tx_id", "sub_id", "amount", "tx_date").join(
        subscriptions.drop("amount"), "sub_id"
    )


def _is_in_term_months() -> Column:
    """Return whether a payment falls within the months of its subscription's term.

    A later update to the subscription's dates can leave previously accepted payments outside the term.
    """
    return F.col("tx_date").between(
        month_start("start_date"), F.last_day(F.coalesce("end_date", "tx_date"))
    )
