"""Star schema: date dimension, SCD Type 2 customer dimension, and subscription and transaction facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_failure, is_refund, is_success
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import date_key
from tallyhouse.model.crm import CUSTOMERS, TRACKED_CUSTOMER_COLUMNS
from tallyhouse.model.policy import CALENDAR_START_DATE, CALENDAR_END_DATE
from tallyhouse.model.tables import (
    CLEAN_SUBSCRIPTIONS,
    CLEAN_TRANSACTIONS,
    DIM_CUSTOMER,
    FACT_SUBSCRIPTION,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.history import compute_scd2_changes
from tallyhouse.operators.keys import assign_surrogate_keys
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.warehouse import Draft

# Dimension keys that a transaction fact inherits from its subscription fact.
_DIMENSION_KEYS = (
    "customer_id",
    "plan_id",
    "source_customer_id",
    "customer_valid_from",
    "source_plan_id",
)


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build the date dimension with one row per day, using ISO weekdays (Monday is 1) and ISO weeks."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.day(day).alias("day_of_month"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.weekofyear(day).alias("week_of_year"),
    )


def customer_versions(
    existing_df: DataFrame, customers: DataFrame, now: Column, dimension: DataFrame
) -> DataFrame:
    """Return the SCD Type 2 customer versions that a run expires or inserts.

    `existing_df` holds the stored versions of `customers`; the full `dimension` is used to assign surrogate keys.
    Validity is based on business dates, never load time. The first version is backdated to the signup date,
    so subscriptions that predate the initial load still match a version.
    """
    versions_df = compute_scd2_changes(
        existing_df,
        customers.drop("customer_id"),
        key="source_customer_id",
        tracked=CUSTOMERS.comparable(TRACKED_CUSTOMER_COLUMNS),
        first_day=F.col("signup_date"),
        change_day=F.to_date("source_updated_at"),
        now=now,
    )
    return assign_surrogate_keys(versions_df, "customer_id", dimension)


def build_subscription_facts(
    subscriptions: DataFrame,
    transactions: DataFrame,
    dim_customer: DataFrame,
    dim_plan: DataFrame,
    hot_customer_keys: HotKeys | None = None,
) -> DataFrame:
    """Build one fact per clean subscription, with payment totals and the customer version as of its start date.

    Subscriptions with no matching version are dropped. Refunds are counted but not subtracted, and a
    total that overflows its column fails the job. Each run inserts at most one version per customer,
    which bounds the fan-out of the point-in-time join.
    """
    versions_df = dim_customer.select(
        "source_customer_id", "customer_id", "valid_from", "valid_to"
    )
    payment_totals_df = transactions.groupBy("source_sub_id").agg(
        F.count_if(is_success()).alias("succeeded"),
        F.count_if(is_failure()).alias("failed"),
        F.count_if(is_refund()).alias("refunded"),
        sum_if(is_success(), "amount").alias("collected"),
    )
    base_df = subscriptions.drop("customer_id", "plan_id")
    return (
        salted_join(
            base_df,
            versions_df,
            ["source_customer_id"],
            "inner",
            ["source_sub_id"],
            hot_customer_keys,
        )
        .filter(F.col("start_date").between(F.col("valid_from"), F.col("valid_to")))
        .join(dim_plan.select("source_plan_id", "plan_id"), "source_plan_id")
        .join(payment_totals_df, "source_sub_id", "left")
        .withColumns(
            {
                "sub_id": F.col("source_sub_id"),
                "customer_valid_from": F.col("valid_from"),
                "start_date_key": date_key("start_date"),
                "end_date_key": date_key("end_date"),
                "subscription_duration_days": F.datediff("end_date", "start_date"),
                "is_active": F.isnull("end_date"),
                "total_successful_payments": F.zeroifnull("succeeded"),
                "total_failed_payments": F.zeroifnull("failed"),
                "total_refunded_payments": F.zeroifnull("refunded"),
                "sum_successful_payments": F.zeroifnull("collected"),
            }
        )
        .to(FACT_SUBSCRIPTION.schema)
    )


def build_transaction_facts(
    transactions: DataFrame, subscription_facts: DataFrame
) -> DataFrame:
    """Build one fact per clean payment with a matching subscription fact, inheriting its dimension keys."""
    payments_df = transactions.select(
        F.col("source_tx_id").alias("tx_id"),
        F.col("source_sub_id").alias("sub_id"),
        date_key("tx_date").alias("date_key"),
        "amount",
        is_success().alias("is_success"),
        is_failure().alias("is_failed"),
        is_refund().alias("is_refunded"),
    )
    return payments_df.join(
        subscription_facts.select("sub_id", *_DIMENSION_KEYS), "sub_id"
    )


def prune_subscription_facts(
    transactions: DataFrame, subscription_facts: DataFrame
) -> DataFrame:
    """Prefilter subscription facts for `build_transaction_facts` by the payments' join keys, without a shuffle."""
    subscription_ids_df = transactions.select(F.col("source_sub_id").alias("sub_id"))
    return KeySet.of(subscription_ids_df, "sub_id").narrow(subscription_facts)


def subscriptions_to_refresh(draft: Draft) -> DataFrame:
    """Return the IDs of subscriptions whose row, payments or customer versions changed in the draft.

    When a payment is reassigned, its previous subscription is included too.
    """
    changed_customer_keys = KeySet.of(draft.changes(DIM_CUSTOMER), "source_customer_id")
    affected_dfs = [
        draft.changes(CLEAN_SUBSCRIPTIONS),
        draft.changes(CLEAN_TRANSACTIONS),
        draft.superseded(CLEAN_TRANSACTIONS),
        changed_customer_keys.keep(draft.read(CLEAN_SUBSCRIPTIONS)),
    ]
    return union_all(df.select("source_sub_id") for df in affected_dfs).distinct()


def payments_to_refresh(draft: Draft) -> DataFrame:
    """Return the clean payments whose fact rows may be affected by the draft.

    Includes payments written by the draft and existing payments whose subscription fact is new or has
    a different customer version or plan. All others are up to date and are excluded from the merge.
    """
    join_keys = ["sub_id", "customer_id", "plan_id"]
    changed_df = draft.changes(CLEAN_TRANSACTIONS)
    rekeyed_df = draft.changes(FACT_SUBSCRIPTION).join(
        draft.superseded(FACT_SUBSCRIPTION), join_keys, "left_anti"
    )
    rekeyed_ids_df = draft.scratch.store(
        rekeyed_df.select(F.col("sub_id").alias("source_sub_id"))
    )
    affected_df = KeySet.of(rekeyed_ids_df, "source_sub_id").keep(
        draft.read(CLEAN_TRANSACTIONS)
    )
    return union_all(
        [changed_df, KeySet.of(changed_df, "source_tx_id").drop(affected_df)]
    )
