"""Reconciliation of raw rows that do not reach the mart in an initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_success, money
from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.model.crm import (
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
    EntityReader,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.mart import reporting_cutoff, is_in_mart
from tallyhouse.quality.checks import with_issue_count


def silent_rejects(read_raw: EntityReader) -> DataFrame:
    """Return raw rows that reach neither the clean layer nor the issue log, with the reject reason.

    A row without issues is dropped only if it fails a clean-layer requirement that no quality rule
    covers, or if its parent was rejected.
    """
    clean = CleanLayer.from_raw(read_raw)
    unlogged_reasons = {
        PLANS: {"ZERO_PRICE": F.col("base_price") == 0},
        SUBSCRIPTIONS: {"NULL_AMOUNT": F.isnull("amount")},
        TRANSACTIONS: {},
    }

    def label_rejects(entity: Entity) -> DataFrame:
        df = with_issue_count(entity, read_raw).filter(F.col("issue_count") == 0)
        reasons = dict(unlogged_reasons[entity])
        for parent in entity.parents:
            parent_keys = clean.table(parent).select(
                F.col(parent.source_id).alias(parent.id), parent.source_id
            )
            df = salted_join(
                df,
                parent_keys,
                [parent.id],
                "left",
                spread_by=[entity.id],
                origin=read_raw(entity),
            )
            reasons[f"{parent.name.upper()}_REJECTED"] = F.isnull(parent.source_id)
        return df.select(
            F.lit(entity.raw.name).alias("table_name"),
            F.col(entity.id).alias("record_id"),
            first_matching_label(reasons).alias("reason"),
            entity.amount(),
        )

    return union_all(map(label_rejects, unlogged_reasons)).filter(F.isnotnull("reason"))


def payment_reconciliation(read_raw: EntityReader) -> DataFrame:
    """Aggregate all successful raw payments by month and load outcome, so that the totals reconcile."""

    def read_without_unsuccessful_payments(entity: Entity) -> DataFrame:
        # Safe to filter early: status is part of the natural key, so other statuses cannot affect deduplication.
        return (
            read_raw(entity).filter(is_success())
            if entity is TRANSACTIONS
            else read_raw(entity)
        )

    clean = CleanLayer.from_raw(
        read_without_unsuccessful_payments
    ).reusing_subscriptions()
    clean_payments = clean.payments.select(
        "tx_id", is_in_mart(reporting_cutoff(clean.subscriptions)).alias("in_mart")
    )
    outcome = (
        F.when(F.col("in_mart"), "IN_MART")
        .when(~F.col("in_mart"), "BEYOND_CAP")
        .when(F.col("is_duplicate") & (F.col("issue_count") == 1), "DUPLICATE")
        .when(F.col("issue_count") > 0, "INVALID")
        .otherwise("SILENT")
    )
    return (
        with_issue_count(TRANSACTIONS, read_without_unsuccessful_payments)
        .join(clean_payments, "tx_id", "left")
        .groupBy(month_start("tx_date").alias("tx_month"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("payment_count"),
            money(F.sum("amount")).alias("amount_sum"),
        )
        .withColumn("tx_month", F.coalesce(month_label("tx_month"), F.lit("unknown")))
    )
