"""Clean and aggregate streamed payments against a static snapshot of subscriptions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.billing import is_success
from tallyhouse.functions.columns import is_true, sum_if
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.ingest.raw import upsert_images
from tallyhouse.model.crm import TRANSACTIONS
from tallyhouse.model.table import (
    BIGINT,
    DATE,
    INT,
    PAYMENT_AMOUNT,
    TEXT,
    Field,
    Table,
    partition_by_month,
)
from tallyhouse.operators.dedup import keep_lowest_id
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.clean import (
    CleanLayer,
    clean_records,
    is_consistent_with_parents,
    is_valid,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.runner import process_available_batches

# Duplicates share a date, so a batch only needs to be compared with existing payments in the same months.
STREAMED_PAYMENTS = Table(
    "clean",
    "streamed_transactions",
    (
        Field("source_tx_id", BIGINT),
        Field("source_sub_id", BIGINT),
        Field("tx_date", DATE),
        Field("status", TEXT),
        Field("amount", PAYMENT_AMOUNT),
    ),
    key=("source_sub_id", "tx_date", "status"),
    partition=partition_by_month("tx_date"),
)

QUARANTINED_PAYMENTS = Table(
    "raw",
    "quarantined_transactions",
    (*TRANSACTIONS.export.fields, Field("reason", TEXT)),
    key=("tx_id",),
)

# Append-only ledger. Each successful payment image is recorded with sign +1 and retracted with -1 when superseded.
SUCCESS_LEDGER = Table(
    "clean",
    "success_ledger",
    (
        Field("sub_id", BIGINT),
        Field("tx_date", DATE),
        Field("tx_id", BIGINT),
        Field("amount", PAYMENT_AMOUNT),
        Field("sign", INT),
    ),
    key=("sub_id", "tx_date"),
    partition=partition_by_month("tx_date"),
)

MONTHLY_COLLECTIONS = Table(
    "mart",
    "monthly_collections",
    (
        Field("calendar_month", TEXT),
        Field("plan_category", TEXT),
        Field("payment_count", BIGINT),
        Field("total_collected", DecimalType(30, 2)),
    ),
    key=("calendar_month", "plan_category"),
)


def clean_payments(warehouse: Warehouse, feed: Feed, clean: CleanLayer) -> DataFrame:
    """Merge incoming payments into the clean table, quarantine invalid ones and return the clean table.

    Unlike a periodic load, this deduplicates across batches: a duplicate with a lower id replaces the existing row.
    """
    clean = clean.reusing_subscriptions()

    def deduplicate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return keep_lowest_id(
            union_all([existing, incoming]), STREAMED_PAYMENTS.key, "source_tx_id"
        )

    def process_batch(draft: Draft, payments: DataFrame) -> None:
        valid_payments = clean_records(TRANSACTIONS, payments, clean.table).select(
            *STREAMED_PAYMENTS.columns
        )
        writes = [
            partial(draft.update, STREAMED_PAYMENTS, valid_payments, deduplicate),
            partial(
                draft.append,
                QUARANTINED_PAYMENTS,
                _find_rejected_payments(payments, clean.subscriptions),
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    return process_available_batches(
        warehouse,
        STREAMED_PAYMENTS.name,
        feed.stream(TRANSACTIONS.export),
        process_batch,
    ).read(STREAMED_PAYMENTS)


def monthly_collections(
    warehouse: Warehouse, feed: Feed, clean: CleanLayer
) -> DataFrame:
    """Incrementally update and return collections by month and category from payments and their changes.

    A change can subtract an amount from one month, add it to another, and promote a duplicate in either.
    For each subscription and day affected by an old or new row image, a batch therefore compares the payment
    counted before with the one counted now, and adds the deltas to the stored totals.
    """
    subscriptions = clean.reusing_subscriptions("category").subscriptions

    def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column)
            for column in ("payment_count", "total_collected")
        )
        return (
            union_all([existing, deltas])
            .groupBy(*MONTHLY_COLLECTIONS.key)
            .agg(*sums)
            .filter("payment_count > 0")
        )

    def process_batch(draft: Draft, images: DataFrame) -> None:
        upsert_images(draft, TRANSACTIONS, images)
        images_by_sign = {
            1: draft.changes(TRANSACTIONS.raw),
            -1: draft.superseded(TRANSACTIONS.raw),
        }
        entries = union_all(
            df.withColumn("sign", F.lit(sign)) for sign, df in images_by_sign.items()
        )
        draft.append(
            SUCCESS_LEDGER, entries.filter(is_success() & is_valid(TRANSACTIONS))
        )
        new_entries = draft.written(SUCCESS_LEDGER)
        join_keys = list(SUCCESS_LEDGER.key)
        prior_entries = draft.base.read_around(SUCCESS_LEDGER, new_entries).join(
            new_entries.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        draft.update(
            MONTHLY_COLLECTIONS,
            _differences(prior_entries, new_entries, subscriptions),
            apply_deltas,
        )

    return process_available_batches(
        warehouse,
        MONTHLY_COLLECTIONS.name,
        feed.stream_images(TRANSACTIONS),
        process_batch,
    ).read(MONTHLY_COLLECTIONS)


def _find_rejected_payments(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    reason = (
        F.when(~is_true(is_valid(TRANSACTIONS)), "INVALID_VALUE")
        .when(F.isnull("start_date"), "UNKNOWN_SUBSCRIPTION")
        .when(~is_consistent_with_parents(TRANSACTIONS), "OUTSIDE_TERM")
    )
    terms = subscriptions.select("sub_id", "start_date", "end_date")
    with_terms = salted_join(payments, terms, ["sub_id"], "left", spread_by=["tx_id"])
    return with_terms.withColumn("reason", reason).filter(F.isnotnull("reason"))


def _differences(
    prior_entries: DataFrame, new_entries: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute deltas to the monthly totals from the ledger's `new_entries`, given `prior_entries` for the same days."""

    def deduplicated_amount(balance_col: str) -> Column:
        """Return the amount of the day's lowest-id payment with a positive ledger balance."""
        return F.min_by("amount", F.when(F.col(balance_col) > 0, F.col("tx_id"))).alias(
            balance_col
        )

    before, after = F.col("before"), F.col("after")
    return (
        union_all([prior_entries.withColumn("is_earlier", F.lit(True)), new_entries])
        .groupBy("sub_id", "tx_date", "tx_id", "amount")
        .agg(
            sum_if(F.col("is_earlier"), "sign").alias("before"),
            F.sum("sign").alias("after"),
        )
        .groupBy("sub_id", "tx_date")
        .agg(deduplicated_amount("before"), deduplicated_amount("after"))
        .filter(~before.eqNullSafe(after))
        .join(subscriptions, "sub_id")
        .filter(is_consistent_with_parents(TRANSACTIONS))
        .groupBy(
            month_start("tx_date").alias("calendar_month"),
            F.col("category").alias("plan_category"),
        )
        .agg(
            (F.count(after) - F.count(before)).alias("payment_count"),
            F.sum(F.zeroifnull(after) - F.zeroifnull(before)).alias("total_collected"),
        )
        .withColumn("calendar_month", month_label("calendar_month"))
    )
