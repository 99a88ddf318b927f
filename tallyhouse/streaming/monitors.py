"""Monitor the payment feed for data quality issues and subscriptions with repeated payment failures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_charge, is_success
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import in_calendar
from tallyhouse.model.crm import SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.policy import PAYMENT_STATUSES
from tallyhouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    Field,
    Table,
    partition_by_id_range,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import merge_changes, new, old
from tallyhouse.operators.ordered import frame_through_current_row
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.runner import process_available_batches

LATE_AFTER_DAYS = 7
ALERT_AFTER_DAYS = 3

_COUNT_COLUMNS = (
    "row_count",
    "null_rows",
    "bad_status_rows",
    "negative_rows",
    "out_of_range_rows",
    "orphan_rows",
    "late_rows",
)

FEED_HEALTH = Table(
    "etl",
    "payment_feed_health",
    (Field("ingest_date", DATE), *(Field(name, BIGINT) for name in _COUNT_COLUMNS)),
    key=("ingest_date",),
)

# One row per subscription and day with at least one charge.
PAYMENT_DAYS = Table(
    "clean",
    "payment_days",
    (Field("sub_id", BIGINT), Field("day", DATE), Field("is_paid", BOOLEAN)),
    key=("sub_id", "day"),
    partition=partition_by_id_range("sub_id"),
)

FAILURE_STREAKS = Table(
    "mart",
    "failure_streaks",
    (
        Field("sub_id", BIGINT),
        Field("first_date", DATE),
        Field("last_date", DATE),
        Field("failed_days", INT),
        Field("recovered_date", DATE, required=False),
    ),
    key=("sub_id", "first_date"),
    partition=partition_by_id_range("sub_id"),
)


def feed_health(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Incrementally update and return the daily counts of payments, late rows and rule violations."""

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            union_all([existing, incoming])
            .groupBy("ingest_date")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )

    def process_batch(draft: Draft, payments: DataFrame) -> None:
        draft.update(
            FEED_HEALTH,
            _compute_daily_health(payments, feed.records(SUBSCRIPTIONS)),
            merge_counts,
        )

    return process_available_batches(
        warehouse, FEED_HEALTH.name, feed.stream(TRANSACTIONS.export), process_batch
    ).read(FEED_HEALTH)


def failure_streaks(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Update and return the alerts, one per streak of consecutive payment days without a successful payment.

    Payment days are stored in a table rather than executor memory. Each batch rebuilds alerts only for
    subscriptions with a new or newly paid day, so a late-arriving success splits a streak.
    """
    find_changed_days = partial(
        merge_changes,
        key=PAYMENT_DAYS.key,
        replace_when=new("is_paid") & ~old("is_paid"),
    )

    def process_batch(draft: Draft, payments: DataFrame) -> None:
        def rebuild_streaks(existing: DataFrame, changed_ids: DataFrame) -> DataFrame:
            rebuilt = _compute_failure_streaks(
                draft.written(PAYMENT_DAYS).join(changed_ids, "sub_id", "left_semi")
            )
            return union_all(
                [existing.join(changed_ids, "sub_id", "left_anti"), rebuilt]
            )

        charges = payments.filter(
            F.isnotnull("sub_id") & in_calendar("tx_date") & is_charge()
        )
        payment_days = charges.groupBy("sub_id", F.col("tx_date").alias("day")).agg(
            F.bool_or(is_success()).alias("is_paid")
        )
        draft.upsert(PAYMENT_DAYS, payment_days, find_changed_days)
        draft.update(
            FAILURE_STREAKS,
            draft.changes(PAYMENT_DAYS).select("sub_id").distinct(),
            rebuild_streaks,
        )

    return process_available_batches(
        warehouse, FAILURE_STREAKS.name, feed.stream(TRANSACTIONS.export), process_batch
    ).read(FAILURE_STREAKS)


def _compute_daily_health(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    known_subscriptions = subscriptions.select("sub_id", F.lit(True).alias("is_known"))
    days_late = F.datediff(F.to_date("ingested_at"), "tx_date")
    return (
        salted_join(
            payments, known_subscriptions, ["sub_id"], "left", spread_by=["tx_id"]
        )
        .groupBy(F.to_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~all_not_null(TRANSACTIONS.value_columns)).alias("null_rows"),
            F.count_if(~F.col("status").isin(*PAYMENT_STATUSES)).alias(
                "bad_status_rows"
            ),
            F.count_if(F.col("amount") < 0).alias("negative_rows"),
            F.count_if(~in_calendar("tx_date")).alias("out_of_range_rows"),
            F.count_if(F.isnotnull("sub_id") & F.isnull("is_known")).alias(
                "orphan_rows"
            ),
            F.count_if(in_calendar("tx_date") & (days_late > LATE_AFTER_DAYS)).alias(
                "late_rows"
            ),
        )
    )


def _compute_failure_streaks(payment_days: DataFrame) -> DataFrame:
    """Group each subscription's failed days by the next paid day, keeping streaks that reach the alert threshold."""
    descending_window = frame_through_current_row(
        Window.partitionBy("sub_id").orderBy(F.desc("day"))
    )
    return (
        payment_days.withColumn(
            "recovered_date",
            F.min(F.when(F.col("is_paid"), F.col("day"))).over(descending_window),
        )
        .filter(~F.col("is_paid"))
        .groupBy("sub_id", "recovered_date")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("failed_days"),
        )
        .filter(F.col("failed_days") >= ALERT_AFTER_DAYS)
    )
