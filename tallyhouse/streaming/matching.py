"""Match streamed payments to streamed subscriptions that may arrive late."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.crm import SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.table import (
    BIGINT,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    partition_by_id_range,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import salted_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.runner import (
    multiplex_streams,
    process_available_batches,
    demultiplex_batch,
)

_PARENT_KEY_FIELDS = (
    Field("customer_id", BIGINT, required=False),
    Field("plan_id", BIGINT, required=False),
)
_PAYMENT_FIELDS = (
    Field("tx_id", BIGINT),
    Field("sub_id", BIGINT, required=False),
    Field("ingested_at", TIMESTAMP),
)

SEEN_SUBSCRIPTIONS = Table(
    "raw",
    "seen_subscriptions",
    (Field("sub_id", BIGINT), *_PARENT_KEY_FIELDS, Field("arrived_at", TIMESTAMP)),
    key=("sub_id",),
    partition=partition_by_id_range("sub_id"),
)
MATCHED_PAYMENTS = Table(
    "clean",
    "matched_payments",
    (
        Field("tx_id", BIGINT),
        Field("outcome", TEXT),
        *_PARENT_KEY_FIELDS,
        Field("wait_seconds", BIGINT),
    ),
    key=("tx_id",),
)
EXPIRED_PAYMENTS = Table(
    "raw",
    "expired_payments",
    _PAYMENT_FIELDS,
    key=("tx_id", "sub_id"),
    partition=partition_by_id_range("sub_id"),
)
WAITING_PAYMENTS = Table("raw", "waiting_payments", _PAYMENT_FIELDS, key=("tx_id",))


def match_payments(
    warehouse: Warehouse, feed: Feed, max_wait: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return one row per payment so far: READY, WAITED if its subscription arrived within `max_wait`, else EXPIRED.

    Time is based on each row's `ingested_at`. A payment stays pending until a row more than `max_wait` later is
    read, and is reported as EXPIRED in the meantime. Files may arrive out of order, so an expired payment is
    re-evaluated if and only if its subscription arrives. A stream-stream join is avoided because it would keep
    all of a subscription's payments in a single state store partition.
    """

    def remove_reopened(existing: DataFrame, reopened: DataFrame) -> DataFrame:
        return existing.join(reopened.select("tx_id"), "tx_id", "left_anti")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        batch = draft.scratch.store(batch)
        new_subscriptions = demultiplex_batch(batch, "subscription")
        draft.append(SEEN_SUBSCRIPTIONS, new_subscriptions)
        reopened = draft.read_around(EXPIRED_PAYMENTS, new_subscriptions).join(
            new_subscriptions.select("sub_id"), "sub_id", "left_semi"
        )
        draft.update(EXPIRED_PAYMENTS, reopened, remove_reopened)

        pending = union_all(
            [
                draft.read(WAITING_PAYMENTS),
                reopened,
                demultiplex_batch(batch, "payment"),
            ]
        )
        ingest_times = union_all(
            [
                pending.select("ingested_at"),
                new_subscriptions.select(F.col("arrived_at").alias("ingested_at")),
            ]
        )
        known_subscriptions = draft.read_around(SEEN_SUBSCRIPTIONS, pending)
        now = ingest_times.select(F.max("ingested_at")).scalar()
        classified = draft.scratch.store(
            _judge(pending, known_subscriptions, max_wait, now)
        )
        outcome = F.col("outcome")
        writes = [
            partial(
                draft.append,
                MATCHED_PAYMENTS,
                classified.filter(outcome.isin("READY", "WAITED")),
            ),
            partial(
                draft.append, EXPIRED_PAYMENTS, classified.filter(outcome == "EXPIRED")
            ),
            partial(
                draft.replace, WAITING_PAYMENTS, classified.filter(outcome == "WAITING")
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    subscriptions = feed.stream(SUBSCRIPTIONS.export).withColumnRenamed(
        "ingested_at", "arrived_at"
    )
    streams = {
        "payment": feed.stream(TRANSACTIONS.export).select(*WAITING_PAYMENTS.columns),
        "subscription": subscriptions.select(*SEEN_SUBSCRIPTIONS.columns),
    }
    release = process_available_batches(
        warehouse, MATCHED_PAYMENTS.name, multiplex_streams(streams), process_batch
    )
    unmatched = union_all(
        [release.read(EXPIRED_PAYMENTS), release.read(WAITING_PAYMENTS)]
    )
    return union_all(
        [
            release.read(MATCHED_PAYMENTS),
            unmatched.select("tx_id", F.lit("EXPIRED").alias("outcome")),
        ]
    )


def _judge(
    payments: DataFrame, subscriptions: DataFrame, max_wait: timedelta, now: Column
) -> DataFrame:
    payment_arrival = F.col("ingested_at")
    sub_arrival = F.col("arrived_at")
    outcome = (
        F.when(F.isnull("sub_id"), "EXPIRED")
        .when(
            sub_arrival.isNull() & (now - payment_arrival <= F.lit(max_wait)), "WAITING"
        )
        .when(sub_arrival <= payment_arrival, "READY")
        .when(sub_arrival - payment_arrival <= F.lit(max_wait), "WAITED")
        .otherwise("EXPIRED")
    )
    wait_seconds = F.greatest((sub_arrival - payment_arrival).cast("long"), F.lit(0))
    joined = salted_join(
        payments, subscriptions, ["sub_id"], "left", spread_by=["tx_id"]
    )
    return joined.withColumns({"outcome": outcome, "wait_seconds": wait_seconds})
