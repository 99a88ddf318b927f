"""Apply the CRM's change data capture (CDC) feed to warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.customers.history import CUSTOMER_HISTORY, daily_states, build_versions
from tallyhouse.ingest.raw import (
    IMAGE_ORDER,
    upsert_images,
    load_export,
    with_raw_columns,
)
from tallyhouse.model.crm import CUSTOMERS, Entity
from tallyhouse.model.table import BIGINT, DATE, Field, Table, partition_by_id_range
from tallyhouse.operators.dedup import keep_latest
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.runner import process_available_batches

# Includes days that started no new version, because a backdated edit can turn one into a change.
CUSTOMER_DAYS = Table(
    "clean",
    "customer_days",
    (
        *CUSTOMERS.export.fields,
        Field("change_id", BIGINT, required=False),
        Field("day", DATE),
    ),
    key=("customer_id", "day"),
    partition=partition_by_id_range("customer_id"),
)


def follow_edits(warehouse: Warehouse, feed: Feed, entity: Entity) -> DataFrame:
    """Upsert changes into an entity's raw table and return it, bootstrapping from the export if needed."""
    if not warehouse.release().has(entity.raw):
        load_export(warehouse, feed, [entity])

    def process_batch(draft: Draft, changes: DataFrame) -> None:
        upsert_images(draft, entity, changes)

    return process_available_batches(
        warehouse, entity.changes.name, feed.stream(entity.changes), process_batch
    ).raw(entity)


def follow_customer_history(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Update and return the SCD Type 2 customer history, bootstrapping from the export if needed."""
    if not warehouse.release().has(CUSTOMER_HISTORY):
        draft = warehouse.draft()
        _rebuild_customer_history(
            draft, with_raw_columns(feed.records(CUSTOMERS), CUSTOMERS)
        )
        draft.publish()
    release = process_available_batches(
        warehouse,
        CUSTOMER_HISTORY.name,
        feed.stream(CUSTOMERS.changes),
        _rebuild_customer_history,
    )
    return release.read(CUSTOMER_HISTORY)


def _rebuild_customer_history(draft: Draft, images: DataFrame) -> None:
    """Rebuild versions for only the customers in `images`, so late-arriving changes are ordered correctly."""

    def keep_latest_per_day(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return keep_latest(
            union_all([existing, incoming]), CUSTOMER_DAYS.key, IMAGE_ORDER
        )

    def rebuild_versions(existing: DataFrame, changed_ids: DataFrame) -> DataFrame:
        rebuilt = build_versions(
            draft.written(CUSTOMER_DAYS).join(changed_ids, "customer_id", "left_semi")
        )
        return union_all(
            [existing.join(changed_ids, "customer_id", "left_anti"), rebuilt]
        )

    states = daily_states(images).select(*CUSTOMER_DAYS.columns)
    draft.update(CUSTOMER_DAYS, states, keep_latest_per_day)
    draft.update(
        CUSTOMER_HISTORY, states.select("customer_id").distinct(), rebuild_versions
    )
