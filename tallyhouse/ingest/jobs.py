"""Ingestion and merge jobs. Each runs against a temporary warehouse and returns a report of the result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.ingest.batch import insert_batch
from tallyhouse.ingest.raw import (
    IMAGE_ORDER,
    column_profile,
    image_counts,
    ingest,
    load_export,
)
from tallyhouse.model.crm import (
    CRM_BATCH_LINES,
    CUSTOMERS,
    ENTITIES,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
)
from tallyhouse.model.table import TEXT, Field
from tallyhouse.operators.dedup import keep_earliest, keep_latest
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import (
    DuplicateSourceKeyError,
    any_column_differs,
    merge,
    require_unique_keys,
)
from tallyhouse.plans.runs import utc_now
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Warehouse


def raw_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four exported tables unchanged, and profile every column of the stored copy.

    The raw layer retains invalid values so that the quality log can reference them. Only a null or
    duplicate id or a null timestamp fails the load.
    """
    release = load_export(Warehouse.temporary(spark), Feed(spark, data_dir))
    return union_all(column_profile(release.raw(entity), entity) for entity in ENTITIES)


def raw_insert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of text records, append the valid ones, and report each line's outcome.

    A malformed line is quarantined with a rejection reason instead of failing the batch or being cast to nulls.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_export(warehouse, feed)
    outcomes = insert_batch(warehouse, feed.read(CRM_BATCH_LINES), utc_now())
    return outcomes.select("line_id", "outcome", "bad_column", "amount", "new_id")


def raw_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all edits to the raw layer, and report which row image is current for each record.

    The most recently ingested image replaces the whole row; `change_id` is null if that is the initial record.
    """
    feed = Feed(spark, data_dir)
    release = ingest(Warehouse.temporary(spark), feed)
    return union_all(
        release.raw(entity)
        .join(image_counts(feed, entity), entity.id, "left")
        .select(
            F.lit(entity.raw.name).alias("table_name"),
            F.col(entity.id).alias("record_id"),
            "change_id",
            "ingested_at",
            F.coalesce("image_count", F.lit(1)).alias("image_count"),
        )
        for entity in ENTITIES
    )


def merge_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each payment's latest edit, updating a row only if a business value differs.

    A no-op edit preserves the existing `ingested_at`, so downstream steps don't treat the row as new.
    """
    feed = Feed(spark, data_dir)
    edits = keep_latest(feed.edits(TRANSACTIONS), ["tx_id"], IMAGE_ORDER)
    return _merge_and_store(
        feed,
        TRANSACTIONS,
        edits,
        replace_when=any_column_differs(TRANSACTIONS.value_columns),
    )


def merge_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each subscription's latest edit, always replacing the stored row.

    Nulls overwrite values too, which is how a closed subscription is reopened.
    """
    feed = Feed(spark, data_dir)
    edits = keep_latest(feed.edits(SUBSCRIPTIONS), ["sub_id"], IMAGE_ORDER)
    return _merge_and_store(feed, SUBSCRIPTIONS, edits, replace_when=True).replace(
        "UPDATED", "REPLACED", "action"
    )


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the earliest edit of each customer missing from the target, leaving existing rows unchanged."""
    feed = Feed(spark, data_dir)
    edits = keep_earliest(feed.edits(CUSTOMERS), ["customer_id"], IMAGE_ORDER)
    return _merge_and_store(feed, CUSTOMERS, edits, replace_when=False).replace(
        "UNCHANGED", "SKIPPED", "action"
    )


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the subscription edits without deduplicating, or reject the merge and report the duplicate keys.

    Silently picking one of two source rows would make the result depend on row order. The report
    distinguishes redelivered edits from conflicting ones, and is empty if the merge succeeded.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    table = replace(SUBSCRIPTIONS.export, layer="raw")
    target = warehouse.replace(table, feed.records(SUBSCRIPTIONS))
    edits = feed.edits(SUBSCRIPTIONS)
    try:
        require_unique_keys(edits, table.key)
    except DuplicateSourceKeyError:
        return _describe_conflicts(edits, target, SUBSCRIPTIONS)
    warehouse.replace(table, merge(target, edits, table.key))
    return _describe_conflicts(edits.limit(0), target, SUBSCRIPTIONS)


def _merge_and_store(
    feed: Feed, entity: Entity, source: DataFrame, replace_when: Column | bool
) -> DataFrame:
    table = replace(
        entity.export,
        layer="raw",
        fields=(*entity.export.fields, Field("action", TEXT)),
    )
    return Warehouse.temporary(feed.spark).replace(
        table, merge(feed.records(entity), source, table.key, replace_when)
    )


def _describe_conflicts(
    source: DataFrame, target: DataFrame, entity: Entity
) -> DataFrame:
    conflicts = (
        source.groupBy(entity.id)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("change_id").alias("distinct_changes"),
            F.count_distinct(F.struct(*entity.value_columns)).alias("distinct_values"),
        )
        .filter(F.col("source_rows") > 1)
    )
    target_keys = target.select(entity.id, F.lit(True).alias("in_target"))
    return conflicts.join(target_keys, entity.id, "left").fillna({"in_target": False})
