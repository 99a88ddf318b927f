"""Detect drift between an incrementally loaded warehouse and its source.

Each run validates only the rows in its ingestion window and never deletes. These audits report the resulting drift.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.billing import money
from tallyhouse.functions.columns import any_of, alias_columns, explode_records, sum_if
from tallyhouse.ingest.raw import ingested_between
from tallyhouse.model.crm import ENTITIES, SUBSCRIPTIONS, TRANSACTIONS, Entity
from tallyhouse.model.policy import INITIAL_WATERMARK
from tallyhouse.model.tables import SALES_MART
from tallyhouse.operators.dedup import with_first_id
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.merge import any_column_differs, new, old
from tallyhouse.plans.clean import (
    CleanLayer,
    recover_missing_records,
    restore_source_ids,
)
from tallyhouse.plans.mart import build_mart_from_clean
from tallyhouse.sources.warehouse import Release


def cross_batch_duplicates(release: Release) -> DataFrame:
    """Find clean rows that duplicate the natural key of a row with a lower id, having arrived in a different batch."""
    return union_all(
        with_first_id(_read_clean(release, entity), entity.natural_key(), entity.id)
        .filter(F.col(entity.id) > F.col("first_id"))
        .select(
            F.lit(entity.clean.name).alias("table_name"),
            F.col(entity.id).alias("record_id"),
            F.col("first_id").alias("duplicate_of"),
            "created_at",
            entity.amount(),
        )
        for entity in ENTITIES
    )


def late_parent_losses(release: Release, ingested_until: datetime) -> DataFrame:
    """Find subscriptions and payments ingested up to `ingested_until` that were rejected but would now be accepted."""

    def find_recoverable_rejects(entity: Entity) -> DataFrame:
        raw_rows = release.raw(entity).filter(
            ingested_between(INITIAL_WATERMARK, ingested_until)
        )
        return restore_source_ids(
            recover_missing_records(entity, raw_rows, release.clean, is_stored=True)
        ).select(
            F.lit(entity.raw.name).alias("table_name"),
            F.col(entity.id).alias("record_id"),
            F.col(entity.parents[0].id).alias("parent_id"),
            entity.amount(),
            "ingested_at",
        )

    return union_all(map(find_recoverable_rejects, (SUBSCRIPTIONS, TRANSACTIONS)))


def stale_clean_rows(release: Release) -> DataFrame:
    """Return one row per clean value that differs from the raw layer because an update was rejected or ignored."""

    def find_stale_values(entity: Entity) -> DataFrame:
        value_pairs = explode_records(
            {
                "column_name": F.lit(name),
                "clean_value": old(name).cast("string"),
                "raw_value": new(name).cast("string"),
            }
            for name in entity.value_columns
        )
        clean_rows = _read_clean(release, entity)
        raw_rows = KeySet.of(clean_rows, entity.id).narrow(release.raw(entity))
        return (
            clean_rows.alias("old")
            .join(raw_rows.alias("new"), entity.id)
            .filter(any_column_differs(entity.value_columns))
            .select(
                F.lit(entity.clean.name).alias("table_name"),
                F.col(entity.id).alias("record_id"),
                value_pairs,
            )
            .filter(~F.col("clean_value").eqNullSafe(F.col("raw_value")))
        )

    return union_all(map(find_stale_values, ENTITIES))


def mart_restatement(
    before: DataFrame, after: DataFrame, first_open_month: str
) -> DataFrame:
    """Return deltas (`after` - `before`) for mart rows that differ in months prior to `first_open_month` (yyyy-MM)."""
    sign = F.col("sign")
    deltas = {
        "active_delta": F.sum(sign * F.col("active_subscriptions")),
        "new_delta": F.sum(sign * F.col("new_subscriptions")),
        "churned_delta": F.sum(sign * F.col("churned_subscriptions")),
        "contract_value_delta": money(
            F.sum(sign * F.col("total_contract_value")), digits=30
        ),
        "collected_delta": money(F.sum(sign * F.col("total_collected")), digits=30),
    }
    change_kind = (
        F.when(F.sum(sign) > 0, "ADDED")
        .when(F.sum(sign) < 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        union_all(
            [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
        )
        .filter(F.col("calendar_month") < first_open_month)
        .groupBy(*SALES_MART.key)
        .agg(change_kind.alias("change_kind"), *alias_columns(deltas))
        .filter(
            (F.col("change_kind") != "CHANGED")
            | any_of(F.col(name) != 0 for name in deltas)
        )
    )


def incremental_vs_rebuild(release: Release) -> DataFrame:
    """Reconcile the stored mart with a full rebuild from the same raw layer, per month and category."""
    stored = release.read(SALES_MART).withColumn("is_stored", F.lit(True))
    clean = CleanLayer.from_raw(release.raw, by_parent=[SUBSCRIPTIONS, TRANSACTIONS])
    rebuilt = build_mart_from_clean(clean).withColumn("is_stored", F.lit(False))
    is_stored = F.col("is_stored")
    counts_match = F.col("incremental_active") == F.col("rebuild_active")
    amounts_match = F.col("incremental_collected") == F.col("rebuild_collected")
    return (
        union_all([stored, rebuilt])
        .groupBy("calendar_month", "plan_category")
        .agg(
            sum_if(is_stored, "active_subscriptions").alias("incremental_active"),
            sum_if(~is_stored, "active_subscriptions").alias("rebuild_active"),
            money(sum_if(is_stored, "total_collected"), digits=30).alias(
                "incremental_collected"
            ),
            money(sum_if(~is_stored, "total_collected"), digits=30).alias(
                "rebuild_collected"
            ),
        )
        .withColumn("is_equal", counts_match & amounts_match)
    )


def _read_clean(release: Release, entity: Entity) -> DataFrame:
    return restore_source_ids(release.clean(entity))
