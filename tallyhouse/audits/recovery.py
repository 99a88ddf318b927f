"""Recovery of subscriptions and payments dropped when their customer or plan is deduplicated."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_success, money
from tallyhouse.functions.columns import sum_if
from tallyhouse.model.crm import (
    CUSTOMERS,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
    EntityReader,
)
from tallyhouse.model.table import BIGINT, TEXT, Field, Table
from tallyhouse.model.tables import AUDIT_COLUMNS
from tallyhouse.operators.dedup import with_first_id
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.clean import (
    CleanLayer,
    clean_records,
    recover_missing_records,
    is_consistent_with_parents,
    is_valid,
    join_clean_parents,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def _recovered_table(entity: Entity) -> Table:
    fields = tuple(
        field for field in entity.clean.fields if field.name not in AUDIT_COLUMNS
    )
    return replace(entity.clean, name=f"recovered_{entity.name}s", fields=fields)


# Maps each valid customer or plan that the clean layer drops as a duplicate to the surviving record's id.
PARENT_ID_MAP = Table(
    "clean",
    "kept_parents",
    (Field("dropped_id", BIGINT), Field("entity", TEXT), Field("kept_id", BIGINT)),
    key=("dropped_id", "entity"),
)
# These have the clean tables' non-audit columns and no overlapping rows, so they can be unioned with them.
RECOVERED_SUBSCRIPTIONS = _recovered_table(SUBSCRIPTIONS)
RECOVERED_TRANSACTIONS = _recovered_table(TRANSACTIONS)


def recover_from_duplicates(warehouse: Warehouse, read_raw: EntityReader) -> DataFrame:
    """Publish the parent id map and the recovered tables, and report the outcome of each remapped subscription.

    After remapping, a subscription is INVALID, a DUPLICATE of a clean subscription or of a remapped one with a lower
    id, or RECOVERED along with its payments that pass the clean-layer rules. Existing clean rows are never replaced.
    """
    draft = warehouse.draft()
    clean = CleanLayer.from_raw(read_raw)
    draft.replace(
        PARENT_ID_MAP,
        union_all(
            _duplicate_id_map(parent, read_raw) for parent in SUBSCRIPTIONS.parents
        ),
    )
    remapped = materialize(
        _remap_parents(read_raw(SUBSCRIPTIONS), draft.read(PARENT_ID_MAP))
    )
    draft.replace(
        RECOVERED_SUBSCRIPTIONS,
        recover_missing_records(SUBSCRIPTIONS, remapped, clean.table),
    )
    recovered = draft.read(RECOVERED_SUBSCRIPTIONS)
    candidate_payments = read_raw(TRANSACTIONS).join(
        _flag_ids(recovered, "is_recovered"), "sub_id", "left_semi"
    )
    draft.replace(
        RECOVERED_TRANSACTIONS,
        clean_records(TRANSACTIONS, candidate_payments, lambda _: recovered),
    )
    payments = draft.publish().read(RECOVERED_TRANSACTIONS)

    source_ids = {
        entity.id: entity.source_id for entity in (SUBSCRIPTIONS, CUSTOMERS, PLANS)
    }
    candidates = remapped.filter(is_valid(SUBSCRIPTIONS)).withColumnsRenamed(source_ids)
    valid = join_clean_parents(SUBSCRIPTIONS, candidates, clean.table).filter(
        is_consistent_with_parents(SUBSCRIPTIONS)
    )
    totals = payments.groupBy(F.col("source_sub_id").alias("sub_id")).agg(
        F.count("*").alias("payment_count"),
        sum_if(is_success(), "amount").alias("collected"),
    )
    outcome = (
        F.when(F.col("is_recovered"), "RECOVERED")
        .when(F.col("is_valid"), "DUPLICATE")
        .otherwise("INVALID")
    )
    return (
        remapped.join(_flag_ids(valid, "is_valid"), "sub_id", "left")
        .join(_flag_ids(recovered, "is_recovered"), "sub_id", "left")
        .join(totals, "sub_id", "left")
        .select(
            "sub_id",
            "customer_id",
            "plan_id",
            outcome.alias("outcome"),
            F.zeroifnull("payment_count").alias("payment_count"),
            money("collected").alias("collected"),
        )
    )


def _duplicate_id_map(entity: Entity, read_raw: EntityReader) -> DataFrame:
    grouped = with_first_id(
        read_raw(entity).filter(is_valid(entity)), entity.natural_key(), entity.id
    )
    return grouped.filter(F.col(entity.id) > F.col("first_id")).select(
        F.col(entity.id).alias("dropped_id"),
        F.lit(entity.name).alias("entity"),
        F.col("first_id").alias("kept_id"),
    )


def _remap_parents(subscriptions: DataFrame, parent_id_map: DataFrame) -> DataFrame:
    """Return subscriptions that reference a duplicate parent, with foreign keys remapped to the surviving ids."""
    df = subscriptions.withColumn("has_moved", F.lit(False))
    for parent in SUBSCRIPTIONS.parents:
        id_map = parent_id_map.filter(F.col("entity") == parent.name).withColumnRenamed(
            "dropped_id", parent.id
        )
        updates = {
            parent.id: F.coalesce("kept_id", parent.id),
            "has_moved": F.col("has_moved") | F.isnotnull("kept_id"),
        }
        joined = salted_join(
            df, id_map, [parent.id], "left", ["sub_id"], origin=subscriptions
        )
        df = joined.withColumns(updates).drop("entity", "kept_id")
    return df.filter("has_moved").drop("has_moved")


def _flag_ids(subscriptions: DataFrame, flag_column: str) -> DataFrame:
    return subscriptions.select(
        F.col("source_sub_id").alias("sub_id"), F.lit(True).alias(flag_column)
    )
