"""Data quality summaries for the raw tables, and checks that span multiple rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_success, money, safe_divide
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.model.crm import ENTITIES, Entity, EntityReader
from tallyhouse.operators.constraints import (
    count_violations,
    length_constraints,
    row_constraints,
)
from tallyhouse.operators.dedup import find_duplicate_keys
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.quality.checks import with_issue_count


def scorecard(read_raw: EntityReader) -> DataFrame:
    """Count issues and received, flagged and accepted rows per table and ingestion month.

    Flagged and accepted rows are derived separately, then unioned and aggregated to avoid a self-join on ID.
    """
    clean = CleanLayer.from_raw(read_raw)
    ingest_month = month_start(F.to_date("ingested_at")).alias("ingest_month")
    dfs = []
    for entity in ENTITIES:
        dfs.append(
            with_issue_count(entity, read_raw).select(
                _table_name(entity), ingest_month, "issue_count"
            )
        )
        dfs.append(
            clean.table(entity).select(
                _table_name(entity), ingest_month, F.lit(True).alias("accepted")
            )
        )
    return (
        union_all(dfs)
        .groupBy("table_name", "ingest_month")
        .agg(
            F.count("issue_count").alias("row_count"),
            F.sum("issue_count").alias("issue_count"),
            F.count_if(F.col("issue_count") > 0).alias("flagged_rows"),
            F.count("accepted").alias("accepted_rows"),
        )
        .withColumn("ingest_month", month_label("ingest_month"))
        .withColumn("flagged_share", F.col("flagged_rows") / F.col("row_count"))
    )


def constraint_violations(read_raw: EntityReader) -> DataFrame:
    """Count the raw rows that would violate each constraint on the clean tables' business columns."""

    def count_entity_violations(entity: Entity) -> DataFrame:
        fields = [
            field for field in entity.clean.fields if field.name in entity.value_columns
        ]
        constraints = [*row_constraints(fields), *length_constraints(fields)]
        return count_violations(read_raw(entity), constraints, entity.id).select(
            _table_name(entity), "*"
        )

    return union_all(map(count_entity_violations, ENTITIES))


def find_duplicate_natural_keys(read_raw: EntityReader) -> DataFrame:
    """Return one row per duplicate natural key, with the range of record IDs and ingestion times."""
    return union_all(
        find_duplicate_keys(
            read_raw(entity),
            entity.natural_key(),
            F.min(entity.id).alias("first_id"),
            F.max(entity.id).alias("last_id"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        ).select(
            _table_name(entity),
            "first_id",
            "last_id",
            "row_count",
            "first_ingested_at",
            "last_ingested_at",
        )
        for entity in ENTITIES
    )


def find_missing_parents(read_raw: EntityReader) -> DataFrame:
    """Return one row per orphaned foreign key value, with the affected row count and total amount."""

    def find_orphaned_keys(child: Entity, parent: Entity) -> DataFrame:
        # Aggregate to one row per foreign key value first, so hot keys cannot skew the join.
        key_totals_df = (
            read_raw(child)
            .filter(F.isnotnull(parent.id))
            .groupBy(parent.id)
            .agg(
                F.count("*").alias("row_count"),
                F.min(child.id).alias("first_record_id"),
                money(F.sum(child.money)).alias("amount_sum"),
            )
        )
        orphaned_df = key_totals_df.join(
            read_raw(parent), parent.id, "left_anti"
        ).withColumnRenamed(parent.id, "missing_id")
        return orphaned_df.select(
            _table_name(child), F.lit(parent.id).alias("column_name"), "*"
        )

    return union_all(
        find_orphaned_keys(child, parent)
        for child in ENTITIES
        for parent in child.parents
    )


def implausible_payments(clean: CleanLayer, min_multiple: int = 10) -> DataFrame:
    """Return successful clean payments of at least `min_multiple` times the subscription price."""
    paid_amount = F.col("amount")
    agreed_amount = F.col("subscription_amount")
    return clean.payments.filter(
        is_success() & (paid_amount >= min_multiple * agreed_amount)
    ).select(
        "tx_id",
        "sub_id",
        "tx_date",
        paid_amount,
        agreed_amount.alias("agreed_amount"),
        safe_divide(paid_amount, agreed_amount).alias("multiple"),
    )


def _table_name(entity: Entity) -> Column:
    return F.lit(entity.raw.name).alias("table_name")
