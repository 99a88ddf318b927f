"""Reports on ingested records: the outcome of each batch line, and text length violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.billing import money
from tallyhouse.functions.columns import alias_columns, explode_records
from tallyhouse.model.crm import (
    CUSTOMERS,
    PROCESSED_LINES,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from tallyhouse.model.table import Table
from tallyhouse.model.tables import (
    DIM_CUSTOMER,
    DIM_PLAN,
    DQ_LOG,
    FACT_SUBSCRIPTION,
    FACT_TRANSACTION,
)
from tallyhouse.operators.constraints import ViolatedConstraint, ViolationStats
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.membership import KeySet
from tallyhouse.plans.mart import payments_in_mart
from tallyhouse.plans.replay import RunOutcome
from tallyhouse.plans.run_reports import run_figures
from tallyhouse.quality.log import is_raw_issue
from tallyhouse.sources.warehouse import Release

# Maps each entity to its star schema table (loaded via its clean table) and that table's CRM id column.
_TARGET_TABLES = {
    CUSTOMERS: (DIM_CUSTOMER, CUSTOMERS.source_id),
    PLANS: (DIM_PLAN, PLANS.source_id),
    SUBSCRIPTIONS: (FACT_SUBSCRIPTION, SUBSCRIPTIONS.id),
    TRANSACTIONS: (FACT_TRANSACTION, TRANSACTIONS.id),
}


def line_outcomes(release: Release) -> DataFrame:
    """Label each processed line QUARANTINED, REJECTED or PUBLISHED, with its issue count and mart collections."""

    def select_lineage(
        df: DataFrame, target: Column, id_column: str, **extra_columns: Column
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                {"target": target, "new_id": F.col(id_column), **extra_columns}
            )
        )

    lines = release.read(PROCESSED_LINES).select("line_id", "target", "new_id")
    new_ids = KeySet.of(lines, "new_id")
    payments = new_ids.narrow(
        release.read(FACT_TRANSACTION).withColumn("new_id", F.col("tx_id"))
    )
    mart_payments = payments_in_mart(release.read(FACT_SUBSCRIPTION), payments)
    issues = release.read(DQ_LOG).filter(is_raw_issue())
    raw_table = F.substring_index("table_name", ".", -1)
    lineage = [
        select_lineage(
            mart_payments,
            F.lit(TRANSACTIONS.raw.name),
            "tx_id",
            collected=F.col("amount"),
        ),
        select_lineage(issues, raw_table, "record_id", issue=F.col("issue_type")),
        *(
            select_lineage(
                release.read(table),
                F.lit(entity.raw.name),
                id_column,
                published=F.lit(True),
            )
            for entity, (table, id_column) in _TARGET_TABLES.items()
        ),
    ]
    # Exclude quarantined lines from the join to avoid skew: their null keys would all hash to one partition.
    joined = lines.filter(F.isnotnull("new_id")).join(
        new_ids.narrow(union_all(lineage)), ["target", "new_id"], "left"
    )
    outcome = F.when(F.max("new_id").isNull(), "QUARANTINED").when(
        F.max("published"), "PUBLISHED"
    )
    return (
        union_all([joined, lines.filter(F.isnull("new_id"))])
        .groupBy("line_id")
        .agg(
            F.max("new_id").alias("record_id"),
            outcome.otherwise("REJECTED").alias("outcome"),
            F.count("issue").alias("issue_count"),
            money(F.sum("collected"), digits=10).alias("collected"),
        )
    )


def text_lengths(
    outcome: RunOutcome, violations: Mapping[ViolatedConstraint, ViolationStats]
) -> DataFrame:
    """Report length violations, run status and published row count for each free-text column in the clean layer."""

    def build_report_row(table: Table, column: str) -> dict[str, Column]:
        stats = violations.get(
            ViolatedConstraint(table.full_name, column, "LENGTH"),
            ViolationStats(0, None, None, is_advisory=True),
        )
        return {
            "table_name": F.lit(table.name),
            "column_name": F.lit(column),
            "violations": F.lit(stats.violations).cast("long"),
            "first_record_id": F.lit(stats.first_id).cast("long"),
            "max_length": F.lit(stats.max_length).cast("int"),
            "status": F.col("status"),
            "published_rows": F.col(table.name),
        }

    tables = CUSTOMERS.clean, PLANS.clean
    bounded_fields = [
        (table, field) for table in tables for field in table.fields if field.max_length
    ]
    metrics = run_figures(
        {outcome.run.run_id: outcome.release}, [table.name for table in tables]
    )
    return metrics.select(
        explode_records(
            build_report_row(table, field.name)
            for table, field in bounded_fields
            if not field.allowed
        )
    )
