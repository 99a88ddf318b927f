"""Data quality rules for the CRM tables and post-load validation checks.

Keep issue messages stable: users search the log for them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.crm import (
    CUSTOMERS,
    ENTITIES,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
    EntityReader,
)
from tallyhouse.model.policy import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    PAYMENT_STATUSES,
    PLAN_CATEGORIES,
    PLAN_TYPES,
)
from tallyhouse.model.table import Table
from tallyhouse.model.tables import FACT_SUBSCRIPTION, FACT_TRANSACTION
from tallyhouse.operators import rules
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.rules import ParentReference, Rule, RuleSet, format_detail
from tallyhouse.operators.skew import HotKeys


def raw_issues(
    entity: Entity, raw: EntityReader, hot_customer_keys: HotKeys | None = None
) -> DataFrame:
    """Return the issues in an entity's raw records. Parent lookups use all raw rows, including invalid ones."""
    rule_set = _CHECKS[entity](raw)
    parents = [
        replace(ref, hot=hot_customer_keys) if ref.column == CUSTOMERS.id else ref
        for ref in rule_set.parents
    ]
    return rules.find_issues(raw(entity), entity.id, replace(rule_set, parents=parents))


def with_issue_count(entity: Entity, raw: EntityReader) -> DataFrame:
    """Add `issue_count` and `is_duplicate` to an entity's raw records."""
    return rules.with_issue_count(raw(entity), entity.id, _CHECKS[entity](raw))


def raw_findings(
    raw: EntityReader, hot_customer_keys: HotKeys | None = None
) -> DataFrame:
    """Return the issues in all four raw tables, tagged with `table_name`."""
    return union_all(
        raw_issues(entity, raw, hot_customer_keys).select(
            F.lit(entity.raw.full_name).alias("table_name"), "*"
        )
        for entity in ENTITIES
    )


def fact_findings(
    subscriptions: DataFrame,
    transactions: DataFrame,
    subscription_facts: DataFrame,
    transaction_facts: DataFrame,
) -> DataFrame:
    """Find clean rows missing from the fact tables and subscription facts with an inconsistent `is_active` flag."""
    loaded_sub_ids_df = subscription_facts.select(
        F.col("sub_id").alias("source_sub_id")
    )
    loaded_tx_ids_df = transaction_facts.select(F.col("tx_id").alias("source_tx_id"))
    sub_detail = format_detail(
        "source_customer_id = ",
        F.col("source_customer_id"),
        ", start_date = ",
        F.col("start_date"),
    )
    end_date_key = F.coalesce(F.col("end_date_key").cast("string"), F.lit("NULL"))
    finding_dfs = [
        _to_findings(
            KeySet.of(loaded_sub_ids_df, "source_sub_id").drop(subscriptions),
            FACT_SUBSCRIPTION,
            "source_sub_id",
            "MISSING_FK",
            format_detail(sub_detail, " has no matching fact_subscription row"),
        ),
        _to_findings(
            subscription_facts.filter(
                ~F.col("is_active").eqNullSafe(F.isnull("end_date_key"))
            ),
            FACT_SUBSCRIPTION,
            "sub_id",
            "DERIVED_VALUE_MISMATCH",
            format_detail(
                "is_active = ", F.col("is_active"), ", end_date_key = ", end_date_key
            ),
        ),
        _to_findings(
            KeySet.of(loaded_tx_ids_df, "source_tx_id").drop(transactions),
            FACT_TRANSACTION,
            "source_tx_id",
            "MISSING_FK",
            format_detail(
                "source_tx_id = ",
                F.col("source_tx_id"),
                " has no matching fact_transaction row",
            ),
        ),
    ]
    return union_all(finding_dfs)


def _customer_checks(raw: EntityReader) -> RuleSet:
    return RuleSet(
        rules=[
            rules.not_null(*CUSTOMERS.value_columns),
            _calendar_range_rule("signup_date"),
        ],
        natural_key=CUSTOMERS.natural_key(),
    )


def _plan_checks(raw: EntityReader) -> RuleSet:
    return RuleSet(
        rules=[
            rules.not_null(*PLANS.value_columns),
            rules.one_of("category", PLAN_CATEGORIES),
            rules.one_of("plan_type", PLAN_TYPES),
            rules.combine_rules(
                rules.not_negative("base_price"), rules.positive("billing_cycle_months")
            ),
        ],
        natural_key=PLANS.natural_key(),
    )


def _subscription_checks(raw: EntityReader) -> RuleSet:
    zero_amount_detail = format_detail(
        "amount = 0 (zero-amount subscriptions are not allowed)"
    )
    return RuleSet(
        rules=[
            rules.not_null("customer_id", "plan_id", "start_date"),
            rules.not_before("end_date", "start_date"),
            rules.not_after("signup_date", "start_date", "DATE_LOGIC_ERROR_SIGNUP"),
            rules.combine_rules(
                _calendar_range_rule("start_date"), _calendar_range_rule("end_date")
            ),
            rules.not_negative("amount"),
            Rule(
                "NEGATIVE_NUMBER",
                F.col("amount") == 0,
                zero_amount_detail,
                reads=["amount"],
            ),
        ],
        natural_key=SUBSCRIPTIONS.natural_key(),
        parents=[
            _build_parent_reference(
                raw, CUSTOMERS, "signup_date", detail_key="customer_id"
            ),
            _build_parent_reference(raw, PLANS, detail_key="plan_id"),
        ],
    )


def _transaction_checks(raw: EntityReader) -> RuleSet:
    return RuleSet(
        rules=[
            rules.not_null("amount"),
            rules.not_null("sub_id", "tx_date", "status"),
            rules.one_of("status", PAYMENT_STATUSES),
            _calendar_range_rule("tx_date"),
            rules.not_negative("amount"),
            rules.not_after("tx_date", "end_date"),
            rules.not_before("tx_date", "start_date"),
        ],
        natural_key=TRANSACTIONS.natural_key(),
        parents=[_build_parent_reference(raw, SUBSCRIPTIONS, "start_date", "end_date")],
    )


_CHECKS = {
    CUSTOMERS: _customer_checks,
    PLANS: _plan_checks,
    SUBSCRIPTIONS: _subscription_checks,
    TRANSACTIONS: _transaction_checks,
}


def _calendar_range_rule(column: str) -> Rule:
    return rules.in_range(column, CALENDAR_START_DATE, CALENDAR_END_DATE)


def _build_parent_reference(
    raw: EntityReader, entity: Entity, *attributes: str, detail_key: str = ""
) -> ParentReference:
    return ParentReference(
        entity.id, entity.raw.full_name, raw(entity), entity.id, attributes, detail_key
    )


def _to_findings(
    df: DataFrame, table: Table, id_column: str, issue_type: str, detail: Column
) -> DataFrame:
    return df.select(
        F.lit(table.full_name).alias("table_name"),
        F.col(id_column).alias("record_id"),
        F.lit(issue_type).alias("issue_type"),
        F.lit("").alias("detail_key"),
        detail.alias("detail"),
    )
