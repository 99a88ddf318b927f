"""Test physical plan properties that query results on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.model.crm import TRANSACTIONS
from tallyhouse.operators.merge import any_column_differs, merge, merge_changes
from tallyhouse.plans.replay import FIRST_CLOCK, SECOND_CLOCK
from tallyhouse.plans.runs import Run
from tallyhouse.sources.feed import Feed


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_run_window_predicate_is_pushed_down_to_scan(spark, sample, plan_of):
    incremental_df = (
        Feed(spark, sample)
        .records(TRANSACTIONS)
        .filter(Run(2, FIRST_CLOCK, SECOND_CLOCK).window)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ingested_at.*LessThanOrEqual\(ingested_at",
        plan_of(incremental_df),
    )


def test_reports_prune_unused_columns(spark, sample, plan_of):
    schemas = re.findall(
        r"ReadSchema: .*", plan_of(JOBS["payment_failure_rates"](spark, sample))
    )
    assert len(schemas) == 4
    assert not any(
        "ingested_at" in schema or "source_updated_at" in schema for schema in schemas
    )


@pytest.fixture
def plan_of_small_upsert(spark, data_root, capsys):
    def explain(upsert) -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "512k")
        feed = Feed(session, str(data_root / "sf0.1"))
        upsert(
            feed.records(TRANSACTIONS),
            feed.edits(TRANSACTIONS),
            ["tx_id"],
            any_column_differs(["amount"]),
        ).explain()
        return capsys.readouterr().out

    return explain


def get_shuffled_target_scan_columns(plan: str) -> list[str]:
    """Return the columns of each raw_transactions scan that feeds an exchange before any join filters its rows."""
    shuffled_scans = re.findall(
        r"Exchange .*\n(?:.*(?:Filter|Project) .*\n)*.*FileScan parquet (.*)", plan
    )
    return [scan.split()[0] for scan in shuffled_scans if "raw_transactions" in scan]


def test_merge_with_small_source_shuffles_only_target_keys(plan_of_small_upsert):
    shuffled_columns = get_shuffled_target_scan_columns(plan_of_small_upsert(merge))
    assert shuffled_columns and all(
        re.fullmatch(r"\[tx_id#\w+\]", columns) for columns in shuffled_columns
    )


def test_merge_changes_with_small_source_scans_target_once_without_shuffling_it(
    plan_of_small_upsert,
):
    plan = plan_of_small_upsert(merge_changes)
    assert plan.count("raw_transactions") == 1 and not get_shuffled_target_scan_columns(
        plan
    )


def test_top_customers_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(JOBS["top_customers_by_country"](spark, sample)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_active_subscriptions",
        "dq_issues_all",
        "fact_transaction",
        "overlapping_subscriptions",
        "run_window_volumes",
        "scd2_pin",
        "unpaid_billing_periods",
    ],
)
def test_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    as_if_large, sample, plan_of, name
):
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython",
        plan_of(JOBS[name](as_if_large, sample)),
    )
