"""Cross-check every job that has an equivalent SQL query against DuckDB's result for that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.crosscheck import has_sql, render_sql
from tests.support import assert_matches_sql, connect_duckdb, has_initial_load_sql

JOBS_WITH_SQL = sorted(name for name in JOBS if has_sql(name))
INITIAL_LOAD_JOBS = [name for name in JOBS_WITH_SQL if has_initial_load_sql(name)]
AFFECTED_BY_BACKDATING = [
    "dim_customer_history",
    "dim_customer_scd2",
    "dq_resolved_issues",
    "report_run_summary",
    "scd2_backdated_changes",
    "scd2_pin",
    "verify_fact_load",
]
CASES = [
    *(("messy", name) for name in JOBS_WITH_SQL),
    *(("backdated", name) for name in AFFECTED_BY_BACKDATING),
    *(
        (export, name)
        for export in ("sample", "empty")
        for name in [*INITIAL_LOAD_JOBS, "etl_incremental_run"]
    ),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future for each selected case. Cases run in a thread pool because jobs this small mostly wait."""

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(JOBS[name](spark, folder), name, folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["export"], case["name"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["export"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_repair_run_recovers_exactly_the_subscriptions_rejected_for_late_parents(
    spark, messy
):
    reject_counts_sql = f"SELECT table_name, count(*) FROM ({render_sql('late_parent_losses')}) GROUP BY table_name"
    reject_counts = dict(connect_duckdb(messy).sql(reject_counts_sql).fetchall())
    # The repair run also loads its own incremental window, like any third run.
    third_run_sql = f"SELECT table_name, inserted_rows FROM ({render_sql('etl_rerun_no_new_data')}) WHERE run_id = 3"
    incremental_counts = dict(connect_duckdb(messy).sql(third_run_sql).fetchall())

    report = {
        row.table_name: row
        for row in JOBS["etl_retry_late_children"](spark, messy).collect()
    }
    assert (
        report["clean_subscriptions"].inserted_rows
        == incremental_counts["clean_subscriptions"]
        + reject_counts["raw_subscriptions"]
    )
    # Payments of the recovered subscriptions are inserted in addition to payments that were late-parent rejects themselves.
    assert (
        report["clean_transactions"].inserted_rows
        >= incremental_counts["clean_transactions"] + reject_counts["raw_transactions"]
    )
    changed_counts = {
        name: row.changed_rows for name, row in report.items() if row.changed_rows
    }
    assert changed_counts == {
        "fact_subscription": len(
            connect_duckdb(messy).sql(render_sql("facts_changed_by_repair")).fetchall()
        )
    }


def test_exports_cover_completed_and_rejected_incremental_runs(messy, backdated):
    status_sql = f"SELECT run_status FROM ({render_sql('report_run_summary')})"
    assert connect_duckdb(messy).sql(status_sql).fetchall() == [("COMPLETED",)]
    assert connect_duckdb(backdated).sql(status_sql).fetchall() == [("RUNNING",)]
