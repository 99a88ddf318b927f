"""Test the incremental load rules across four runs on a small hand-written dataset."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.audits import drift
from tallyhouse.audits.losses import silent_rejects
from tallyhouse.catalog import REPORTS
from tallyhouse.model import tables
from tallyhouse.model.crm import CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.policy import INITIAL_WATERMARK, OPEN_END_DATE
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.jobs import etl_retry_late_children
from tallyhouse.plans.replay import FIRST_CLOCK, SECOND_CLOCK, backfill, start_load
from tallyhouse.plans.runs import last_completed_run
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Warehouse
from tests.business import SAMPLE_EXPORT, EARLY, LATE
from tests.support import collect_sorted_rows, write_export

THIRD_CLOCK = SECOND_CLOCK + timedelta(days=1)


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("business"), SAMPLE_EXPORT)


@pytest.fixture(scope="module")
def releases(spark, export):
    warehouse = Warehouse.temporary(spark)
    feed = Feed(spark, export)
    results = backfill(warehouse, feed, [FIRST_CLOCK, SECOND_CLOCK, THIRD_CLOCK])
    results += backfill(
        warehouse, feed, [THIRD_CLOCK + timedelta(days=1)], retry_refused=True
    )
    return [result.release for result in results]


@pytest.fixture
def first(releases):
    return releases[0]


@pytest.fixture
def second(releases):
    return releases[1]


def select_rows(release, table, condition: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(release.read(table).filter(condition), *columns)


def get_dq_issues(release, table, record_id: int) -> list[tuple]:
    condition = f"table_name = '{table.full_name}' AND record_id = {record_id}"
    return select_rows(release, tables.DQ_LOG, condition, "issue_type", "detail")


def test_mart_after_first_run(first):
    assert collect_sorted_rows(first.read(tables.SALES_MART)) == [
        ("2025-01", "Enterprise", "Norland", 1, 1, 1, 100, 120),
        ("2025-01", "Starter", "Norland", 1, 1, 0, 10, 12),
        ("2025-02", "Starter", "Norland", 1, 0, 1, 10, 0),
    ]


def test_category_change_restates_history_but_country_change_does_not(second):
    assert collect_sorted_rows(second.read(tables.SALES_MART)) == [
        ("2025-01", "Professional", "Norland", 2, 2, 1, 110, 144),
        ("2025-02", "Professional", "Norland", 1, 0, 1, 10, 0),
        ("2026-02", "Enterprise", "Southland", 1, 1, 0, 100, 120),
    ]


def test_each_run_starts_at_previous_watermark(second):
    columns = ["run_id", "status", "watermark_lower_bound", "watermark_upper_bound"]
    assert select_rows(second, tables.ETL_RUNS, "ended_at > started_at", *columns) == [
        (1, "COMPLETED", INITIAL_WATERMARK, FIRST_CLOCK),
        (2, "COMPLETED", FIRST_CLOCK, SECOND_CLOCK),
    ]


def test_watermark_upper_bound_is_inclusive(first):
    assert select_rows(
        first, tables.CLEAN_CUSTOMERS, "source_customer_id = 8", "created_at"
    ) == [(FIRST_CLOCK,)]


def test_cross_batch_duplicates_are_loaded_except_for_plans(second):
    assert collect_sorted_rows(
        drift.cross_batch_duplicates(second), "table_name", "record_id", "duplicate_of"
    ) == [
        ("clean_customers", 6, 5),
        ("clean_transactions", 103, 100),
    ]
    assert get_dq_issues(second, PLANS.raw, 6) == [
        ("DUPLICATE", "duplicate of plan_id = 2")
    ]


def test_duplicate_of_invalid_row_is_logged_and_loaded(first):
    assert get_dq_issues(first, CUSTOMERS.raw, 5) == [
        ("DUPLICATE", "duplicate of customer_id = 4")
    ]
    assert select_rows(
        first,
        tables.CLEAN_CUSTOMERS,
        "source_customer_id IN (4, 5)",
        "source_customer_id",
    ) == [(5,)]


def test_late_arriving_parent_resolves_issue_but_does_not_load_child(second):
    issues = select_rows(
        second,
        tables.DQ_LOG,
        "record_id = 12",
        "issue_type",
        "run_id",
        "last_seen_run_id",
    )
    assert issues == [("MISSING_FK", 1, 1)]
    assert collect_sorted_rows(
        drift.late_parent_losses(second, FIRST_CLOCK), "record_id", "parent_id"
    ) == [(12, 7)]


def test_retry_run_loads_rejected_subscription_and_its_payments(releases):
    before, after = (
        set(collect_sorted_rows(release.read(tables.SALES_MART)))
        for release in releases[2:]
    )
    assert after == before | {("2025-03", "Enterprise", "Norland", 1, 1, 1, 100, 120)}
    assert drift.late_parent_losses(releases[3], THIRD_CLOCK).isEmpty()


def test_retry_job_reports_only_recovered_rows(spark, export):
    report_df = etl_retry_late_children(spark, export).filter(
        "inserted_rows + changed_rows > 0"
    )
    assert collect_sorted_rows(
        report_df, "table_name", "inserted_rows", "changed_rows"
    ) == [
        ("clean_subscriptions", 1, 0),
        ("clean_transactions", 1, 0),
        ("fact_subscription", 1, 0),
        ("fact_transaction", 1, 0),
    ]


def test_invalid_update_preserves_last_valid_values(second):
    assert select_rows(
        second, tables.CLEAN_CUSTOMERS, "source_customer_id = 8", "country"
    ) == [("Norland",)]
    assert get_dq_issues(second, CUSTOMERS.raw, 8) == [
        ("NULL_VALUE", "country IS NULL")
    ]


def test_silent_rejects_lists_rows_dropped_without_dq_issue(first):
    assert collect_sorted_rows(silent_rejects(first.raw), "record_id", "reason") == [
        (3, "ZERO_PRICE"),
        (15, "NULL_AMOUNT"),
        (106, "SUBSCRIPTION_REJECTED"),
    ]
    assert get_dq_issues(first, PLANS.raw, 4) == [
        ("NEGATIVE_NUMBER", "billing_cycle_months = 0")
    ]


def test_violations_of_same_type_log_one_issue(first):
    assert get_dq_issues(first, PLANS.raw, 5) == [
        ("INVALID_CATEGORY", "category = Platinum")
    ]
    assert get_dq_issues(first, TRANSACTIONS.raw, 109) == [
        ("NULL_VALUE", "amount IS NULL")
    ]


def test_case_change_is_applied_only_with_another_change(second):
    assert select_rows(
        second,
        tables.CLEAN_CUSTOMERS,
        "source_customer_id IN (2, 3)",
        "company_name",
        "updated_at",
    ) == [
        ("Birch Labs", FIRST_CLOCK),
        ("CEDAR CO", SECOND_CLOCK),
    ]


def test_current_scd2_version_ignores_untracked_changes(second):
    assert select_rows(
        second,
        tables.DIM_CUSTOMER,
        "source_customer_id = 3",
        "company_name",
        "signup_date",
    ) == [("Cedar Co", date(2024, 1, 1))]


def test_scd2_versions_start_at_signup_and_change_on_effective_date(second):
    columns = [
        "country",
        "valid_from",
        "valid_to",
        "is_current",
        "created_at",
        "updated_at",
    ]
    assert select_rows(
        second, tables.DIM_CUSTOMER, "source_customer_id = 1", *columns
    ) == [
        (
            "Norland",
            date(2024, 1, 1),
            date(2026, 1, 31),
            False,
            FIRST_CLOCK,
            SECOND_CLOCK,
        ),
        (
            "Southland",
            date(2026, 2, 1),
            OPEN_END_DATE,
            True,
            SECOND_CLOCK,
            SECOND_CLOCK,
        ),
    ]


def test_updates_between_runs_collapse_into_one_scd2_version(second):
    names = select_rows(
        second, tables.DIM_CUSTOMER, "source_customer_id = 9", "company_name"
    )
    assert names == [("Gorse",), ("Gorse & Sons",)]


def test_facts_reference_customer_version_as_of_start_date(second):
    versions_df = second.read(tables.DIM_CUSTOMER).select("customer_id", "country")
    for fact_table in (tables.FACT_SUBSCRIPTION, tables.FACT_TRANSACTION):
        countries = set(
            collect_sorted_rows(
                second.read(fact_table).join(versions_df, "customer_id"),
                "sub_id",
                "country",
            )
        )
        assert countries == {(10, "Norland"), (11, "Southland"), (14, "Norland")}


def test_missing_customer_version_is_logged_for_subscription_and_payments(second):
    assert get_dq_issues(second, tables.FACT_SUBSCRIPTION, 13) == [
        (
            "MISSING_FK",
            "source_customer_id = 3, start_date = 2023-06-01 has no matching fact_subscription row",
        )
    ]
    assert get_dq_issues(second, tables.FACT_TRANSACTION, 107) == [
        ("MISSING_FK", "source_tx_id = 107 has no matching fact_transaction row")
    ]


def test_refunds_are_counted_but_not_subtracted(first):
    measure_columns = tables.FACT_SUBSCRIPTION.columns[-4:]
    assert select_rows(
        first, tables.FACT_SUBSCRIPTION, "sub_id = 10", *measure_columns
    ) == [(1, 1, 1, 12)]


def test_payments_after_cutoff_are_in_fact_table_but_not_mart(second):
    assert select_rows(
        second, tables.FACT_SUBSCRIPTION, "sub_id = 11", "sum_successful_payments"
    ) == [(240,)]
    assert select_rows(
        second, tables.SALES_MART, "country = 'Southland'", "total_collected"
    ) == [(120,)]


def test_subscription_plan_change_updates_only_its_existing_payments(second):
    updated_rows = select_rows(
        second,
        tables.FACT_TRANSACTION,
        "updated_at > created_at",
        "tx_id",
        "source_plan_id",
    )
    assert updated_rows == [(108, 1)]


def test_unresolved_issue_keeps_first_detection_run_and_timestamp(releases):
    issues = select_rows(
        releases[2],
        tables.DQ_LOG,
        "record_id = 109",
        "run_id",
        "last_seen_run_id",
        "detected_at",
    )
    assert issues == [(1, 3, datetime(2026, 1, 1))]


@pytest.mark.parametrize(
    "table", [table for table in tables.LOADED_TABLES if table.surrogate], ids=repr
)
def test_surrogate_keys_are_stable_across_runs(releases, table):
    before, after = (
        collect_sorted_rows(releases[run].read(table), table.surrogate, *table.key)
        for run in (0, 3)
    )
    assert before and set(before) <= set(after)
    assert len({surrogate_key for surrogate_key, *_ in after}) == len(after)


@pytest.mark.parametrize(
    "table", [*tables.CLEAN_TABLES, *tables.STAR_TABLES, tables.SALES_MART], ids=repr
)
def test_run_without_new_rows_leaves_data_unchanged(releases, table):
    assert collect_sorted_rows(releases[2].read(table)) == collect_sorted_rows(
        releases[1].read(table)
    )


def test_run_without_new_rows_writes_only_logs_and_mart(releases):
    written_tables = {
        name
        for name, folders in releases[2].folders.items()
        if folders != releases[1].folders[name]
    }
    assert written_tables == {
        table.full_name for table in (tables.DQ_LOG, tables.ETL_RUNS, tables.SALES_MART)
    }


def test_reassigned_payment_refreshes_only_old_and_new_subscription_facts(
    spark, warehouse, tmp_path
):
    rows = {table: SAMPLE_EXPORT[table] for table in (CUSTOMERS.export, PLANS.export)}
    rows[SUBSCRIPTIONS.export] = [
        (n, n, 1, "2025-01-01", None, 10, EARLY, EARLY) for n in (1, 2, 3)
    ]
    rows[TRANSACTIONS.export] = [(7, 1, "2025-01-01", "Success", 12, EARLY)]
    rows[TRANSACTIONS.changes] = [(1, 7, 2, "2025-01-01", "Success", 12, LATE)]
    feed = Feed(spark, write_export(tmp_path / "export", rows))
    fact_table = tables.FACT_SUBSCRIPTION
    backfill(warehouse, feed, [FIRST_CLOCK], [fact_table])
    load = start_load(warehouse, feed, SECOND_CLOCK, [fact_table])
    load.build([fact_table])
    assert collect_sorted_rows(
        load.draft.changes(fact_table), "sub_id", "sum_successful_payments"
    ) == [(1, 0), (2, 12)]


def test_stored_clean_layer_matches_recomputed_payments(first):
    columns = [
        "tx_id",
        "sub_id",
        "customer_id",
        "country",
        "category",
        "amount",
        "subscription_amount",
    ]
    stored = CleanLayer.from_release(first)
    computed = CleanLayer.from_raw(first.raw)
    assert (
        collect_sorted_rows(stored.payments, *columns)
        == collect_sorted_rows(computed.payments, *columns)
        != []
    )


def test_audits_on_stored_tables_use_last_run_window(second):
    run = last_completed_run(second)
    assert collect_sorted_rows(
        REPORTS["late_parent_losses"](second, run), "record_id"
    ) == [(12,)]
    resolved_df = REPORTS["dq_resolved_issues"](second, run)
    assert collect_sorted_rows(resolved_df, "record_id", "was_edited", "is_loaded") == [
        (12, False, False)
    ]
