"""Tests for warehouse state after a run is interrupted, is rejected, or encounters invalid data."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tallyhouse.model import tables
from tallyhouse.model.crm import CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.operators.constraints import ViolatedConstraint, ConstraintViolation
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.plans.jobs import fact_subscription
from tallyhouse.plans.replay import backfill, finish_load, start_load
from tallyhouse.plans.runs import import_run_log
from tallyhouse.quality.checks import fact_findings
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import ConcurrentWriteError, IncompatibleLoadError
from tests.business import SAMPLE_EXPORT
from tests.support import make_df, collect_sorted_rows, write_export

JANUARY, FEBRUARY, MARCH = (datetime(2026, month, 28) for month in (1, 2, 3))
CUSTOMER_TABLES = [tables.DIM_CUSTOMER]
CUSTOMER = (
    1,
    "Alder Mills",
    "Norland",
    "Retail",
    "2025-01-01",
    "2025-01-01",
    "2026-01-01",
)


def make_feed_with_country_changes(
    spark, folder, *change_dates: tuple[str, str]
) -> Feed:
    """Build a feed with one customer and a country change for each (effective date, ingestion date) pair."""
    changes = [
        (n, 1, "Alder Mills", "Southland", "Retail", "2025-01-01", *dates)
        for n, dates in enumerate(change_dates)
    ]
    return Feed(
        spark,
        write_export(
            folder / "export",
            {CUSTOMERS.export: [CUSTOMER], CUSTOMERS.changes: changes},
        ),
    )


def test_backdated_change_fails_run_until_corrected(spark, warehouse, tmp_path):
    feed = make_feed_with_country_changes(
        spark, tmp_path, ("2025-01-01", "2026-02-01"), ("2026-03-01", "2026-03-01")
    )
    _, failed, recovered = backfill(
        warehouse, feed, [JANUARY, FEBRUARY, MARCH], CUSTOMER_TABLES
    )

    assert failed.violation.counts == {
        ViolatedConstraint("dimensional.dim_customer", "valid_to", "RANGE"): 1
    }
    assert collect_sorted_rows(
        failed.release.read(tables.CLEAN_CUSTOMERS), "country"
    ) == [("Norland",)]
    assert recovered.run.lower == JANUARY
    assert collect_sorted_rows(warehouse.read(tables.DIM_CUSTOMER), "valid_from") == [
        (date(2025, 1, 1),),
        (date(2026, 3, 1),),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.ETL_RUNS).filter(F.isnull("ended_at")), "run_id", "status"
    ) == [(2, "RUNNING")]


def test_interrupted_backfill_stays_unpublished_and_resumes_after_last_completed_run(
    spark, warehouse, tmp_path
):
    feed = make_feed_with_country_changes(spark, tmp_path, ("2026-02-01", "2026-02-01"))
    backfill(warehouse, feed, [JANUARY], CUSTOMER_TABLES)
    start_load(warehouse, feed, FEBRUARY, CUSTOMER_TABLES).build(CUSTOMER_TABLES)
    assert collect_sorted_rows(warehouse.read(tables.DIM_CUSTOMER), "country") == [
        ("Norland",)
    ]

    [resumed] = backfill(warehouse, feed, [JANUARY, FEBRUARY], CUSTOMER_TABLES)
    assert (resumed.run.run_id, resumed.run.lower) == (3, JANUARY)
    assert collect_sorted_rows(warehouse.read(tables.DIM_CUSTOMER), "country") == [
        ("Norland",),
        ("Southland",),
    ]


def test_only_latest_concurrent_run_publishes(spark, warehouse, tmp_path):
    feed = make_feed_with_country_changes(spark, tmp_path)
    earlier_load, later_load = (
        start_load(warehouse, feed, JANUARY, CUSTOMER_TABLES) for _ in range(2)
    )
    with pytest.raises(ConcurrentWriteError):
        finish_load(earlier_load, CUSTOMER_TABLES)
    assert finish_load(later_load, CUSTOMER_TABLES).completed


def test_run_with_different_target_tables_is_rejected(spark, warehouse, tmp_path):
    feed = make_feed_with_country_changes(spark, tmp_path)
    backfill(warehouse, feed, [JANUARY], CUSTOMER_TABLES)
    with pytest.raises(IncompatibleLoadError, match="clean_transactions"):
        backfill(warehouse, feed, [FEBRUARY], [tables.CLEAN_TRANSACTIONS])
    with pytest.raises(IncompatibleLoadError, match="dim_customer"):
        finish_load(
            start_load(warehouse, feed, FEBRUARY, CUSTOMER_TABLES),
            [tables.CLEAN_CUSTOMERS],
        )
    assert collect_sorted_rows(warehouse.read(tables.ETL_RUNS), "run_id", "status") == [
        (1, "COMPLETED"),
        (2, "RUNNING"),
    ]


def test_length_violation_fails_in_strict_mode_and_warns_otherwise(
    spark, warehouse, tmp_path, caplog
):
    feed = Feed(
        spark,
        write_export(
            tmp_path / "export", {CUSTOMERS.export: [(1, "x" * 400, *CUSTOMER[2:])]}
        ),
    )
    [failed] = backfill(warehouse, feed, [JANUARY], CUSTOMER_TABLES, strict=True)
    assert failed.violation.counts == {
        ViolatedConstraint("clean.clean_customers", "company_name", "LENGTH"): 1
    }

    caplog.clear()
    backfill(warehouse, feed, [JANUARY], CUSTOMER_TABLES)
    assert "LENGTH on clean.clean_customers(company_name)" in caplog.text
    assert collect_sorted_rows(warehouse.read(tables.DIM_CUSTOMER), "company_name") == [
        ("x" * 400,)
    ]


def test_unknown_run_status_fails_import_only_in_strict_mode(spark, warehouse, caplog):
    run_log_df = make_df(
        spark,
        tables.ETL_RUNS.schema,
        [(1, JANUARY, None, "DONE", "2026-01-28", None, None)],
    )
    with pytest.raises(ConstraintViolation, match=r"DOMAIN on etl.etl_runs\(status\)"):
        import_run_log(warehouse, run_log_df, strict=True)
    assert warehouse.release().number == 0

    caplog.clear()
    assert (
        collect_sorted_rows(import_run_log(warehouse, run_log_df).read(tables.ETL_RUNS))
        == collect_sorted_rows(run_log_df)
        and "DOMAIN" in caplog.text
    )
    with pytest.raises(IncompatibleLoadError):
        import_run_log(warehouse, run_log_df)


def test_subscription_matching_overlapping_customer_versions_fails_run(
    spark, warehouse, tmp_path
):
    feed = Feed(spark, write_export(tmp_path / "export", SAMPLE_EXPORT))
    day = "2025-01-01"
    overlapping_version = (
        1,
        1,
        "Alder Mills",
        "Eastland",
        "Retail",
        day,
        day,
        day,
        "2025-12-31",
        False,
        day,
        day,
    )
    warehouse.replace(
        tables.DIM_CUSTOMER,
        make_df(spark, tables.DIM_CUSTOMER.schema, [overlapping_version]),
    )

    load = start_load(warehouse, feed, JANUARY)
    with pytest.raises(
        ConstraintViolation, match=r"UNIQUE on dimensional.fact_subscription\(sub_id\)"
    ):
        load.build([tables.FACT_SUBSCRIPTION])
    with pytest.raises(RuntimeError, match="not been built"):
        load.publish()


def test_payment_total_overflow_raises_instead_of_returning_null(spark, tmp_path):
    timestamp = "2026-01-01"
    start_ordinal = date(2025, 1, 1).toordinal()
    rows_by_table = {
        CUSTOMERS.export: [CUSTOMER],
        PLANS.export: [(1, "Solo", "Monthly", 1, "Starter", 10, timestamp, timestamp)],
        SUBSCRIPTIONS.export: [(1, 1, 1, "2025-01-01", None, 10, timestamp, timestamp)],
        TRANSACTIONS.export: [
            (
                n,
                1,
                date.fromordinal(start_ordinal + n),
                "Success",
                99_999_999,
                timestamp,
            )
            for n in range(101)
        ],
    }
    with pytest.raises(ArithmeticException):
        fact_subscription(spark, write_export(tmp_path, rows_by_table)).collect()


def test_detects_mismatch_between_is_active_and_end_date(spark):
    facts = [
        (1, True, None),
        (2, False, 20250131),
        (3, True, 20250131),
        (4, False, None),
    ]
    findings_df = fact_findings(
        create_empty_df(spark, tables.CLEAN_SUBSCRIPTIONS.schema),
        create_empty_df(spark, tables.CLEAN_TRANSACTIONS.schema),
        make_df(spark, "sub_id long, is_active boolean, end_date_key int", facts),
        create_empty_df(spark, tables.FACT_TRANSACTION.schema),
    )
    assert collect_sorted_rows(findings_df, "record_id", "issue_type", "detail") == [
        (3, "DERIVED_VALUE_MISMATCH", "is_active = true, end_date_key = 20250131"),
        (4, "DERIVED_VALUE_MISMATCH", "is_active = false, end_date_key = NULL"),
    ]
