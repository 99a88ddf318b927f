"""Test jobs on small synthetic edge-case datasets against manually calculated expected results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.model.crm import (
    CRM_BATCH_LINES,
    CUSTOMERS,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from tallyhouse.model.tables import ETL_RUNS
from tallyhouse.quality.orders import ORDER_LINES, ORDERS
from tests.business import SAMPLE_EXPORT, EARLY, LATE
from tests.support import assert_same_rows, write_export


def build_sales_tables(subscriptions: list[tuple], payments: list[tuple] = ()) -> dict:
    customers = [
        (1, "Ash", "Norland"),
        (2, "Beech", "Norland"),
        (3, "Cork", "Southland"),
    ]
    plans = [
        (1, "Solo", "Monthly", 1, "Starter", 10),
        (2, "Team", "Annual", 12, "Enterprise", 120),
    ]
    return {
        CUSTOMERS.export: [
            (*row, "Retail", "2024-01-01", "2024-01-01", "2024-01-01")
            for row in customers
        ],
        PLANS.export: [(*row, EARLY, EARLY) for row in plans],
        SUBSCRIPTIONS.export: [(*row, EARLY, EARLY) for row in subscriptions],
        TRANSACTIONS.export: [(*row, EARLY) for row in payments],
    }


def build_run_log(*runs: tuple) -> dict:
    return {
        ETL_RUNS: [
            (n, EARLY, None, status, EARLY, *window)
            for n, (status, *window) in enumerate(runs, start=1)
        ]
    }


# Subscription 2 starts 31 days after 1 ends, 4 starts 32 days after 3 ends, and 6 starts on the end date of 5.
RENEWALS = build_sales_tables(
    [
        (1, 1, 1, "2025-01-01", "2025-01-31", 10),
        (2, 1, 2, "2025-03-03", "2025-03-31", 100),
        (3, 1, 2, "2025-04-01", "2025-04-30", 120),
        (4, 1, 1, "2025-06-01", None, 10),
        (5, 2, 1, "2025-04-15", "2025-05-10", 8),
        (6, 2, 1, "2025-05-10", None, 4),
    ]
)
# Subscription 1 is billed at month end. Its two failed payments are followed by a success after 30 and 31 days.
PAYMENTS = build_sales_tables(
    [(1, 1, 1, "2026-01-31", None, 10), (2, 2, 2, "2026-01-01", None, 120)],
    [
        (1, 1, "2026-01-31", "Failed", 0),
        (2, 1, "2026-03-02", "Success", 10),
        (3, 1, "2026-03-31", "Failed", 0),
        (4, 1, "2026-05-01", "Success", 100),
        (5, 1, "2026-05-02", "Refunded", 40),
        (6, 1, "2026-05-03", "Refunded", 60),
        (7, 1, "2026-05-04", "Refunded", 1),
        (8, 2, "2026-03-01", "Refunded", 5),
        (9, 2, "2026-05-01", "Success", 110),
    ],
)
YEAR_OVER_YEAR_SALES = build_sales_tables(
    [
        (1, 1, 1, "2024-01-01", "2024-01-31", 10),
        (2, 1, 1, "2025-01-01", "2025-01-31", 15),
        (3, 2, 1, "2024-01-01", "2024-01-31", 30),
    ]
)
ORPHAN_RECORDS = build_sales_tables(
    [
        (1, 9, 1, None, None, 5),
        (2, 9, None, None, None, -7),
        (3, None, 0, None, None, None),
    ],
    [(1, 3, None, None, 1), (2, 4, None, None, 2)],
)
BACKDATED_CHANGES = build_sales_tables([]) | {
    CUSTOMERS.changes: [
        (1, 1, "Ash", "Southland", "Retail", "2024-01-01", "2025-03-10", "2025-03-10"),
        (2, 1, "Ash", "Eastland", "Retail", "2024-01-01", "2025-03-01", "2025-04-01"),
    ]
}
RUNS = [
    ("COMPLETED", "1900-01-01", EARLY),
    ("RUNNING", EARLY, "2026-01-01"),
    ("COMPLETED", EARLY, "2026-02-01"),
    ("FAILED", "2026-02-01", LATE),
]
ANOMALOUS_RUNS = [
    ("COMPLETED", "2026-02-02", LATE),
    ("COMPLETED", "2026-02-15", "2026-04-01"),
    ("COMPLETED", None, "2026-05-01"),
    ("completed", "2026-05-01", "2026-06-01"),
    ("RUNNING", None, None),
]
RAW_BATCH_LINES = [
    ("raw_customers", ["Alder Mills", "Norland", "Retail", "2024-01-01"]),
    ("raw_plans", ["solo", "Monthly", "1", "Starter", "5"]),
    ("raw_subscriptions", ["10", "1", "2026-01-01", None, "10"]),
    ("raw_transactions", ["16", "2026-02-28", "Success", "12"]),
    ("raw_transactions", ["16", "2026-02-28", "Success", "12"]),
    ("raw_transactions", ["16", "2026-03-01", "Success", "12"]),
    ("raw_customers", ["é" * 101, "é" * 100, "Retail", "2024-01-01"]),
    ("raw_customers", ["x" * 400, "Norland", None, "2024-01-01"]),
]
BUSINESS_WITH_BATCH_LINES = SAMPLE_EXPORT | {
    CRM_BATCH_LINES: [
        (n, *line, LATE) for n, line in enumerate(RAW_BATCH_LINES, start=1)
    ]
}
ORDER_TABLES = {
    ORDERS: [(1, "2000-01-10 12:00")],
    ORDER_LINES: [
        *[(1, 1, 0.0, "A", "2000-01-10")] * 2,
        (1, 2, -1.0, "a", "2000-01-09"),
        (2, None, 1.0, "N", "2006-01-01"),
    ],
}

# Maps each job name to (input tables, SQL filter applied to the output, expected rows).
EXAMPLES = {
    "subscription_renewal_chains": (
        RENEWALS,
        "true",
        [
            (1, None, 1, 0, "2025-01-01", 3),
            (2, 1, 1, 1, "2025-01-01", 3),
            (3, 2, 1, 2, "2025-01-01", 3),
            (4, None, 4, 0, "2025-06-01", 1),
            (5, None, 5, 0, "2025-04-15", 1),
            (6, None, 6, 0, "2025-05-10", 1),
        ],
    ),
    "plan_migrations": (
        RENEWALS,
        "true",
        [
            (2025, "Starter", "Enterprise", "UPGRADE", 1, 0, -1.67),
            (2025, "Enterprise", "Enterprise", "SAME", 1, 1, 1.67),
        ],
    ),
    "recurring_revenue_movements": (
        RENEWALS,
        "true",
        [
            ("2025-01", 0, 10, 0, 0, 0, 0, 10),
            ("2025-02", 10, 0, 0, 0, 0, 10, 0),
            ("2025-03", 0, 0, 8.33, 0, 0, 0, 8.33),
            ("2025-04", 8.33, 8, 0, 1.67, 0, 0, 18),
            ("2025-05", 18, 0, 0, 4, 0, 10, 12),
            ("2025-06", 12, 0, 10, 0, 8, 0, 14),
        ],
    ),
    "cohort_retention": (
        RENEWALS,
        "true",
        [
            *(
                ("2025-01", month, 1, active, active)
                for month, active in enumerate([1, 0, 1, 1, 0, 1])
            ),
            *(("2025-04", month, 1, 1, 1) for month in range(3)),
        ],
    ),
    "churn_rate_monthly": (
        RENEWALS,
        "plan_category = 'Starter'",
        [
            ("2025-01", "Starter", "Monthly", 0, 1, 1, 0, None),
            ("2025-04", "Starter", "Monthly", 0, 1, 0, 1, None),
            ("2025-05", "Starter", "Monthly", 1, 1, 1, 1, 1),
            ("2025-06", "Starter", "Monthly", 1, 1, 0, 2, 0),
        ],
    ),
    "daily_active_subscriptions": (
        RENEWALS,
        "full_date IN ('2025-05-10', '2025-05-11', '2025-06-02')",
        [
            ("2025-05-10", "Enterprise", 0, 0, 0, 0),
            ("2025-05-10", "Starter", 2, 1, 1, 12),
            ("2025-05-11", "Enterprise", 0, 0, 0, 0),
            ("2025-05-11", "Starter", 1, 0, 0, 4),
        ],
    ),
    "overlapping_subscriptions": (
        RENEWALS,
        "true",
        [(6, 2, 1, "2025-05-10", 1, "2025-05-10")],
    ),
    "plan_price_realisation": (
        RENEWALS,
        "true",
        [
            (1, "Starter", 10, 4, 2, 2, 32, 0.8, 8),
            (2, "Enterprise", 120, 2, 1, 1, 220, 220 / 240, 100),
        ],
    ),
    "subscription_survival": (
        RENEWALS,
        "true",
        [
            ("Enterprise", "Annual", 0, 2, 2, 0),
            ("Starter", "Monthly", 0, 4, 2, 0.5),
            ("Starter", "Monthly", 12, 2, 0, 0.5),
            ("Starter", "Monthly", 13, 1, 0, 0.5),
        ],
    ),
    "net_revenue_retention": (
        YEAR_OVER_YEAR_SALES,
        "true",
        [("2025-01", 40, 15, 10, 0.375, 0.25)],
    ),
    "failed_payment_recovery": (
        PAYMENTS,
        "true",
        [(1, 1, "2026-01-31", 2, 30, 10), (3, 1, "2026-03-31", *[None] * 3)],
    ),
    "unpaid_billing_periods": (
        PAYMENTS,
        "true",
        [
            (1, "2026-01-31", "2026-02-27", 10, 1, 150),
            (1, "2026-03-31", "2026-04-29", 10, 1, 91),
            (1, "2026-05-31", "2026-06-29", 10, 0, 30),
        ],
    ),
    "customer_lifetime_value": (
        PAYMENTS,
        "true",
        [
            (1, "Norland", 1, 1, "2026-01-31", 110, 101, 9, 2, "2026-05-01"),
            (2, "Norland", 1, 1, "2026-01-01", 110, 5, 105, 0, "2026-05-01"),
            (3, "Southland", 0, 0, None, 0, 0, 0, 0, None),
        ],
    ),
    "top_customers_by_country": (
        PAYMENTS,
        "true",
        [
            (2026, "Norland", 1, 1, "Ash", 110, 0.5),
            (2026, "Norland", 2, 2, "Beech", 110, 0.5),
        ],
    ),
    "sales_rollup": (
        PAYMENTS,
        "level_no < 3 OR (tx_quarter = 1 AND plan_category = 'Enterprise')",
        [
            (0, None, None, None, None, 220, 106, 114, 2),
            (1, 2026, None, None, None, 220, 106, 114, 2),
            (2, 2026, 1, None, None, 10, 5, 5, 1),
            (2, 2026, 2, None, None, 210, 101, 109, 2),
            (3, 2026, 1, "Enterprise", None, 0, 5, -5, 0),
            (4, 2026, 1, "Enterprise", "Norland", 0, 5, -5, 0),
        ],
    ),
    "payment_failure_rates": (
        PAYMENTS,
        "true",
        [
            ("2026-01", "Norland", "Monthly", 0, 1, 0, 1, None),
            ("2026-03", "Norland", "Annual", 0, 0, 1, None, None),
            ("2026-03", "Norland", "Monthly", 1, 1, 0, 0.5, 0),
            ("2026-05", "Norland", "Annual", 1, 0, 0, 0, 0),
            ("2026-05", "Norland", "Monthly", 1, 0, 3, 0, 1.01),
        ],
    ),
    "daily_collections": (
        PAYMENTS,
        "date_key = 20260501",
        [
            (
                20260501,
                "2026-05-01",
                2026,
                2,
                5,
                "May",
                1,
                5,
                "Friday",
                False,
                18,
                2,
                210,
                0,
            )
        ],
    ),
    "revenue_recognition": (
        PAYMENTS,
        "plan_category = 'Enterprise'",
        [
            ("2026-05", "Enterprise", 110, 9.24, 100.76),
            ("2026-06", "Enterprise", 0, 9.16, 91.6),
        ],
    ),
    "refund_matching": (
        PAYMENTS,
        "true",
        [
            (5, 1, "2026-05-02", 40, 4, 100, 1, "PARTIAL"),
            (6, 1, "2026-05-03", 60, 4, 100, 2, "FULL"),
            (7, 1, "2026-05-04", 1, 4, 100, 3, "EXCESS"),
            (8, 2, "2026-03-01", 5, None, None, None, "UNMATCHED"),
        ],
    ),
    "payment_amount_outliers": (PAYMENTS, "true", [(4, 1, "2026-05-01", 100, 10, 10)]),
    "dim_customer_history": (
        BACKDATED_CHANGES,
        "customer_id = 1",
        [
            (1, 1, "Ash", "Norland", "Retail", "2024-01-01", "2025-02-28", False),
            (1, 2, "Ash", "Eastland", "Retail", "2025-03-01", "2025-03-09", False),
            (1, 3, "Ash", "Southland", "Retail", "2025-03-10", "9999-12-31", True),
        ],
    ),
    "scd2_backdated_changes": (
        BACKDATED_CHANGES,
        "true",
        [(1, 2, "2025-03-01", "2025-03-10", 9)],
    ),
    "scd2_pin": (
        SAMPLE_EXPORT,
        "sub_id IN (10, 11, 13)",
        [
            (10, 1, "Norland", "Retail", "Southland", True),
            (11, 2, "Southland", "Retail", "Southland", False),
            (13, None, None, None, "Norland", None),
        ],
    ),
    "payment_reconciliation": (
        SAMPLE_EXPORT,
        "true",
        [
            ("2023-06", "SILENT", 1, 120),
            ("2025-01", "DUPLICATE", 1, 12),
            ("2025-01", "IN_MART", 2, 132),
            ("2025-03", "IN_MART", 1, 120),
            ("2026-02", "IN_MART", 1, 120),
            ("2026-03", "BEYOND_CAP", 1, 120),
        ],
    ),
    "mart_restatement": (
        SAMPLE_EXPORT,
        "true",
        [
            ("2025-01", "Enterprise", "Norland", "REMOVED", -1, -1, -1, -100, -120),
            ("2025-01", "Professional", "Norland", "ADDED", 2, 2, 1, 110, 144),
            ("2025-01", "Starter", "Norland", "REMOVED", -1, -1, 0, -10, -12),
            ("2025-02", "Professional", "Norland", "ADDED", 1, 0, 1, 10, 0),
            ("2025-02", "Starter", "Norland", "REMOVED", -1, 0, -1, -10, 0),
        ],
    ),
    "dq_scorecard": (
        SAMPLE_EXPORT,
        "table_name = 'raw_customers'",
        [
            ("raw_customers", "2025-06", 6, 2, 2, 5, 2 / 6),
            ("raw_customers", "2026-01", 1, 0, 0, 1, 0),
            ("raw_customers", "2026-03", 2, 1, 1, 1, 0.5),
        ],
    ),
    "contract_violations": (
        SAMPLE_EXPORT,
        "violations > 0",
        [
            ("raw_customers", "industry", "NOT_NULL", 1, 4),
            ("raw_plans", "base_price", "POSITIVE", 1, 3),
            ("raw_plans", "billing_cycle_months", "POSITIVE", 1, 4),
            ("raw_plans", "category", "DOMAIN", 1, 5),
            ("raw_plans", "plan_type", "DOMAIN", 1, 5),
            ("raw_subscriptions", "amount", "NOT_NULL", 1, 15),
            ("raw_transactions", "amount", "NOT_NULL", 1, 109),
            ("raw_transactions", "status", "NOT_NULL", 1, 109),
        ],
    ),
    "contract_unique": (
        SAMPLE_EXPORT,
        "true",
        [
            ("raw_customers", 4, 6, 3, EARLY, LATE),
            ("raw_plans", 2, 6, 2, EARLY, LATE),
            ("raw_transactions", 100, 103, 2, EARLY, LATE),
        ],
    ),
    "contract_fk": (
        ORPHAN_RECORDS,
        "true",
        [
            ("raw_subscriptions", "customer_id", 9, 2, 1, -2),
            ("raw_subscriptions", "plan_id", 0, 1, 3, 0),
            ("raw_transactions", "sub_id", 4, 1, 2, 2),
        ],
    ),
    "feed_arrival_delays": (
        SAMPLE_EXPORT,
        "table_name = 'raw_transactions' AND ingest_month = '2026-03'",
        [("raw_transactions", "2026-03", 0, 0, 1, 0, 1, 2, 1004)],
    ),
    "feed_edited_columns": (
        SAMPLE_EXPORT,
        "table_name = 'raw_customers'",
        [
            ("raw_customers", "company_name", 6, 4, 0, 0),
            ("raw_customers", "country", 6, 2, 1, 0),
            ("raw_customers", "industry", 6, 0, 0, 0),
            ("raw_customers", "signup_date", 6, 1, 0, 0),
        ],
    ),
    "dq_rules_other_schema": (
        ORDER_TABLES,
        "true",
        [
            ("DATE_LOGIC_ERROR_DATES", 1, 1, 1),
            *(
                (issue_type, 1, 1, 1)
                for issue_type in ("DUPLICATE", "INVALID_CATEGORY", "NEGATIVE_NUMBER")
            ),
            *(
                (issue_type, 1, 2, 2)
                for issue_type in ("DATE_OUT_OF_RANGE", "MISSING_FK", "NULL_VALUE")
            ),
        ],
    ),
    "etl_run_window": (
        SAMPLE_EXPORT | build_run_log(*RUNS),
        "true",
        [
            ("raw_customers", 5, "2026-02-01", "2026-07-01", 9, 7),
            ("raw_plans", 5, "2026-02-01", "2026-07-01", 6, 6),
            ("raw_subscriptions", 5, "2026-02-01", "2026-07-01", 6, 3),
            ("raw_transactions", 5, "2026-02-01", "2026-07-01", 10, 4),
        ],
    ),
    "run_window_volumes": (
        SAMPLE_EXPORT | build_run_log(*RUNS),
        "true",
        [
            (1, "COMPLETED", 6, 4, 6, None),
            (2, "RUNNING", 1, 0, 0, 3),
            (3, "COMPLETED", 2, 0, 0, None),
            (4, "FAILED", 7, 3, 4, None),
        ],
    ),
    "report_run_summary": (
        SAMPLE_EXPORT,
        "true",
        [
            (
                2,
                "2027-01-01",
                "COMPLETED",
                9,
                6,
                6,
                10,
                8,
                2,
                4,
                8,
                4018,
                10,
                2,
                2,
                3,
                7,
                3,
                6,
                5,
                12,
            )
        ],
    ),
    "etl_import_run_log": (
        build_run_log(*RUNS, *ANOMALOUS_RUNS),
        "true",
        [
            (1, "COMPLETED", "1900-01-01", "OK", True, False),
            (2, "RUNNING", EARLY, "STALE", True, False),
            (3, "COMPLETED", EARLY, "OK", True, False),
            (4, "FAILED", "2026-02-01", "OK", True, False),
            (5, "COMPLETED", "2026-02-01", "GAP", True, False),
            (6, "COMPLETED", LATE, "OVERLAP", True, False),
            (7, "COMPLETED", "2026-04-01", "BAD_WINDOW", True, False),
            (8, "completed", "2026-05-01", "UNKNOWN_STATUS", True, False),
            (9, "RUNNING", "2026-05-01", "OK", True, False),
        ],
    ),
    "etl_load_delivered_batch": (
        BUSINESS_WITH_BATCH_LINES,
        "true",
        [
            (1, 10, "PUBLISHED", 1, 0),
            (2, 7, "REJECTED", 1, 0),
            (3, 16, "PUBLISHED", 0, 0),
            (4, 110, "PUBLISHED", 0, 12),
            (5, 111, "REJECTED", 1, 0),
            (6, 112, "PUBLISHED", 0, 0),
            (7, None, "QUARANTINED", 0, 0),
            (8, None, "QUARANTINED", 0, 0),
        ],
    ),
    "etl_strict_text_lengths": (
        BUSINESS_WITH_BATCH_LINES,
        "column_name != 'industry'",
        [
            ("STRICT", "clean_customers", "company_name", 1, 11, 101, "RUNNING", 0),
            ("STRICT", "clean_customers", "country", 0, None, None, "RUNNING", 0),
            ("STRICT", "clean_plans", "plan_name", 0, None, None, "RUNNING", 0),
            ("WARN", "clean_customers", "company_name", 1, 11, 101, "COMPLETED", 8),
            ("WARN", "clean_customers", "country", 0, None, None, "COMPLETED", 8),
            ("WARN", "clean_plans", "plan_name", 0, None, None, "COMPLETED", 2),
        ],
    ),
    # In the sample export, customer 6 is a duplicate of customer 5 and plan 6 is a duplicate of plan 2.
    "duplicate_parent_recovery": (
        SAMPLE_EXPORT
        | {
            SUBSCRIPTIONS.export: [
                (10, 6, 6, "2025-01-15", None, 10, EARLY, EARLY),
                (11, 5, 6, "2025-01-15", None, 10, EARLY, EARLY),
                (12, 6, 1, "2025-03-01", None, 10, EARLY, EARLY),
                (13, 5, 1, "2025-03-01", None, 10, EARLY, EARLY),
                (14, None, 6, "2025-01-01", None, 10, EARLY, EARLY),
            ]
        },
        "true",
        [
            (10, 5, 2, "RECOVERED", 3, 12),
            (11, 5, 2, "DUPLICATE", 0, 0),
            (12, 5, 1, "DUPLICATE", 0, 0),
            (14, None, 2, "INVALID", 0, 0),
        ],
    ),
}


def as_written(value):
    """Convert dates and timestamps to ISO strings (date only at midnight) and decimals to floats for comparison."""
    if isinstance(value, date):
        return value.isoformat().removesuffix("T00:00:00")
    return float(value) if isinstance(value, Decimal) else value


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the jobs for the selected test cases in a thread pool and yield their futures, keyed by job name."""

    def run_job(name: str, export_dir: str) -> list[tuple]:
        result_df = (
            JOBS[name](spark, export_dir).filter(EXAMPLES[name][1]).drop("run_ended_at")
        )
        return [tuple(map(as_written, row)) for row in result_df.collect()]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    export_dirs = {
        name: write_export(tmp_path_factory.mktemp("example"), EXAMPLES[name][0])
        for name in job_names
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, export_dir)
        for name, export_dir in export_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
