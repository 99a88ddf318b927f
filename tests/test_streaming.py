"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and crashes."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import STREAMS
from tallyhouse.model.crm import CUSTOMERS, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.tables import DIM_CUSTOMER, SALES_MART
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming import matching, payments
from tallyhouse.streaming.deliveries import load_delivery
from tests.business import SAMPLE_EXPORT
from tests.messy import MessyExport
from tests.support import (
    CRM_TABLES,
    assert_matches_sql,
    append_export_file,
    collect_sorted_rows,
    write_export,
)

STREAMED_TABLES = {
    "stream_clean_transactions": [TRANSACTIONS.export],
    "stream_customer_scd2": [CUSTOMERS.changes],
    "stream_dq_monitor": [TRANSACTIONS.export],
    "stream_failure_streaks": [TRANSACTIONS.export],
    "stream_monthly_collections": [TRANSACTIONS.export, TRANSACTIONS.changes],
    "stream_payment_match": [TRANSACTIONS.export, SUBSCRIPTIONS.export],
    "stream_raw_upsert": [SUBSCRIPTIONS.changes],
}


class PowerCut(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def crash_in_next_batch(after_publishing: bool):
    original_publish = Draft.publish

    def publish_with_crash(draft: Draft):
        is_micro_batch = bool(draft.progress)
        release = (
            original_publish(draft) if after_publishing or not is_micro_batch else None
        )
        if is_micro_batch:
            raise PowerCut
        return release

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="PowerCut"
    ):
        patch.setattr(Draft, "publish", publish_with_crash)
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_recovers_from_crashes(
    as_if_large, tmp_path, name
):
    streamed_tables = STREAMED_TABLES[name]
    run_stream = STREAMS[name]
    rows_by_table = MessyExport(seed=4, back_dating=True).tables()
    export_dir = tmp_path / "export"
    for table in streamed_tables:
        random.Random(name).shuffle(rows_by_table[table])
    warehouse = Warehouse(as_if_large, str(tmp_path / "warehouse"))
    feed = Feed(
        as_if_large,
        write_export(export_dir, rows_by_table | dict.fromkeys(streamed_tables, ())),
    )

    def append_batch(batch_index: int) -> None:
        for table in streamed_tables:
            append_export_file(export_dir, table, rows_by_table[table][batch_index::3])

    append_batch(0)
    with crash_in_next_batch(after_publishing=True):
        run_stream(warehouse, feed)
    append_batch(1)
    with crash_in_next_batch(after_publishing=False):
        run_stream(warehouse, feed)
    append_batch(2)
    result_df = run_stream(warehouse, feed)

    assert list(warehouse.release().progress.values()) == [2]
    assert_matches_sql(result_df, name, export_dir)


def test_invalid_payments_are_quarantined_with_their_reason(spark, warehouse, tmp_path):
    export_dir = tmp_path / "export"
    feed = Feed(spark, write_export(export_dir, SAMPLE_EXPORT), files_per_batch=1)
    append_export_file(
        export_dir,
        TRANSACTIONS.export,
        [(110, 10, "2025-02-11", "Success", 12, "2026-01-01")],
    )
    payments.clean_payments(warehouse, feed, CleanLayer.from_raw(feed.records))
    assert collect_sorted_rows(
        warehouse.read(payments.QUARANTINED_PAYMENTS), "tx_id", "reason"
    ) == [
        (107, "UNKNOWN_SUBSCRIPTION"),
        (109, "INVALID_VALUE"),
        (110, "OUTSIDE_TERM"),
    ]


def test_payment_match_window_is_exactly_seven_days(spark, warehouse, tmp_path):
    ingest_times = [
        "2026-01-08",
        "2026-01-07 23:59:58.000001",
        "2026-01-01",
        "2025-12-31 23:59:59.999999",
    ]
    rows = {
        SUBSCRIPTIONS.export: [(1, 5, 6, None, None, None, "2026-01-08", "2026-01-08")],
        TRANSACTIONS.export: [
            (tx_id, 1, None, None, None, ts) for tx_id, ts in enumerate(ingest_times)
        ],
    }
    assert collect_sorted_rows(
        matching.match_payments(
            warehouse, Feed(spark, write_export(tmp_path / "export", rows))
        )
    ) == [
        (0, "READY", 5, 6, 0),
        (1, "WAITED", 5, 6, 1),
        (2, "WAITED", 5, 6, 7 * 24 * 3600),
        (3, "EXPIRED", None, None, None),
    ]


def test_orphan_payment_expires_then_matches_late_arriving_subscription(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "export"
    state_tables = (
        matching.WAITING_PAYMENTS,
        matching.EXPIRED_PAYMENTS,
        matching.MATCHED_PAYMENTS,
    )
    ingest_times = {1: "2026-01-01", 2: "2026-01-01", 3: "2026-01-09"}
    orphans = [(n, n, None, None, None, ts) for n, ts in ingest_times.items()]
    feed = Feed(spark, write_export(export_dir, {TRANSACTIONS.export: orphans}))

    def match_and_collect_ids() -> list[list[tuple]]:
        matching.match_payments(warehouse, feed)
        return [
            collect_sorted_rows(warehouse.read(table), "tx_id")
            for table in state_tables
        ]

    assert match_and_collect_ids() == [[(3,)], [(1,), (2,)], []]
    append_export_file(
        export_dir,
        SUBSCRIPTIONS.export,
        [(1, 5, 6, None, None, None, "2026-01-02", "2026-01-02")],
    )
    assert match_and_collect_ids() == [[(3,)], [(2,)], [(1,)]]


def test_update_recomputes_only_affected_day_and_promotes_duplicate(
    spark, warehouse, tmp_path, monkeypatch
):
    feed = Feed(spark, write_export(tmp_path / "export", SAMPLE_EXPORT))
    compared_ids = []
    original_diff = payments._differences
    append_export_file(
        tmp_path / "export",
        TRANSACTIONS.export,
        [(99, 10, "2025-01-15", "Success", 5, "2026-01-01")],
    )

    def compute_january_totals() -> list[tuple]:
        totals_df = payments.monthly_collections(
            warehouse, feed, CleanLayer.from_raw(feed.records)
        )
        return collect_sorted_rows(
            totals_df.filter("calendar_month = '2025-01'").drop("calendar_month")
        )

    def spy(previous_df, *args):
        compared_ids.extend(collect_sorted_rows(previous_df, "tx_id"))
        return original_diff(previous_df, *args)

    assert compute_january_totals() == [("Enterprise", 1, 120), ("Starter", 1, 5)]
    append_export_file(
        tmp_path / "export",
        TRANSACTIONS.changes,
        [(1, 99, 10, "2025-01-15", "Refunded", 5, "2026-02-01")],
    )
    monkeypatch.setattr(payments, "_differences", spy)
    assert compute_january_totals() == [("Enterprise", 1, 120), ("Starter", 1, 12)]
    assert compared_ids == [(99,), (100,), (103,)]


def write_crm_files_for_window(
    folder: Path, rows_by_table: dict, lower_bound: datetime, upper_bound: datetime
) -> None:
    for table in CRM_TABLES:
        append_export_file(
            folder,
            table,
            [
                row
                for row in rows_by_table[table]
                if lower_bound < row[-1] <= upper_bound
            ],
        )


def test_rejected_delivery_is_retried_after_correction_without_data_loss(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    feed = Feed(spark, str(landing_dir))

    def load_changes(month: int, *changes: tuple[int, str, str]):
        ingested_at = datetime(2026, month, 1)
        rows = [
            (
                month * 10 + i,
                i,
                name,
                "Norland",
                "Retail",
                "2025-01-01",
                day,
                ingested_at,
            )
            for i, name, day in changes
        ]
        append_export_file(landing_dir, CUSTOMERS.changes, rows)
        return load_delivery(warehouse, feed, ingested_at)

    assert load_changes(1, (1, "Ash", "2025-01-01")).completed
    assert not load_changes(
        2, (1, "Ash & Co", "2024-01-01"), (2, "Beech", "2025-01-01")
    ).completed
    assert load_delivery(warehouse, feed, datetime(2026, 2, 2)) is None
    assert load_changes(3, (1, "Ash & Co", "2026-02-01")).completed
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "company_name") == [
        ("Ash",),
        ("Ash & Co",),
        ("Beech",),
    ]
