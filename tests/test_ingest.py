"""Tests for ingestion into the raw layer."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.ingest.batch import REJECTED_LINES, insert_batch
from tallyhouse.ingest.jobs import merge_source_conflicts
from tallyhouse.ingest.raw import ingest, load_export
from tallyhouse.model.crm import CRM_BATCH_LINES, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.tables import LAYERS
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import IncompatibleLoadError, Warehouse
from tests.support import make_df, collect_sorted_rows, write_export

PAYMENT = (7, 1, "2025-01-01", "Pending", 10, "2025-01-02")
LINE = ("raw_transactions", ["1", "2026-06-02", "Success", "1"], "2026-07-01")


def make_payment_feed(spark, folder, records, changes=()) -> Feed:
    return Feed(
        spark,
        write_export(
            folder / "export",
            {TRANSACTIONS.export: records, TRANSACTIONS.changes: changes},
        ),
    )


def test_load_export_creates_layers_and_is_idempotent(spark, warehouse, tmp_path):
    feed = make_payment_feed(
        spark, tmp_path, [PAYMENT, (8, None, None, None, None, "2025-01-02")]
    )
    first_rows, second_rows = (
        collect_sorted_rows(
            load_export(warehouse, feed, [TRANSACTIONS]).raw(TRANSACTIONS)
        )
        for _ in range(2)
    )
    assert len(first_rows) == 2 and second_rows == first_rows
    assert set(LAYERS) <= set(warehouse.root.names())


@pytest.mark.parametrize(
    ("second_row", "broken"),
    [
        (PAYMENT, "UNIQUE.*tx_id"),
        ((None, *PAYMENT[1:]), "NOT_NULL.*tx_id"),
        ((8, *PAYMENT[1:5], None), "ingested_at"),
    ],
)
def test_invalid_id_or_timestamp_fails_load(
    spark, warehouse, tmp_path, second_row, broken
):
    with pytest.raises(ConstraintViolation, match=broken):
        load_export(
            warehouse,
            make_payment_feed(spark, tmp_path, [PAYMENT, second_row]),
            [TRANSACTIONS],
        )
    assert warehouse.release().number == 0


def test_ingest_keeps_latest_row_image_as_of_cutoff(spark, warehouse, tmp_path):
    changes = [
        (9, 7, 1, "2025-01-01", "Older", 10, "2025-01-01"),
        (2, 7, 1, "2025-01-01", "Success", 10, "2025-01-02"),
        (1, 7, 1, "2025-01-01", "Failed", 10, "2025-01-02"),
        (3, 7, 1, "2025-01-01", None, 10, "2025-02-01"),
        (4, 8, 1, "2025-01-01", "Success", 10, "2025-02-01"),
    ]
    feed = make_payment_feed(spark, tmp_path, [PAYMENT], changes * 2)

    def ingest_until(cutoff: datetime | None) -> list[tuple]:
        return collect_sorted_rows(
            ingest(warehouse, feed, cutoff, [TRANSACTIONS]).raw(TRANSACTIONS),
            "tx_id",
            "status",
            "change_id",
        )

    assert ingest_until(datetime(2025, 1, 2)) == [(7, "Success", 2)]
    assert ingest_until(None) == ingest_until(None) == [(7, None, 3), (8, "Success", 4)]


def test_insert_batch_casts_values_assigns_ids_and_rejects_invalid_lines(
    spark, warehouse, tmp_path
):
    load_export(
        warehouse, make_payment_feed(spark, tmp_path, [PAYMENT]), [TRANSACTIONS]
    )
    now = datetime(2026, 7, 1)
    lines = [
        (2**63 - 1, "raw_transactions", ["1", "2026-06-02", "Success", "1.005"], now),
        (-(2**63), "raw_transactions", ["1", "2026-06-01", None, "-1.005"], now),
        (1, "raw_transactions", ["1", "2026-02-30", "Success", "x"], now),
        (2, "raw_transactions", None, now),
        (3, None, ["1"], now),
    ]
    insert_batch(warehouse, make_df(spark, CRM_BATCH_LINES.schema, lines), now)

    assert collect_sorted_rows(
        warehouse.read(TRANSACTIONS.raw).filter("tx_id != 7"),
        *TRANSACTIONS.export.columns,
    ) == [
        (8, 1, date(2026, 6, 1), None, Decimal("-1.01"), now),
        (9, 1, date(2026, 6, 2), "Success", Decimal("1.01"), now),
    ]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "line_id", "outcome", "bad_column"
    ) == [
        (1, "BAD_VALUE", "tx_date"),
        (2, "WRONG_COUNT", None),
        (3, "UNKNOWN_TARGET", None),
    ]


def test_insert_batch_deduplicates_by_line_id_not_content(spark, warehouse):
    def insert_lines(*line_ids: int) -> list[tuple]:
        lines_df = make_df(
            spark,
            CRM_BATCH_LINES.schema,
            [*((n, *LINE) for n in line_ids), (9, None, None, "2026-07-01")],
        )
        return collect_sorted_rows(
            insert_batch(warehouse, lines_df, datetime(2026, 7, 1)), "line_id", "new_id"
        )

    assert insert_lines(5, 5) == insert_lines(5) == [(5, 1), (9, None)]
    assert insert_lines(4, 5) == [(4, 2), (5, 1), (9, None)]
    assert (
        warehouse.read(TRANSACTIONS.raw).count(),
        warehouse.read(REJECTED_LINES).count(),
    ) == (2, 1)


def test_batch_insert_and_incremental_ingest_cannot_share_warehouse(spark, tmp_path):
    feed = make_payment_feed(spark, tmp_path, [PAYMENT])
    lines_df = make_df(spark, CRM_BATCH_LINES.schema, [(1, *LINE)])
    loaders = [
        lambda warehouse: ingest(warehouse, feed, entities=[TRANSACTIONS]),
        lambda warehouse: insert_batch(warehouse, lines_df, datetime(2026, 7, 1)),
    ]
    for first_loader, second_loader in (loaders, loaders[::-1]):
        first_loader(warehouse := Warehouse.temporary(spark))
        with pytest.raises(IncompatibleLoadError, match="reuse"):
            second_loader(warehouse)


def test_rejected_merge_leaves_target_unchanged(
    spark, warehouse, tmp_path, monkeypatch
):
    target_row = (1, 1, 1, "2025-01-01", None, 10, "2025-01-01", "2025-01-01")
    changes = [
        (amount, *target_row[:5], amount, *target_row[6:]) for amount in (20, 30)
    ]
    export = write_export(
        tmp_path / "export",
        {SUBSCRIPTIONS.export: [target_row], SUBSCRIPTIONS.changes: changes},
    )
    monkeypatch.setattr(Warehouse, "temporary", lambda spark: warehouse)
    assert collect_sorted_rows(merge_source_conflicts(spark, export)) == [
        (1, 2, 2, 2, True)
    ]
    assert collect_sorted_rows(
        warehouse.read(SUBSCRIPTIONS.raw), "sub_id", "amount"
    ) == [(1, 10)]
