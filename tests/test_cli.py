"""End-to-end CLI tests, from loading an export to querying the warehouse."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.cli import main
from tallyhouse.model.crm import CRM_BATCH_LINES, CUSTOMERS
from tests.business import SAMPLE_EXPORT
from tests.support import append_export_file, collect_sorted_rows, write_export


@pytest.fixture
def call(spark, capsys, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.utc_now", lambda: datetime(2026, 7, 1))

    def run_cli(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args]), "".join(capsys.readouterr())

    return run_cli


def test_load_query_and_validation_failure(call, tmp_path):
    export_args = ["--export", write_export(tmp_path / "export", SAMPLE_EXPORT)]
    warehouse_args = ["--warehouse", tmp_path / "store"]
    exit_code, output = call("status", *warehouse_args)
    assert exit_code == 1 and "no run has completed" in output

    exit_code, output = call(
        "load", *export_args, *warehouse_args, "--clock", "2026-01-01T01:00+01:00"
    )
    assert exit_code == 0 and "run 1 up to 2026-01-01 00:00:00 published" in output
    assert call("load", *export_args, *warehouse_args, "--clock", "2026-01-01") == (
        0,
        "nothing to load\n",
    )

    backdated_change = (
        9,
        5,
        "Dune Group",
        "Norland",
        "Mining",
        "2024-01-01",
        "2023-01-01",
        "2026-03-01",
    )
    append_export_file(tmp_path / "export", CUSTOMERS.changes, [backdated_change])
    exit_code, output = call(
        "load", *export_args, *warehouse_args, "--clock", "2026-04-01"
    )
    assert (
        exit_code == 1
        and "refused: RANGE on dimensional.dim_customer(valid_to)" in output
    )

    exit_code, output = call("status", *warehouse_args)
    assert exit_code == 0 and "COMPLETED" in output and "INVALID_CATEGORY" in output
    assert (
        "132.00"
        in call(
            "sql",
            *warehouse_args,
            "SELECT sum(total_collected) FROM dm_sales_performance",
        )[1]
    )
    assert "FULL" in call("report", "refund_matching", *warehouse_args)[1]
    assert call("sql", *warehouse_args, "--release", 99, "SELECT 1")[0] == 1


def test_inserted_text_records_reach_the_mart(call, tmp_path):
    records = [
        ("raw_customers", ["Alder Mills", "Norland", "Retail", "2025-01-01"]),
        ("raw_plans", ["Solo", "Monthly", "1", "Starter", "10"]),
        ("raw_subscriptions", ["1", "1", "2025-01-01", None, "10"]),
        ("raw_transactions", ["1", "2025-01-02", "Success", "12.345"]),
        ("raw_transactions", ["1", "soon", "Success", "1"]),
    ]
    append_export_file(
        tmp_path,
        CRM_BATCH_LINES,
        [(line_id, *record, "2026-06-30") for line_id, record in enumerate(records)],
    )
    warehouse_args = ["--warehouse", tmp_path / "store"]
    assert (
        "BAD_VALUE"
        in call("insert", tmp_path / "crm_batch_lines.parquet", *warehouse_args)[1]
    )
    assert call("load", *warehouse_args)[0] == 0
    assert (
        "12.35"
        in call(
            "sql", *warehouse_args, "SELECT total_collected FROM dm_sales_performance"
        )[1]
    )


def test_rejects_arguments_that_would_cause_silent_data_loss(call, tmp_path):
    exit_code, output = call(
        "follow", "--export", tmp_path / "mistyped", "--warehouse", tmp_path
    )
    assert exit_code == 1 and "does not exist" in output
    with pytest.raises(SystemExit):
        call("load", "--warehouse", tmp_path, "--clock", "2026-07-02")


def test_run_writes_full_job_result(spark, call, tmp_path):
    call(
        "run",
        "clean_plans",
        "--export",
        write_export(tmp_path / "export", SAMPLE_EXPORT),
        "--output",
        tmp_path / "out",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "plan_name"
    ) == [("Solo",), ("Team",)]


def test_every_job_is_listed_and_documented(call):
    listed_jobs = [line.split()[0] for line in call("jobs")[1].splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert listed_jobs == sorted(JOBS)
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
