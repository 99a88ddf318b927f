"""Test that, after an initial load, each report on the stored tables matches the same-named job on the export."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import REPORTS
from tallyhouse.ingest.raw import load_export
from tallyhouse.plans.load import run_load
from tallyhouse.plans.runs import last_completed_run
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, has_initial_load_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def loaded(spark, messy):
    warehouse = Warehouse.temporary(spark)
    load_export(warehouse, Feed(spark, messy))
    release = run_load(warehouse, clock=datetime(2026, 6, 30), is_new=F.lit(True))
    return release, last_completed_run(release)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if has_initial_load_sql(name)]
)
def test_report_matches_sql(loaded, messy, name):
    assert_matches_sql(REPORTS[name](*loaded), name, messy)


@pytest.mark.parametrize(
    "name", ["cross_batch_duplicates", "late_parent_losses", "stale_clean_rows"]
)
def test_audits_are_empty_after_initial_load(loaded, name):
    assert REPORTS[name](*loaded).isEmpty()


def test_mart_from_star_schema_matches_mart_from_clean_layer(loaded):
    assert set(
        collect_sorted_rows(REPORTS["incremental_vs_rebuild"](*loaded), "is_equal")
    ) == {(True,)}
