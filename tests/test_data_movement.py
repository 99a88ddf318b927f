"""Tests that loads avoid unnecessary shuffles of large tables. All test data is synthetic."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from dataclasses import replace
from functools import partial
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.audits import drift
from tallyhouse.ingest.raw import upsert_images, latest_arrivals
from tallyhouse.model import tables
from tallyhouse.model.crm import (
    CUSTOMERS,
    PROCESSED_LINES,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
)
from tallyhouse.model.table import BIGINT, TEXT, Field, Table, partition_by_id_range
from tallyhouse.operators.constraints import (
    ConstraintViolation,
    check_references,
    check_unique_keys,
)
from tallyhouse.operators.dedup import keep_lowest_id, keep_lowest_id_by_parent
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.merge import any_column_differs, merge, merge_changes
from tallyhouse.operators.rules import (
    ParentReference,
    RuleSet,
    find_issues,
    not_before,
    not_negative,
)
from tallyhouse.plans import star
from tallyhouse.plans.clean import clean_records, recover_missing_records
from tallyhouse.plans.intake_reports import line_outcomes
from tallyhouse.plans.load import Load, run_load
from tallyhouse.plans.mart import build_mart_from_star
from tallyhouse.plans.replay import FIRST_CLOCK, SECOND_CLOCK
from tallyhouse.plans.runs import Run
from tallyhouse.quality.checks import fact_findings
from tallyhouse.quality.log import resolved_issues
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.scratch import ScratchSpace, materialize
from tallyhouse.sources.warehouse import Draft, Warehouse
from tests.business import SAMPLE_EXPORT
from tests.support import make_df, collect_sorted_rows, write_export

NOTES = Table(
    "clean",
    "notes",
    (Field("id", BIGINT), Field("note", TEXT)),
    key=("id",),
    partition=partition_by_id_range("id"),
)


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


@pytest.fixture
def large_warehouse(as_if_large, tmp_path) -> Warehouse:
    return Warehouse(as_if_large, str(tmp_path / "warehouse"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path):
        plans.append(explain_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return plans


def test_key_set_filters_same_rows_with_and_without_broadcast(as_if_large):
    member_ids = [-(2**63), -513, -1, 0, 63, 64, 511, 2**63 - 1]
    other_ids = [None, -512, -64, 1, 127, 512, 2**63 - 2]
    df = make_df(as_if_large, "id long", [(n,) for n in member_ids + other_ids])
    broadcast_keys = KeySet.of(
        make_df(
            as_if_large, "id long", [(n,) for n in [*member_ids, *member_ids, None, 7]]
        ),
        "id",
    )
    oversized_keys = replace(broadcast_keys, bitmaps=10**9)
    assert "Broadcast" in explain_plan(
        broadcast_keys.keep(df)
    ) and "Broadcast" not in explain_plan(oversized_keys.keep(df))
    for keys in (broadcast_keys, oversized_keys):
        assert collect_sorted_rows(keys.keep(df)) == [(n,) for n in member_ids]
        assert collect_sorted_rows(keys.drop(df)) == [(n,) for n in other_ids]


def test_upsert_copies_unchanged_rows_without_shuffle(
    as_if_large, large_warehouse, written_plans
):
    large_warehouse.replace(
        NOTES, make_df(as_if_large, NOTES.schema, [(1, "a"), (2, "b"), (3, "c")])
    )
    draft = large_warehouse.draft()
    merge_fn = partial(
        merge_changes, key=["id"], replace_when=any_column_differs(["note"])
    )
    draft.upsert(
        NOTES,
        make_df(as_if_large, NOTES.schema, [(2, "b"), (3, "x"), (4, "d")]),
        merge_fn,
    )
    assert "Exchange hashpartitioning(id#" not in written_plans[-1]
    assert collect_sorted_rows(draft.changes(NOTES)) == [(3, "x"), (4, "d")]
    assert collect_sorted_rows(draft.read(NOTES)) == [
        (1, "a"),
        (2, "b"),
        (3, "x"),
        (4, "d"),
    ]


@pytest.mark.parametrize(("blocks", "is_shuffled"), [(2, False), (9, True)])
def test_write_shuffles_only_when_rows_span_many_partitions(
    spark, warehouse, written_plans, blocks, is_shuffled
):
    draft = warehouse.draft()
    notes = [(block * 2**28, "a") for block in range(blocks)]
    df = make_df(spark, NOTES.schema, notes)
    draft.upsert(NOTES, df, ids=df.select("id"))
    assert ("Exchange" in written_plans[-1]) == is_shuffled
    assert (
        collect_sorted_rows(draft.read(NOTES)) == notes
        and len(draft.folders[NOTES.full_name]) == blocks
    )
    file_path = draft.read(NOTES).inputFiles()[0].removeprefix("file://")
    assert pq.read_metadata(file_path).row_group(0).column(0).compression == "ZSTD"


def make_skewed_child_rows(count: int) -> list[tuple]:
    """Return (id, parent, day) rows. The first 1,200 are spread evenly over 300 parents; the rest are skewed to 0 and null."""
    return [
        (n, n // 4 if n < 1200 else [0, None][n % 2], [1, 2, None][n % 3])
        for n in range(count)
    ]


def test_duplicate_check_reuses_parent_join_shuffle(as_if_large):
    parents_df = make_df(as_if_large, "id long", [(n,) for n in range(299)])
    rule_set = RuleSet(
        [], ["parent", "day"], [ParentReference("parent", "parents", parents_df, "id")]
    )

    def get_issues(rows: list[tuple]):
        return find_issues(
            make_df(as_if_large, "id long, parent long, day long", rows), "id", rule_set
        )

    expected, first_ids = [], {}
    for row_id, *key in make_skewed_child_rows(1500):
        if (
            None not in key
            and (first_id := first_ids.setdefault(tuple(key), row_id)) < row_id
        ):
            expected.append((row_id, f"duplicate of id = {first_id}"))
        if key[0] == 299:
            expected.append((row_id, "parent = 299 not found in parents"))
    assert (
        collect_sorted_rows(
            get_issues(make_skewed_child_rows(1500)), "record_id", "detail"
        )
        == expected
    )
    assert explain_plan(get_issues(make_skewed_child_rows(1200))).count("Exchange") == 2


def test_deduplication_reuses_parent_join_shuffle(as_if_large):
    uniform_df, skewed_df = (
        make_df(
            as_if_large, "id long, parent long, day long", make_skewed_child_rows(count)
        )
        for count in (1200, 1500)
    )
    key = ["parent", "day"]
    parents_df = make_df(as_if_large, "parent long", [(1,)])
    assert collect_sorted_rows(
        keep_lowest_id_by_parent(skewed_df, key, "id", "parent")
    ) == collect_sorted_rows(keep_lowest_id(skewed_df, key, "id"))
    assert (
        explain_plan(
            keep_lowest_id_by_parent(uniform_df, key, "id", "parent").join(
                parents_df, "parent"
            )
        ).count("Exchange")
        == 2
    )


def make_payment(tx_id: int, sub_id: int, tx_date: str) -> tuple:
    return tx_id, sub_id, tx_date, "Success", 5, tx_date


def test_recover_missing_records_does_not_shuffle_loaded_ids(as_if_large):
    dates = "2025-02-01", "2025-03-01"
    payments = [
        make_payment(1, 1, dates[0]),
        make_payment(2, 1, dates[0]),
        make_payment(3, 1, dates[1]),
        make_payment(4, 2, dates[1]),
    ]
    subscription_schema = "source_sub_id long, start_date date, end_date date"
    transaction_schema = (
        "source_tx_id long, source_sub_id long, tx_date date, status string"
    )
    clean_dfs = {
        SUBSCRIPTIONS: make_df(as_if_large, subscription_schema, [(1, dates[0], None)]),
        TRANSACTIONS: make_df(as_if_large, transaction_schema, [payments[0][:4]]),
    }
    raw_df = make_df(as_if_large, TRANSACTIONS.export.schema, payments)
    recovered_df = recover_missing_records(
        TRANSACTIONS, raw_df, clean_dfs.get, is_stored=True
    )
    assert "Exchange hashpartitioning(tx_id#" not in explain_plan(recovered_df)
    assert collect_sorted_rows(recovered_df, "source_tx_id") == [(3,)]


def test_initial_row_image_upsert_shuffles_once(spark, warehouse, written_plans):
    row_images = [
        (1, *make_payment(1, 1, "2025-02-01")),
        (2, *make_payment(1, 2, "2025-03-01")),
    ]
    draft = warehouse.draft()
    upsert_images(
        draft, TRANSACTIONS, make_df(spark, TRANSACTIONS.changes.schema, row_images)
    )
    assert written_plans[-1].count("Exchange") == 1
    assert collect_sorted_rows(draft.raw(TRANSACTIONS), "tx_id", "sub_id") == [(1, 2)]


def test_latest_arrivals_aggregates_changes_once(as_if_large, tmp_path):
    records = [make_payment(tx_id, 1, "2025-02-01") for tx_id in (1, 2, 3)]
    changes = [
        (1, *make_payment(1, 2, "2025-03-01")),
        (2, *make_payment(2, 2, "2025-01-01")),
        (3, *make_payment(4, 2, "2025-03-01")),
    ]
    feed = Feed(
        as_if_large,
        write_export(
            tmp_path, {TRANSACTIONS.export: records, TRANSACTIONS.changes: changes * 2}
        ),
    )
    latest_df = latest_arrivals(feed, TRANSACTIONS, None, None)
    assert explain_plan(latest_df).count("partial_max_by") == 1
    assert collect_sorted_rows(latest_df, "tx_id", "sub_id") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 2),
    ]


@pytest.mark.parametrize("keep", [(), ("since",)])
def test_merge_with_all_keys_in_source_returns_same_rows_in_one_join(spark, keep):
    schema = "id long, note string, since long"
    target_df = make_df(
        spark, schema, [(1, "a", 1), (2, None, 1), (2, None, 1), (3, "c", 1)]
    )
    source_df = make_df(
        spark,
        schema,
        [
            (1, "a", 2),
            (2, "b", 2),
            (3, None, 2),
            (3, "c", 2),
            (4, "d", 2),
            (None, "e", 2),
        ],
    )
    run_merge = partial(
        merge, target_df, source_df, ["id"], any_column_differs(["note"]), keep
    )
    assert explain_plan(run_merge(all_offered=True)).count("Join ") == 1
    assert collect_sorted_rows(run_merge(all_offered=True)) == collect_sorted_rows(
        run_merge()
    )


def test_missing_fact_check_does_not_shuffle_payments(as_if_large):
    findings_df = fact_findings(
        create_empty_df(as_if_large, tables.CLEAN_SUBSCRIPTIONS.schema),
        make_df(as_if_large, "source_tx_id long", [(1,), (2,)]),
        create_empty_df(as_if_large, tables.FACT_SUBSCRIPTION.schema),
        make_df(as_if_large, "tx_id long", [(1,)]),
    )
    assert "Exchange hashpartitioning(source_tx_id#" not in explain_plan(findings_df)
    assert collect_sorted_rows(findings_df, "record_id", "issue_type") == [
        (2, "MISSING_FK")
    ]


@pytest.fixture
def many_notes(spark, warehouse) -> Warehouse:
    """Return a warehouse with 50,000 poorly compressible notes in one ID range partition and one note in the next."""
    ids_df = spark.range(50_000).union(spark.range(2**28, 2**28 + 1))
    warehouse.replace(
        NOTES,
        ids_df.withColumn("note", F.expr("IF(id < 9, 'first', sha2(string(id), 256))")),
    )
    return warehouse


def upsert_notes(warehouse: Warehouse, *notes: tuple) -> Draft:
    draft = warehouse.draft()
    merge_fn = partial(
        merge_changes, key=["id"], replace_when=any_column_differs(["note"])
    )
    draft.upsert(NOTES, make_df(warehouse.spark, NOTES.schema, notes), merge_fn)
    return draft


def test_masks_accumulate_until_compaction_threshold(many_notes):
    for edit_number in range(1, 5):
        draft = upsert_notes(
            many_notes, (0, f"edit {edit_number}"), (edit_number, "once")
        )
        previous_note = f"edit {edit_number - 1}" if edit_number > 1 else "first"
        assert collect_sorted_rows(draft.superseded(NOTES)) == [
            (0, previous_note),
            (edit_number, "first"),
        ]
        assert draft.publish().masks
    assert not upsert_notes(many_notes, (2**28, "elsewhere")).publish().masks
    for notes_df in (
        many_notes.release(release_number).read(NOTES) for release_number in (5, 6)
    ):
        assert collect_sorted_rows(notes_df.filter("id < 6")) == [
            (0, "edit 4"),
            *((n, "once") for n in range(1, 5)),
            (5, "first"),
        ]
        assert notes_df.count() == 50_001


def test_invalid_customer_version_fails_run_before_reading_payments(
    spark, warehouse, tmp_path
):
    feed = Feed(spark, write_export(tmp_path / "export", SAMPLE_EXPORT))
    day = "2025-12-01"
    requested_entities = set()
    later_version = (
        1,
        1,
        "Alder Mills",
        "Eastland",
        "Retail",
        day,
        day,
        day,
        "9999-12-31",
        True,
        day,
        day,
    )
    warehouse.replace(
        tables.DIM_CUSTOMER, make_df(spark, tables.DIM_CUSTOMER.schema, [later_version])
    )

    def read_raw(entity):
        requested_entities.add(entity)
        return feed.records(entity)

    with pytest.raises(ConstraintViolation, match="valid_to"):
        run_load(warehouse, read_raw, FIRST_CLOCK)
    assert requested_entities == {CUSTOMERS, PLANS}


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[float]:
    """Record the row count of each shuffle stage for every collected DataFrame."""
    row_counts, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def spy(df):
        rows = original_collect(df)
        row_counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([^)]+)",
                    explain_plan(df, "formatted"),
                ),
            )
        )
        return rows

    monkeypatch.setattr(df_class, "collect", spy)
    return row_counts


def test_unique_and_foreign_key_checks_use_bitmaps(as_if_large, shuffled):
    shop_fields = (Field("shop", BIGINT), Field("source_shop", BIGINT))
    shops = Table("clean", "shops", shop_fields, key=("source_shop",), surrogate="shop")
    sales = Table(
        "clean",
        "sales",
        (
            Field("id", BIGINT),
            replace(shop_fields[0], references=shops),
            shop_fields[1],
        ),
        key=("id",),
    )
    df = as_if_large.range(20_000, numPartitions=2).selectExpr(
        "id", "xxhash64(id) AS shop", "id AS source_shop"
    )
    check_unique_keys({sales: df})
    check_references({sales: df}, {shops: df}.get)
    assert max(shuffled) < 50

    # References are checked on the surrogate key only; the source ID is ignored.
    check_references(
        {sales: df.withColumn("source_shop", -F.col("id"))}, {shops: df}.get
    )
    with_orphan_df = df.withColumn("shop", F.expr("IF(id = 7, 7, shop)"))
    for sales_df, shops_df in ((with_orphan_df, df), (df, df.filter("id != 7"))):
        with pytest.raises(
            ConstraintViolation,
            match=r"REFERENCE on clean.sales\(shop\) is broken 1 times",
        ):
            check_references({sales: sales_df}, {shops: shops_df}.get)


def populate_table(
    warehouse: Warehouse, table: Table, count: int, **values: str
) -> None:
    """Publish `count` rows built from the SQL expressions in `values` over a sequential `id`. Other columns are null."""
    columns = (
        F.expr(values.get(field.name, "NULL")).cast(field.type).alias(field.name)
        for field in table.fields
    )
    fields = tuple(
        Field(field.name, field.type, required=field.name in values)
        for field in table.fields
    )
    warehouse.replace(
        replace(table, fields=fields), warehouse.spark.range(count).select(*columns)
    )


def test_resolved_issues_shuffles_only_affected_records(large_warehouse, shuffled):
    issue_exprs = {
        "table_name": "'raw.raw_transactions'",
        "record_id": "7",
        "detail_key": "''",
        "last_seen_run_id": "id + 1",
    }
    populate_table(
        large_warehouse,
        tables.DQ_LOG,
        2,
        issue_type="IF(id = 0, 'MISSING_FK', 'DUPLICATE')",
        **issue_exprs,
    )
    populate_table(large_warehouse, tables.CLEAN_TRANSACTIONS, 5000, source_tx_id="id")
    resolved_df = resolved_issues(
        large_warehouse.release(), Run(2, FIRST_CLOCK, SECOND_CLOCK)
    )
    assert collect_sorted_rows(resolved_df) == [
        ("raw.raw_transactions", 7, "MISSING_FK", "", False, 1, True)
    ]
    assert max(shuffled) < 50


def test_column_used_only_by_single_column_rule_is_not_shuffled(as_if_large):
    parents_df = make_df(
        as_if_large,
        "id long, opened long",
        [(n, 2 if n == 5 else 0) for n in range(300)],
    )
    rules = [not_negative("price"), not_before("day", "opened")]
    rule_set = RuleSet(
        rules,
        ["parent", "day"],
        [ParentReference("parent", "parents", parents_df, "id", ["opened"])],
    )
    df = as_if_large.range(300).selectExpr(
        "id", "id AS parent", "id % 2 AS day", "id - 1 AS price"
    )
    issues_df = find_issues(materialize(df), "id", rule_set)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", explain_plan(issues_df, "formatted")
    )
    assert shuffle_inputs and not any("price#" in columns for columns in shuffle_inputs)
    assert collect_sorted_rows(issues_df, "record_id", "detail") == [
        (0, "price = -1"),
        (5, "day (1) < opened (2)"),
    ]


def test_rebuild_shuffles_payments_once(large_warehouse, shuffled):
    date_literal = "'2025-01-01'"
    plan_exprs = {
        "plan_name": "'Solo'",
        "plan_type": "'Monthly'",
        "category": "'Starter'",
    }
    customer_exprs = {
        "company_name": "'Alder Mills'",
        "country": "'Norland'",
        "industry": "'Retail'",
        "signup_date": date_literal,
    }
    populate_table(
        large_warehouse, CUSTOMERS.raw, 1, customer_id="id", **customer_exprs
    )
    populate_table(
        large_warehouse,
        PLANS.raw,
        1,
        plan_id="id",
        billing_cycle_months="1",
        base_price="1",
        **plan_exprs,
    )
    subscription_exprs = {
        "customer_id": "0",
        "plan_id": "0",
        "start_date": f"date_add({date_literal}, int(id))",
        "amount": "1",
    }
    populate_table(
        large_warehouse,
        SUBSCRIPTIONS.raw,
        200,
        sub_id="id",
        end_date="'2025-12-31'",
        **subscription_exprs,
    )
    payment_exprs = {
        "tx_date": "date_add('2025-12-01', int(id DIV 200))",
        "status": "'Success'",
        "amount": "1",
    }
    populate_table(
        large_warehouse,
        TRANSACTIONS.raw,
        5000,
        tx_id="id",
        sub_id="id % 200",
        **payment_exprs,
    )
    report_df = drift.incremental_vs_rebuild(large_warehouse.release())
    assert collect_sorted_rows(report_df, "calendar_month", "rebuild_collected")[
        -1
    ] == ("2025-12", 5000)
    assert shuffled.count(5000) == 1


def test_mart_looks_up_subscription_segment_once(
    as_if_large, large_warehouse, written_plans
):
    key_exprs = {"customer_id": "id", "source_customer_id": "id"}
    subscription_exprs = {"plan_id": "0", "start_date_key": "20250101", "amount": "10"}
    populate_table(
        large_warehouse,
        tables.FACT_SUBSCRIPTION,
        3,
        sub_id="id",
        **subscription_exprs,
        **key_exprs,
    )
    payment_exprs = {"date_key": "20250102", "amount": "4", "is_success": "true"}
    populate_table(
        large_warehouse,
        tables.FACT_TRANSACTION,
        2,
        tx_id="id",
        sub_id="id",
        **payment_exprs,
    )
    populate_table(
        large_warehouse, tables.DIM_CUSTOMER, 3, country="'Norland'", **key_exprs
    )
    populate_table(
        large_warehouse, tables.DIM_PLAN, 1, plan_id="id", category="'Starter'"
    )
    input_tables = (
        tables.FACT_SUBSCRIPTION,
        tables.FACT_TRANSACTION,
        tables.DIM_CUSTOMER,
        tables.DIM_PLAN,
    )
    mart_df = build_mart_from_star(
        *map(large_warehouse.read, input_tables), scratch=ScratchSpace(as_if_large)
    )
    assert (
        len(
            re.findall(
                r"Join .*source_customer_id#", written_plans[-1] + explain_plan(mart_df)
            )
        )
        == 1
    )
    assert collect_sorted_rows(mart_df) == [
        ("2025-01", "Starter", "Norland", 3, 3, 0, 30, 8)
    ]


def test_new_payments_shuffle_only_matching_subscription_facts(
    large_warehouse, shuffled
):
    populate_table(
        large_warehouse, tables.FACT_SUBSCRIPTION, 5000, sub_id="id", plan_id="id + 1"
    )
    populate_table(
        large_warehouse,
        tables.CLEAN_TRANSACTIONS,
        3,
        source_tx_id="id",
        source_sub_id="id * 3000",
    )
    payments_df, subscriptions_df = map(
        large_warehouse.read, (tables.CLEAN_TRANSACTIONS, tables.FACT_SUBSCRIPTION)
    )
    facts_df = star.build_transaction_facts(
        payments_df, star.prune_subscription_facts(payments_df, subscriptions_df)
    )
    assert collect_sorted_rows(facts_df, "tx_id", "plan_id") == [(0, 1), (1, 3001)]
    assert max(shuffled) < 50


def test_line_outcomes_shuffles_only_batch_records(large_warehouse, shuffled):
    populate_table(
        large_warehouse,
        PROCESSED_LINES,
        2,
        line_id="id",
        target="'raw_transactions'",
        new_id="id + 4999",
    )
    populate_table(
        large_warehouse,
        tables.FACT_SUBSCRIPTION,
        1,
        sub_id="id",
        start_date_key="20250101",
    )
    payment_exprs = {"date_key": "20250102", "amount": "4", "is_success": "true"}
    populate_table(
        large_warehouse,
        tables.FACT_TRANSACTION,
        5000,
        tx_id="id",
        sub_id="0",
        **payment_exprs,
    )
    outcomes_df = line_outcomes(large_warehouse.release())
    assert collect_sorted_rows(outcomes_df) == [
        (0, 4999, "PUBLISHED", 0, 4),
        (1, 5000, "REJECTED", 0, 0),
    ]
    assert max(shuffled) < 50


def test_duplicate_check_without_parents_shuffles_once(as_if_large):
    def get_issues(rows: list[tuple]):
        return find_issues(
            make_df(as_if_large, "id long, name string", rows),
            "id",
            RuleSet([], [F.upper("name")]),
        )

    base_rows = [
        *((n, f"shop {n}") for n in range(500)),
        (500, "SHOP 3"),
        (501, None),
        (502, None),
    ]
    hot_key_rows = [(n, "Shop 9") for n in range(600, 700)]
    assert explain_plan(get_issues(base_rows)).count("Exchange") == 1
    expected = [
        (500, "duplicate of id = 3"),
        *((n, "duplicate of id = 9") for n, _ in hot_key_rows),
    ]
    assert (
        collect_sorted_rows(get_issues(base_rows + hot_key_rows), "record_id", "detail")
        == expected
    )


def test_missing_fact_check_does_not_shuffle_subscriptions(large_warehouse, shuffled):
    populate_table(
        large_warehouse, tables.CLEAN_SUBSCRIPTIONS, 5001, source_sub_id="id"
    )
    populate_table(
        large_warehouse, tables.FACT_SUBSCRIPTION, 5000, sub_id="id", is_active="true"
    )
    input_tables = (
        tables.CLEAN_SUBSCRIPTIONS,
        tables.CLEAN_TRANSACTIONS,
        tables.FACT_SUBSCRIPTION,
        tables.FACT_TRANSACTION,
    )
    assert collect_sorted_rows(
        fact_findings(*map(large_warehouse.read, input_tables)), "record_id"
    ) == [(5000,)]
    assert max(shuffled) < 50


def test_recover_missing_records_shuffles_only_referenced_parents(
    large_warehouse, shuffled
):
    populate_table(
        large_warehouse,
        tables.CLEAN_SUBSCRIPTIONS,
        5000,
        source_sub_id="id",
        start_date="'2025-01-01'",
    )
    payment_exprs = {"tx_date": "'2025-02-01'", "status": "'Success'", "amount": "5"}
    populate_table(
        large_warehouse,
        TRANSACTIONS.raw,
        5000,
        tx_id="id",
        sub_id="id + 4998",
        **payment_exprs,
    )
    release = large_warehouse.release()
    recovered_df = recover_missing_records(
        TRANSACTIONS, release.raw(TRANSACTIONS), release.clean, is_stored=True
    )
    assert collect_sorted_rows(recovered_df, "source_tx_id") == [(0,), (1,)]
    assert max(shuffled) < 50


def test_stale_row_check_does_not_shuffle_unloaded_raw_rows(large_warehouse, shuffled):
    populate_table(large_warehouse, TRANSACTIONS.raw, 5000, tx_id="id", amount="5")
    populate_table(
        large_warehouse,
        tables.CLEAN_TRANSACTIONS,
        2,
        source_tx_id="id",
        amount="5 + id",
    )
    stale_df = drift.stale_clean_rows(large_warehouse.release())
    assert collect_sorted_rows(stale_df) == [
        ("clean_transactions", 1, "amount", "6.00", "5.00")
    ]
    assert max(shuffled) < 50


def test_initial_customer_versions_are_written_without_shuffle(
    spark, warehouse, tmp_path, written_plans
):
    load = Load(
        warehouse,
        Feed(spark, write_export(tmp_path / "export", SAMPLE_EXPORT)).records,
        FIRST_CLOCK,
    )
    load.build([tables.DIM_CUSTOMER])
    assert (
        "valid_from" in written_plans[-1]
        and "hashpartitioning" not in written_plans[-1]
    )
    assert collect_sorted_rows(
        load.draft.read(tables.DIM_CUSTOMER), "source_customer_id"
    ) == [(n,) for n in (1, 2, 3, 5, 8, 9)]


def test_subscription_deduplication_reuses_customer_join_shuffle(
    large_warehouse, shuffled
):
    populate_table(
        large_warehouse,
        tables.CLEAN_CUSTOMERS,
        999,
        source_customer_id="id",
        signup_date="'2024-01-01'",
    )
    populate_table(large_warehouse, tables.CLEAN_PLANS, 1, source_plan_id="id")
    # Each of 1,000 customers has two subscriptions and one duplicate; customer 0 is a hot key with 500 more rows over 50 days.
    start_date_expr = "date_add('2025-01-01', int(IF(id < 3000, id DIV 2000, id % 50)))"
    subscription_exprs = {
        "customer_id": "IF(id < 3000, id % 1000, 0)",
        "plan_id": "0",
        "start_date": start_date_expr,
        "amount": "id + 1",
    }
    populate_table(
        large_warehouse, SUBSCRIPTIONS.raw, 3500, sub_id="id", **subscription_exprs
    )
    release = large_warehouse.release()
    parent_dfs = {
        CUSTOMERS: release.clean(CUSTOMERS),
        PLANS: F.broadcast(release.clean(PLANS)),
    }
    clean_df = clean_records(
        SUBSCRIPTIONS, release.raw(SUBSCRIPTIONS), parent_dfs.get, by_parent=True
    )
    expected_ids = [*range(999), *range(2000, 2999), *range(3002, 3050)]
    assert collect_sorted_rows(clean_df, "source_sub_id", "amount") == [
        (n, n + 1) for n in expected_ids
    ]
    assert sum(row_count > 1500 for row_count in shuffled) == 1
    assert "_salt" in explain_plan(clean_df)
