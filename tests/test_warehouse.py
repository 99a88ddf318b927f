"""Test atomic multi-table publishing and constraint enforcement."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.model.table import BIGINT, TEXT, Field, Table, partition_by_id_range
from tallyhouse.operators.constraints import ViolatedConstraint, ConstraintViolation
from tallyhouse.operators.merge import any_column_differs, merge_changes
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import ConcurrentWriteError
from tests.support import make_df, collect_sorted_rows

SHOPS = Table(
    "clean",
    "shops",
    (Field("id", BIGINT), Field("kind", TEXT, allowed=("web", "mall"))),
    key=("id",),
    partition=partition_by_id_range("id"),
)
SHELVES = Table(
    "clean",
    "shelves",
    (
        Field("shelf_id", BIGINT),
        Field("aisle", BIGINT, positive=True),
        Field("side", TEXT),
        Field("shop_id", BIGINT, required=False, references=SHOPS),
    ),
    key=("aisle", "side"),
    surrogate="shelf_id",
)


def test_draft_is_isolated_until_published_and_old_releases_stay_readable(
    spark, warehouse
):
    warehouse.replace(SHOPS, make_df(spark, SHOPS.schema, [(1, "web")]))
    draft = warehouse.draft()
    draft.append(SHOPS, make_df(spark, SHOPS.schema, [(2, "mall")]))
    draft.replace(SHELVES, make_df(spark, SHELVES.schema, [(1, 1, "left", 2)]))
    assert (warehouse.read(SHOPS).count(), warehouse.read(SHELVES).count()) == (1, 0)

    draft.publish()
    assert (warehouse.read(SHOPS).count(), warehouse.read(SHELVES).count()) == (2, 1)
    assert collect_sorted_rows(warehouse.release(1).read(SHOPS)) == [(1, "web")]


def test_only_one_concurrent_draft_can_be_published(warehouse):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.progress["writer"], second_draft.progress["writer"] = "winner", "loser"
    first_draft.publish()
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish()
    assert warehouse.release().progress == {"writer": "winner"}


def test_upsert_partitions_new_table_and_rewrites_only_changed_partition(
    spark, warehouse
):
    shops = [(id_range * 2**28 + n, "web") for id_range in range(3) for n in range(2)]
    updated_shop = (0, "mall")

    def upsert(batch: list[tuple]) -> list[list[tuple]]:
        draft = warehouse.draft()
        merge_fn = partial(
            merge_changes, key=SHOPS.key, replace_when=any_column_differs(["kind"])
        )
        draft.upsert(SHOPS, make_df(spark, SHOPS.schema, batch), merge_fn)
        results = [
            collect_sorted_rows(read_fn(SHOPS))
            for read_fn in (draft.written, draft.changes, draft.superseded)
        ]
        draft.publish()
        return results

    assert upsert(shops) == [shops, shops, []]
    assert len(warehouse.release().folders[SHOPS.full_name]) == 3
    assert upsert([]) == upsert(shops) == [[], [], []]
    assert upsert([updated_shop, *shops[1:]]) == [
        [updated_shop, shops[1]],
        [updated_shop],
        shops[:1],
    ]
    assert collect_sorted_rows(warehouse.read(SHOPS)) == [updated_shop, *shops[1:]]


def test_unpartitioned_table_is_partitioned_on_next_upsert(spark, warehouse):
    warehouse.replace(
        replace(SHOPS, partition=None),
        make_df(spark, SHOPS.schema, [(1, "web"), (2**28, "web")]),
    )
    draft = warehouse.draft()
    draft.upsert(SHOPS, make_df(spark, SHOPS.schema, [(1, "mall")]))
    assert (
        collect_sorted_rows(draft.read(SHOPS)) == [(1, "mall"), (2**28, "web")]
        and len(draft.folders[SHOPS.full_name]) == 2
    )


def test_publish_removes_draft_intermediate_results(spark, warehouse):
    draft = warehouse.draft()
    [file] = draft.scratch.store(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).exists()
    draft.publish()
    assert not Path(file.removeprefix("file://")).exists()


def test_row_constraint_violations_are_reported_with_counts(spark, warehouse):
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.replace(
            SHOPS,
            make_df(spark, SHOPS.schema, [(1, "Web"), (2, ""), (3, None), (4, "web")]),
        )
    assert exc_info.value.counts == {
        ViolatedConstraint("clean.shops", "kind", "DOMAIN"): 2,
        ViolatedConstraint("clean.shops", "kind", "NOT_NULL"): 1,
    }


@pytest.mark.parametrize(
    ("shelves", "broken"),
    [
        ([(1, 1, "left", 1), (65, 1, "right", -1), (-63, 65, "left", None)], {}),
        (
            [(1, 63, "left", 1), (2, 63, "left", 1), (3, 63, "left", 1)],
            {("aisle, side", "UNIQUE"): 2},
        ),
        ([(-1, 1, "left", 1), (-1, 2, "left", 1)], {("shelf_id", "UNIQUE"): 1}),
        (
            [(1, 1, "left", 2), (2, 2, "left", 2), (3, 3, "left", 3)],
            {("shop_id", "REFERENCE"): 2},
        ),
    ],
)
def test_unique_and_foreign_key_constraints_are_checked(
    spark, warehouse, shelves, broken
):
    warehouse.replace(SHOPS, make_df(spark, SHOPS.schema, [(1, "web"), (-1, "web")]))
    draft = warehouse.draft()
    draft.replace(SHELVES, make_df(spark, SHELVES.schema, shelves))
    violation_counts = {}
    try:
        draft.check_keys([SHELVES])
    except ConstraintViolation as violation:
        violation_counts = {
            (constraint.column, constraint.kind): count
            for constraint, count in violation.counts.items()
        }
    assert violation_counts == broken


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        checkpoint_dir = str(tmp_path)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert f"/{Path(checkpoint_dir).name}/" in file
