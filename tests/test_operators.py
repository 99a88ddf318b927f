"""Test the generic operators against brute-force results on data with nulls, ties and skewed keys."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import (
    keep_earliest,
    keep_latest,
    keep_lowest_id,
    with_first_id,
)
from tallyhouse.operators.merge import (
    DuplicateSourceKeyError,
    any_column_differs,
    merge,
    require_unique_keys,
)
from tallyhouse.operators.ordered import (
    events_as_of,
    with_range_chunks,
    with_preceding_max,
    with_preceding_sum,
)
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.operators.skew import salted_join
from tests.support import make_df, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (id, key) rows where about a third of the keys are 0 and a third are null."""
    rng = random.Random(3)
    return [
        (row_id, rng.choice([0, None, rng.randrange(1, 900)]))
        for row_id in range(-1500, 1500)
    ]


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_skewed_keys(
    shuffling, skewed, how
):
    names = {key: f"parent {key}" for key in range(0, 900, 2)}
    df = make_df(shuffling, "id long, key long", skewed)
    joined_df = salted_join(
        df,
        make_df(shuffling, "key long, name string", list(names.items())),
        ["key"],
        how,
        ["id"],
    )
    expected = [
        (row_id, names.get(key))
        for row_id, key in skewed
        if key in names or how == "left"
    ]
    assert collect_sorted_rows(joined_df, "id", "name") == expected
    assert largest_partition_share(joined_df) < 0.15


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        salted_join(
            make_df(spark, "id long, key int", []),
            make_df(spark, "key long", []),
            ["key"],
            "left",
            ["id"],
        )


def test_with_first_id_marks_duplicates_without_partition_skew(shuffling, skewed):
    ids_by_key: dict[int, list[int]] = {}
    for row_id, key in skewed:
        ids_by_key.setdefault(key, []).append(row_id)
    first_ids = {
        key: min(ids)
        for key, ids in ids_by_key.items()
        if key is not None and len(ids) > 1
    }

    result_df = with_first_id(
        make_df(shuffling, "id long, key long", skewed), ["key"], "id"
    )
    assert collect_sorted_rows(result_df, "id", "first_id") == [
        (row_id, first_ids.get(key)) for row_id, key in skewed
    ]
    assert largest_partition_share(result_df) < 0.15


def test_deduplication_preserves_nulls_and_case_of_retained_row(spark):
    df = make_df(
        spark,
        "id long, name string, note string",
        [(2, "A", "x"), (1, "a", None), (3, "b", "y")],
    )
    assert collect_sorted_rows(keep_lowest_id(df, [F.upper("name")], "id")) == [
        (1, "a", None),
        (3, "b", "y"),
    ]


def test_ordered_deduplication_sorts_nulls_first(spark):
    df = make_df(
        spark,
        "key long, at long, tie long",
        [(1, 5, None), (1, 5, -1), (2, 1, 9), (2, 2, None)],
    )
    assert collect_sorted_rows(keep_latest(df, ["key"], ["at", "tie"])) == [
        (1, 5, -1),
        (2, 2, None),
    ]
    assert collect_sorted_rows(keep_earliest(df, ["key"], ["at", "tie"])) == [
        (1, 5, None),
        (2, 1, 9),
    ]


def test_conditional_merge_is_null_safe_and_idempotent(spark):
    schema = "id long, name string, born string"
    target_df = make_df(
        spark,
        schema,
        [(1, "a", "old"), (2, "b", "old"), (3, None, "old"), (4, "d", "old")],
    )
    source_df = make_df(
        spark,
        schema,
        [(1, "A", "new"), (2, None, "new"), (3, None, "new"), (5, None, "new")],
    )

    def upsert(existing_df):
        return merge(
            existing_df,
            source_df,
            ["id"],
            any_column_differs(["name"], ignore_case=["name"]),
            keep=["born"],
        )

    assert collect_sorted_rows(upsert(target_df)) == [
        (1, "a", "old", "UNCHANGED"),
        (2, None, "old", "UPDATED"),
        (3, None, "old", "UNCHANGED"),
        (4, "d", "old", "UNTOUCHED"),
        (5, None, "new", "INSERTED"),
    ]
    assert set(
        collect_sorted_rows(upsert(upsert(target_df).drop("action")), "action")
    ) == {("UNCHANGED",), ("UNTOUCHED",)}


def test_require_unique_keys_rejects_identical_source_rows(spark):
    with pytest.raises(DuplicateSourceKeyError) as exc_info:
        require_unique_keys(make_df(spark, "id long", [(1,), (1,), (2,)]), ["id"])
    assert collect_sorted_rows(exc_info.value.keys) == [(1, 2)]


def test_events_as_of_finds_latest_event_on_or_before_each_date(spark):
    rng = random.Random(5)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(20)]
    events = [(key, day) for key in range(3) for day in rng.sample(days, 4)]
    lookups = [
        (rng.choice([None, 0, 1, 2, 3]), rng.choice([None, *days])) for _ in range(200)
    ]
    expected = {
        (key, day, max(prior_dates))
        for key, day in lookups
        if day
        and (
            prior_dates := [
                event_date
                for event_key, event_date in events
                if event_key == key and event_date <= day
            ]
        )
    }
    lookups_df = make_df(spark, "key long, day date", lookups)
    events_df = make_df(spark, "key long, since date", events)
    assert collect_sorted_rows(
        events_as_of(lookups_df, events_df, "key", "day", "since")
    ) == sorted(expected)


def test_running_totals_carry_across_chunks(shuffling):
    rng = random.Random(7)
    rows = [
        (rng.choice([0, 0, 0, 1, 2]), seq, rng.choice([None, *range(50)]))
        for seq in range(400)
    ]
    expected = []
    for key, seq, _ in rows:
        preceding = [
            value
            for row_key, row_seq, value in rows
            if row_key == key and row_seq < seq and value is not None
        ]
        expected.append((seq, sum(preceding), max(preceding, default=None)))

    chunked_df = with_range_chunks(
        make_df(shuffling, "key long, at long, value long", rows), ["key", "at"]
    )
    summed_df = with_preceding_sum(chunked_df, "total", F.col("value"), ["key"], ["at"])
    result_df = with_preceding_max(summed_df, "peak", F.col("value"), ["key"], ["at"])
    assert chunked_df.filter("key = 0").select("chunk").distinct().count() > 4
    assert collect_sorted_rows(result_df, "at", "total", "peak") == sort_rows(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(11).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 150)]
    cycle = [(201, 202), (202, 203), (203, 201), (202, 201)]
    edges_df = make_df(
        spark, "a long, b long", [*pairwise(chain), *star, *cycle, (300, 300)]
    )
    assert dict(collect_sorted_rows(connected_components(edges_df, "a", "b"))) == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 150), 199], 100),
        **dict.fromkeys([202, 203], 201),
    }


@pytest.mark.parametrize("crowd", [3, 1000])
def test_similar_pairs_match_brute_force_regardless_of_bucket_refinement(spark, crowd):
    rng = random.Random(13)
    words = {
        "".join(rng.choices("ab😀", k=rng.randrange(7))) + rng.choice(["", " Ltd"])
        for _ in range(150)
    }
    rows = [(row_id, text, row_id % 2) for row_id, text in enumerate(sorted(words))]
    expected = [
        (left[0], right[0], distance)
        for left, right in combinations(rows, 2)
        if left[2] == right[2] and (distance := edit_distance(left[1], right[1])) <= 2
    ]
    df = make_df(spark, "number long, name string, city long", rows)
    assert (
        collect_sorted_rows(
            find_similar_pairs(df, "number", "name", ["city"], max_edits=2, crowd=crowd)
        )
        == expected
    )
