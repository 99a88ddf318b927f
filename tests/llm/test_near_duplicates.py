"""Test that signatures estimate weighted Jaccard similarity and clusters match an all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.bagminhash import (
    Bags,
    intersection_weights,
    shingle_bags,
    signatures,
)
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    TextGenerator,
    ascii_lower,
    make_documents_df,
    get_executed_plan,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def count_shingles(text: str | None) -> Counter:
    words = split_words(ascii_lower(text))
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    for (left_id, left_bag), (right_id, right_bag) in combinations(bags, 2):
        intersection = sum(
            min(left_bag[shingle], right_bag[shingle])
            for shingle in min(left_bag, right_bag, key=len)
        )
        if intersection and 5 * intersection >= 4 * (
            left_bag.total() + right_bag.total() - intersection
        ):
            min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                doc_id: min_id if cluster == max_id else cluster
                for doc_id, cluster in cluster_ids.items()
            }
    return sort_rows((doc_id, cluster_ids[doc_id]) for doc_id, _ in rows)


@pytest.mark.parametrize(
    ("ones", "others"),
    [
        ([1, 1, 1], [1, 1, 2]),
        ([5], [7]),
        ([1000, 1], [3, 900]),
        ([3] * 500, [4] * 500),
        ([2**20], [2**20 + 2**18]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(ones, others):
    elements = np.tile(np.arange(len(ones), dtype=np.uint64), 2)
    left_sig, right_sig = signatures(
        Bags(2, np.repeat([0, 1], len(ones)), elements, np.array(ones + others)), 20_000
    )
    similarity = np.minimum(ones, others).sum() / np.maximum(ones, others).sum()
    assert np.mean(left_sig == right_sig) == pytest.approx(similarity, abs=0.012)


def test_signature_is_independent_of_batch():
    texts = [TextGenerator(1)(300), "one", None, TextGenerator(2)(3000)]
    batch_signatures = signatures(shingle_bags(pa.array(texts), 5), 128)
    for text, expected in zip(texts, batch_signatures):
        assert (
            signatures(shingle_bags(pa.array([text], pa.string()), 5), 128)[0]
            == expected
        ).all()


def test_intersection_weights_match_multiset_intersection():
    text_gen = TextGenerator(vocabulary=2)
    left_texts, right_texts = (
        [text_gen(length) for length in range(0, 200, 7)] for _ in range(2)
    )
    weights = intersection_weights(
        shingle_bags(pa.array(left_texts), 5), shingle_bags(pa.array(right_texts), 5)
    )
    assert weights.tolist() == [
        (count_shingles(left) & count_shingles(right)).total()
        for left, right in zip(left_texts, right_texts)
    ]


@pytest.mark.parametrize("crowd", [2, 32])
def test_clusters_match_brute_force(spark, crowd):
    text_gen = TextGenerator(3)
    original, chain_words, threshold_words = map(text_gen.words, (120, 200, 54))
    boilerplate = text_gen(60)
    long_text = text_gen(30_000)

    def replace_random_words(count: int) -> str:
        positions = text_gen.random.sample(range(len(original)), count)
        return " ".join(
            text_gen(1) if i in positions else word for i, word in enumerate(original)
        )

    texts = [replace_random_words(1 + n % 4) for n in range(60)]
    texts += [f"{boilerplate} {text_gen(length)}" for length in range(2, 50)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:44]),
        " ".join(threshold_words[11:]),
    ]
    texts += ["la " * 100, "la " * 85, "la " * 40, long_text, f"{long_text} end"]
    texts += ["Two  Words", "two\nwords", "two", "", " ", None, None]
    text_gen.random.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (None, long_text),
        (500, "twice over"),
        (500, "twice over"),
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(crowd=crowd)
        )
    ) == brute_force_clusters(rows)


def test_large_groups_are_clustered_without_all_pairs_comparison(spark, monkeypatch):
    text_gen = TextGenerator(4)
    candidate_dfs = []
    original_verified = near_duplicates._verified

    def spy(pairs_df, *args):
        candidate_dfs.append(pairs_df)
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy)
    original = text_gen(100)
    boilerplate = text_gen(100)
    texts = [f"{original} {text_gen(2)}" for _ in range(1000)] + [
        f"{boilerplate} {n} {text_gen(19)}" for n in range(1000)
    ]
    cluster_sizes = Counter(
        collect_sorted_rows(
            cluster_near_duplicates(make_documents_df(spark, list(enumerate(texts)))),
            "class_id",
        )
    )
    assert cluster_sizes[(0,)] == 1000 and len(cluster_sizes) == 1001
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 2 * len(texts)


def test_bloom_filter_prunes_single_document_shingles_before_shuffle(
    spark, monkeypatch
):
    text_gen = TextGenerator(5)
    shuffled_counts = []
    original_staged = near_duplicates.staged

    def spy(df):
        staged_df = original_staged(df)
        if "is_common" in df.columns:
            shuffled_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(near_duplicates, "staged", spy)
    boilerplate = text_gen(60)
    shared_passage = text_gen(100)
    texts = [f"{boilerplate} {n} {text_gen(100)}" for n in range(100)] + [
        f"{boilerplate} {shared_passage} {n}" for n in range(2)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts))).select("doc_id", "text")
    buckets = collect_sorted_rows(
        near_duplicates._rare_shingle_buckets(docs_df, SimilarityConfig())
    )
    assert buckets and shuffled_counts[0] < 500

    monkeypatch.setattr(
        near_duplicates, "_bloom_filter", lambda shingles: np.full(1, -1)
    )
    assert (
        collect_sorted_rows(
            near_duplicates._rare_shingle_buckets(docs_df, SimilarityConfig())
        )
        == buckets
        and shuffled_counts[1] > 10_000
    )


def test_hot_bucket_leader_limit_applies_before_shuffle_at_max_leaders(spark):
    columns = [
        "id AS doc_id",
        "id % 2 AS bucket",
        "id AS class_id",
        "id % 5 AS main",
        "id AS weight",
        "9 AS heaviest",
    ]
    members_df = spark.range(10**6).selectExpr(*columns)
    leaders_df = near_duplicates._select_leaders(
        members_df, near_duplicates._MOST_LEADERS + 1
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(leaders_df))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = TextGenerator()(50)
    docs_df = make_documents_df(
        spark,
        [
            (2, text),
            (1, f"{text} more"),
            (1, f"{text} more"),
            (None, text),
            (3, None),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "rank") == [
        (doc_id, "my rank") for doc_id in (None, 1, 3, 4)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
