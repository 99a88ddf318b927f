"""Test that winnowing finds every occurrence of every benchmark n-gram."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, jobs
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    TextGenerator,
    ascii_lower,
    make_documents_df,
    sha256,
    write_table,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(
    text: str | None, items: list[tuple], window: int = 10
) -> tuple[int, int, set]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        length = min(window, len(item))
        ngrams = {
            item[start : start + length] for start in range(len(item) - length + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + length] in ngrams
        ):
            matched_positions.update(range(start, start + length))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), matched_ids - {None}


def test_job_matches_brute_force_search(spark, tmp_path):
    text_gen = TextGenerator()
    question = text_gen.words(30)
    null_id_text = text_gen(12)
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (2, "Élan, vital!"),
        (3, "?!"),
        (4, None),
    ]
    items += [(None, null_id_text), items[0]]
    texts = [
        f"{text_gen(i)} {' '.join(question[i : i + n])} {text_gen(i % 3)}"
        for i in range(21)
        for n in (9, 10)
    ]
    texts += [
        "_-".join(question).upper(),
        "ÉLAN VITAL",
        "élan vital",
        f"{text_gen(40_000)} {null_id_text}",
        "",
        None,
    ]
    texts += [
        f"{text_gen(offset)} {' '.join(question[:10])} {text_gen(20)}"
        for offset in range(245, 259)
    ]
    rows = [*enumerate(texts), (None, null_id_text), (1, texts[1]), (1, "other")]
    write_table(spark, tmp_path, "benchmark", ITEM_SCHEMA, items)
    folder = write_table(spark, tmp_path, "documents", "doc_id long, text string", rows)

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        n_words, n_hit, matched_ids = reference_contamination(text, items)
        return (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            sha256(",".join(sorted(map(str, matched_ids)))),
            n_hit > 0,
        )

    assert collect_sorted_rows(
        jobs.benchmark_contamination(spark, folder)
    ) == sort_rows(expected_row(*row) for row in rows)


@pytest.mark.parametrize(("gram", "broadcast_limit"), [(1, 10**6), (4, 0)])
def test_hash_ties_miss_no_matches_with_or_without_broadcast(
    spark, monkeypatch, gram, broadcast_limit
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    text_gen = TextGenerator(1, vocabulary=2)
    items = [(n, text_gen(n)) for n in (6, 8, 9, 14)]
    rows = [(n, text_gen(n)) for n in range(80)]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, ITEM_SCHEMA, items),
        window=8,
        gram=gram,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, set(row["items"]))
        for row in sorted(result_df.collect())
    ]
    assert actual == [
        (doc_id, *reference_contamination(text, items, 8)) for doc_id, text in rows
    ]


def test_winnowing_keeps_about_a_third_of_ngrams(spark):
    words_df = make_df(spark, "words array<string>", [(TextGenerator().words(6000),)])
    assert winnow(words_df, F.col("words"), [10], 6).count() == pytest.approx(
        2000, rel=0.1
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "the answer"),
            (1, "clean"),
            (None, "The answer!"),
            (None, "fine"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, ITEM_SCHEMA, [(1, "the answer")])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "fine"),
        (1, "clean"),
        (2, None),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_df(spark, ITEM_SCHEMA, [])
        )
    ) == [(1, 2, [], 0, [])]
    assert find_contamination(
        make_documents_df(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a b")])
    ).isEmpty()
