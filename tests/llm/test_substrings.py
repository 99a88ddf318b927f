"""Test substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.automaton import matching_statistics, build_repeats_automaton
from tallyhouse.llm.substrings import remove_repeats
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    sha256,
    split_words,
    write_table,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized:
        starts = (
            i for i in range(len(words)) if counts[tuple(words[i : i + window])] > 1
        )
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), sha256(deduplicated_text))
        )
    return sort_rows(results)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.text("ab", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abc", max_size=15),
)
def test_matching_statistics_are_longest_repeated_suffix_lengths(passages, text):
    def is_repeated(substring: str) -> bool:
        return (
            sum(
                copies * passage.startswith(substring, i)
                for passage, copies in passages
                for i in range(12)
            )
            > 1
        )

    ends = range(1, len(text) + 1)
    expected = [
        max(
            (end - start for start in range(end) if is_repeated(text[start:end])),
            default=0,
        )
        for end in ends
    ]
    assert (
        list(matching_statistics(build_repeats_automaton(passages), text)) == expected
    )


def test_job_removes_exactly_the_repeated_ngrams(spark, tmp_path):
    text_gen = TextGenerator(1)
    licence = text_gen(200)
    at_threshold = text_gen(35)
    below_threshold = text_gen(34)
    self_repeat = text_gen(40)
    long_text = text_gen(20_000)
    texts = [f"{text_gen(n)}\n{licence}\t{text_gen(60 - n)}" for n in range(60)]
    texts += [
        f"{n} {passage} {n}"
        for n in range(2)
        for passage in (at_threshold, below_threshold)
    ]
    texts += [
        f"{self_repeat} between {self_repeat}",
        "la " * 35,
        "li " * 36,
        "lo lu " * 3000,
        long_text,
        f"start {long_text[5000:]}",
    ]
    texts += ["short copy", "short copy", at_threshold.upper(), "é\u00a0ü 😀", "", None]
    rows = [
        *enumerate(texts),
        (None, self_repeat),
        (None, text_gen(50)),
        *[(900, text_gen(40))] * 2,
        (901, self_repeat),
        (901, "other"),
    ]
    folder = write_table(spark, tmp_path, "documents", "doc_id long, text string", rows)
    assert collect_sorted_rows(
        jobs.repeated_passages(spark, folder)
    ) == reference_substring_dedup(rows, 35)


@pytest.mark.parametrize(
    ("window", "common_passages", "crowd"), [(9, 0, 10**6), (10, 3, 4), (1, 1, 1)]
)
def test_result_is_independent_of_routing_parameters(
    spark, window, common_passages, crowd
):
    text_gen = TextGenerator(2, vocabulary=3)
    shared_passage = text_gen(25)
    rows = [
        (n, f"{text_gen(3 * n)} {shared_passage * (n % 2)} {text_gen(n)} {n}")
        for n in range(60)
    ]
    result = remove_repeats(
        make_documents_df(spark, rows), window, common_passages, crowd
    ).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            sha256(" ".join(split_words(row.text))),
        )
        for row in result
    )
    assert sort_rows(actual) == reference_substring_dedup(rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, [(1, " one\n\ntwo a b c three\tfour "), (2, "a  b\nc"), (3, None)]
    )
    assert collect_sorted_rows(
        remove_repeats(docs_df, window=3), "doc_id", "text", "spans"
    ) == [
        (1, " one\n\ntwo three\tfour ", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
