"""Test the quality ledger's metrics and the policies and ablations computed from its rule bitmasks."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.llm import jobs, quality
from tallyhouse.llm.quality import (
    ablations,
    apply_policy,
    compare_policies,
    rule_mask,
    quality_ledger,
)
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    get_executed_plan,
    split_words,
    write_table,
)
from tests.support import sort_rows, collect_sorted_rows

TEXT_GENERATOR = TextGenerator()
SAMPLES = {
    "clean": TEXT_GENERATOR(40),
    "short": TEXT_GENERATOR(9),
    "loud": TEXT_GENERATOR(40).upper(),
    "loud and noisy": "### ".join(TEXT_GENERATOR.words(30)).upper(),
    "list": "\n".join(f"- {TEXT_GENERATOR(9)}" for _ in range(4)),
    "teaser list": "\n".join(f"- {TEXT_GENERATOR(9)}..." for _ in range(5)),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality_ledger(
        make_documents_df(spark, list(SAMPLES.items()), "name string, text string"),
        key=["name"],
    )


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    starts = [i for i in range(len(words)) if ngram_counts[tuple(words[i : i + 5])] > 1]
    n_repeated = len({start + offset for start in starts for offset in range(5)})
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_job_matches_reference_metrics(spark, tmp_path):
    small_vocab_gen = TextGenerator(1, vocabulary=3)
    texts = [small_vocab_gen(length) for length in range(0, 120, 3)] + [
        f"a b c d e {TEXT_GENERATOR(gap)} a b c d e" for gap in (39, 40)
    ]
    texts += [
        "x\n \nx\n \nx\r\n\nx",
        "😀\u00a0é <b>#&\x0b|",
        TEXT_GENERATOR(10),
        small_vocab_gen(60_000),
        TEXT_GENERATOR(60_000),
        " ",
        None,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    result_df = jobs.quality_verdicts(
        spark,
        write_table(spark, tmp_path, "documents", "doc_id long, text string", rows),
    )
    actual = result_df.collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))


def test_filtering_on_verdict_does_not_recompute_metrics(ledger):
    assert (
        get_executed_plan(apply_policy(ledger).filter("kept")).count("regexp_count")
        <= 1
    )


def test_policy_allows_at_most_one_soft_failure(ledger):
    assert collect_sorted_rows(
        apply_policy(ledger).filter("kept"), "name", "policy_version"
    ) == [("clean", 2), ("list", 2)]


def test_compares_policies_without_document_text(ledger):
    transitions_df = compare_policies(
        ledger, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    expected = [(False, False, 1), (True, False, 3), (True, True, 2)]
    assert (
        collect_sorted_rows(transitions_df, "kept_before", "kept_after", "n_docs")
        == expected
    )


def test_ablation_recovers_documents_rejected_only_by_that_rule(ledger):
    report = {row.rule: tuple(row[1:]) for row in ablations(ledger).collect()}
    symbols_mask, caps_mask, ellipses_mask = (
        rule_mask([rule])
        for rule in (quality.SYMBOLS, quality.EXCESSIVE_CAPS, quality.ELLIPSES)
    )
    assert report["shouting"] == (2, 1, 40, symbols_mask, 0)
    assert report["symbols"] == (1, 0, 0, caps_mask, caps_mask)
    assert report["bullets"] == (2, 1, 50, ellipses_mask, 0)
    assert report["few_letters"] == (0, 0, 0, None, None)


def test_rejects_ledger_missing_policy_rules(spark):
    stale_ledger_df = quality_ledger(
        make_documents_df(spark, [(1, "text")]), quality.BASE_POLICY.hard
    )
    with pytest.raises(SparkRuntimeException, match="lacks rules"):
        apply_policy(stale_ledger_df).collect()


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality_ledger(
            make_documents_df(spark, []),
            [quality.TOO_SHORT, quality.Rule(0, "other", "n_words > 5")],
        )


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = quality_ledger(make_documents_df(spark, []))
    assert apply_policy(ledger_df).isEmpty() and ablations(ledger_df).isEmpty()
