"""Document quality rules: compute text metrics once, then evaluate policies with bitwise operations.

The ledger has one narrow row per document, with its metrics and a bitmask of failed rules. Once it is persisted,
new policies, policy comparisons and ablations can run without rescanning the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.llm.text import (
    WORD_PATTERN,
    total_span_length,
    let,
    merged_spans,
    or_empty,
    phrase,
    sliding,
    span,
    extract_words,
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule. `fails` is a SQL predicate on the metrics. Never reuse a `bit`: stored ledgers depend on it."""

    bit: int
    name: str
    fails: str


TOO_SHORT = Rule(0, "too_short", "n_words < 10")
REPEATED_PHRASES = Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
EXCESSIVE_CAPS = Rule(4, "shouting", "100 * n_capitals > 40 * word_chars")
WORD_LENGTH = Rule(
    5, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
FEW_LETTERS = Rule(6, "few_letters", "100 * n_letterless_words > 20 * n_words")
BULLETS = Rule(7, "bullets", "100 * n_bullet_lines > 90 * n_lines")
ELLIPSES = Rule(8, "ellipses", "100 * n_ellipsis_lines > 30 * n_lines")
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    SYMBOLS,
    REPEATED_LINES,
    EXCESSIVE_CAPS,
    WORD_LENGTH,
    FEW_LETTERS,
    BULLETS,
    ELLIPSES,
)


def rule_mask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no `hard` rules and at most `tolerated` of the `soft` rules."""

    version: int
    hard: tuple[Rule, ...]
    soft: tuple[Rule, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return whether a ledger row passes. The query fails if a required rule was not evaluated for the row."""
        required_mask = rule_mask([*self.hard, *self.soft])
        passes_hard = failures.bitwiseAND(rule_mask(self.hard)) == 0
        passes_soft = (
            F.bit_count(failures.bitwiseAND(rule_mask(self.soft))) <= self.tolerated
        )
        missing_rules_error = F.raise_error(
            F.lit(f"the ledger lacks rules that policy {self.version} needs")
        )
        return F.when(
            F.col("evaluated").bitwiseAND(required_mask) == required_mask,
            passes_hard & passes_soft,
        ).otherwise(missing_rules_error)


BASE_POLICY = Policy(1, hard=(TOO_SHORT, REPEATED_PHRASES))
CURRENT_POLICY = Policy(
    2,
    hard=(*BASE_POLICY.hard, SYMBOLS, REPEATED_LINES, EXCESSIVE_CAPS),
    soft=(WORD_LENGTH, FEW_LETTERS, BULLETS, ELLIPSES),
)


def quality_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's `key`, text metrics, and `evaluated` and `failures` bitmasks, without a shuffle.

    Rows are processed independently, so duplicates and null keys are preserved. Null or empty text scores 0 on
    every metric and fails `TOO_SHORT`. A rule whose predicate evaluates to null counts as passed.
    """
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    failure_bits = (
        F.coalesce(F.expr(rule.fails), F.lit(False)).cast("long") * (1 << rule.bit)
        for rule in rules
    )
    # The generator blocks predicate pushdown, so filtering the ledger does not recompute the text metrics.
    metrics_df = docs.select(*key, F.inline(F.array(_text_metrics(or_empty("text")))))
    failures = sum(failure_bits, F.lit(0).cast("long"))
    return metrics_df.withColumns(
        {"evaluated": F.lit(rule_mask(rules)).cast("long"), "failures": failures}
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it to the ledger."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words by `kept_before` and `kept_after`, with the union of each group's failure masks."""
    failures = F.col("failures")
    kept_flags = before.keeps(failures).alias("kept_before"), after.keeps(
        failures
    ).alias("kept_after")
    totals = [F.sum(column).alias(column) for column in ("n_docs", "n_words")]
    return (
        _aggregate_by_mask(ledger)
        .groupBy(*kept_flags)
        .agg(*totals, F.bit_or(failures).alias("failures"))
    )


def ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each policy rule, count the documents that fail it and the documents and words recovered by removing it.

    `sometimes_with` and `always_with` are bitmasks of the other rules failed by any and by all of its failing
    documents, respectively. Both are null if no document fails the rule. An empty ledger returns no rows.
    """
    rules = [
        {"rule": F.lit(r.name), "mask": F.lit(1 << r.bit).cast("long")}
        for r in (*policy.hard, *policy.soft)
    ]
    failures, mask = F.col("failures"), F.col("mask")
    fails_rule = failures.bitwiseAND(mask) != 0
    other_failures = failures.bitwiseAND(F.bitwise_not(mask))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failures)
    return (
        _aggregate_by_mask(ledger)
        .select("*", explode_records(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias(
                "docs_failing"
            ),
            F.sum(F.when(is_recovered, F.col("n_docs")).otherwise(0)).alias(
                "docs_rescued"
            ),
            F.sum(F.when(is_recovered, F.col("n_words")).otherwise(0)).alias(
                "words_rescued"
            ),
            F.bit_or(F.when(fails_rule, other_failures)).alias("sometimes_with"),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def _aggregate_by_mask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("evaluated", "failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _text_metrics(text: Column) -> Column:
    def compute_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_chars(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                sliding(words, REPEAT_WINDOW, phrase), _count_repeated_words
            ),
            "n_lines": F.size(lines),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
            "n_letterless_words": F.regexp_count(
                text, F.lit(r"(?:^|\s)[^\s\p{L}]++(?!\S)")
            ),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•"),
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(extract_words(text).alias("words"), lines_with_words.alias("lines")),
        compute_metrics,
    )


def _count_chars(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent; most texts have none and skip the sort."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, index - 1)["window"],
                F.get(sorted_windows, index + 1)["window"],
            )

        spans = F.transform(
            F.filter(sorted_windows, is_duplicate),
            lambda entry: span(entry["at"], entry["at"] + REPEAT_WINDOW),
        )
        return total_span_length(let(spans, merged_spans))

    indexed_windows = F.transform(
        windows,
        lambda window, index: F.struct(window.alias("window"), index.alias("at")),
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        let(F.sort_array(indexed_windows), count_covered_words),
    ).otherwise(0)
