"""Declarative data-quality rules.

All rules for a table are evaluated in one pass: rows are joined once to each parent and once to their
duplicate groups, after which every rule is a plain column expression. Both kinds of join are salted, because
unvalidated data can be heavily skewed toward a single parent or a single duplicated row.
If duplicates share a parent, the parent join's shuffle is reused to detect them, except for hot keys.
Tables without parents need a single shuffle on the natural key, again except for hot keys.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    all_not_null,
    any_of,
    is_true,
    explode_records,
)
from tallyhouse.operators.dedup import find_duplicate_keys, with_first_id
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import HotKeys, salted_join


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level check. `broken` is true for rows that violate it, and `detail` is the issue message.

    A rule that lists all its input columns in `reads` is evaluated before any shuffle, unless it reads parent columns.
    """

    issue_type: str
    broken: Column
    detail: Column
    detail_key: str = ""
    reads: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class ParentReference:
    """A foreign key from `column` to the unique `key` of table `name`, whose `attributes` are available to rules."""

    column: str
    name: str
    rows: DataFrame
    key: str
    attributes: Sequence[str] = ()
    detail_key: str = ""
    hot: HotKeys | None = None


@dataclass(frozen=True, eq=False)
class RuleSet:
    """All data-quality checks for one table.

    A row gets at most one issue per type and detail key. If rules share both, the first violated rule supplies
    the message. Every parent must exist, and all but the first row with the same `natural_key` are duplicates.
    """

    rules: Sequence[Rule]
    natural_key: Sequence[ColumnOrName]
    parents: Sequence[ParentReference] = ()


def format_detail(*parts: str | Column) -> Column:
    """Concatenate literal text and column values into an issue message."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def combine_rules(*rules: Rule) -> Rule:
    """Combine rules of the same issue type into one rule whose message lists every violation."""
    details = F.concat_ws(", ", *(F.when(rule.broken, rule.detail) for rule in rules))
    return Rule(
        rules[0].issue_type,
        any_of(rule.broken for rule in rules),
        details,
        reads=_get_input_columns(*rules),
    )


def not_null(*columns: str) -> Rule:
    return combine_rules(
        *(
            Rule("NULL_VALUE", F.isnull(name), F.lit(f"{name} IS NULL"), reads=[name])
            for name in columns
        )
    )


def one_of(column: str, allowed: Sequence[str]) -> Rule:
    return Rule(
        "INVALID_CATEGORY",
        ~F.col(column).isin(*allowed),
        _format_column_value(column),
        reads=[column],
    )


def in_range(column: str, min_date: date, max_date: date) -> Rule:
    return Rule(
        "DATE_OUT_OF_RANGE",
        ~F.col(column).between(min_date, max_date),
        _format_column_value(column),
        reads=[column],
    )


def not_negative(column: str) -> Rule:
    return Rule(
        "NEGATIVE_NUMBER",
        F.col(column) < 0,
        _format_column_value(column),
        reads=[column],
    )


def positive(column: str) -> Rule:
    return Rule(
        "NEGATIVE_NUMBER",
        F.col(column) <= 0,
        _format_column_value(column),
        reads=[column],
    )


def not_before(
    column: str, other: str, issue_type: str = "DATE_LOGIC_ERROR_DATES"
) -> Rule:
    return Rule(
        issue_type,
        F.col(column) < F.col(other),
        _format_comparison(column, "<", other),
        reads=[column, other],
    )


def not_after(
    column: str, other: str, issue_type: str = "DATE_LOGIC_ERROR_DATES"
) -> Rule:
    return Rule(
        issue_type,
        F.col(column) > F.col(other),
        _format_comparison(column, ">", other),
        reads=[column, other],
    )


def find_issues(df: DataFrame, id_column: str, rule_set: RuleSet) -> DataFrame:
    """Return one row per issue, with `record_id`, `issue_type`, `detail_key` and `detail`."""
    df, rules = _evaluate_before_shuffle(
        df, [*_merge_rules_by_issue(rule_set), _duplicate_rule(id_column)]
    )
    issues = explode_records(
        {
            "issue_type": F.lit(rule.issue_type),
            "detail_key": F.lit(rule.detail_key),
            "detail": F.when(rule.broken, rule.detail),
        }
        for rule in rules
    )
    invalid_df = _with_parents_and_first_id(df, id_column, rule_set).filter(
        any_of(rule.broken for rule in rules)
    )
    return invalid_df.select(F.col(id_column).alias("record_id"), issues).filter(
        F.col("detail").isNotNull()
    )


def with_issue_count(df: DataFrame, id_column: str, rule_set: RuleSet) -> DataFrame:
    """Add `issue_count` (the number of issues `find_issues` reports for the row) and `is_duplicate`."""
    duplicate_rule = _duplicate_rule(id_column)
    violation_flags = (
        is_true(rule.broken).cast("int")
        for rule in [*_merge_rules_by_issue(rule_set), duplicate_rule]
    )
    return _with_parents_and_first_id(df, id_column, rule_set).select(
        *df.columns,
        reduce(operator.add, violation_flags).alias("issue_count"),
        is_true(duplicate_rule.broken).alias("is_duplicate"),
    )


def summarize_issues(df: DataFrame, key_column: str, rule_set: RuleSet) -> DataFrame:
    """Return, per issue type, the number of `violations` and their `lowest` and `highest` `key_column` values.

    Intended for tables without a row id. `key_column` must be part of the natural key, so that its value
    does not depend on which duplicate is treated as the original.
    """
    totals_df = _join_parents(df, rule_set.parents, spread_by=df.columns).select(
        explode_records(
            {
                "issue_type": F.lit(rule.issue_type),
                "violations": F.count_if(rule.broken),
                "lowest": F.min(F.when(rule.broken, F.col(key_column))),
                "highest": F.max(F.when(rule.broken, F.col(key_column))),
            }
            for rule in _merge_rules_by_issue(rule_set)
        )
    )
    duplicate_totals_df = find_duplicate_keys(df, rule_set.natural_key).select(
        F.lit("DUPLICATE").alias("issue_type"),
        F.zeroifnull(F.sum(F.col("row_count") - 1)).alias("violations"),
        F.min(key_column).alias("lowest"),
        F.max(key_column).alias("highest"),
    )
    return union_all([totals_df, duplicate_totals_df])


def _format_column_value(column: str) -> Column:
    return format_detail(f"{column} = ", F.col(column))


def _format_comparison(column: str, op: str, other: str) -> Column:
    return format_detail(
        f"{column} (", F.col(column), f") {op} {other} (", F.col(other), ")"
    )


def _duplicate_rule(id_column: str) -> Rule:
    first_id = F.col("first_id")
    return Rule(
        "DUPLICATE",
        F.col(id_column) > first_id,
        format_detail(f"duplicate of {id_column} = ", first_id),
    )


def _foreign_key_rule(parent: ParentReference) -> Rule:
    is_missing = F.isnotnull(parent.column) & F.isnull(f"_found_{parent.column}")
    detail = format_detail(
        _format_column_value(parent.column), f" not found in {parent.name}"
    )
    return Rule("MISSING_FK", is_missing, detail, parent.detail_key)


def _merge_rules_by_issue(rule_set: RuleSet) -> list[Rule]:
    """Return the row-level and foreign key rules, merged into one rule per issue type and detail key."""
    rules_by_issue: dict[tuple[str, str], list[Rule]] = {}
    for rule in [*rule_set.rules, *map(_foreign_key_rule, rule_set.parents)]:
        rules_by_issue.setdefault((rule.issue_type, rule.detail_key), []).append(rule)
    return [reduce(_coalesce_rules, group) for group in rules_by_issue.values()]


def _coalesce_rules(rule: Rule, fallback: Rule) -> Rule:
    detail = F.when(rule.broken, rule.detail).otherwise(fallback.detail)
    return Rule(
        rule.issue_type,
        rule.broken | fallback.broken,
        detail,
        rule.detail_key,
        _get_input_columns(rule, fallback),
    )


def _get_input_columns(*rules: Rule) -> list[str]:
    """Return the input columns of all the rules, or an empty list if any rule does not declare its inputs."""
    return (
        [column for rule in rules for column in rule.reads]
        if all(rule.reads for rule in rules)
        else []
    )


def _evaluate_before_shuffle(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Sequence[Rule]]:
    """Precompute the rules that only read columns of `df`, returning the updated DataFrame and rules.

    Those rules are rewritten to look up their result in `_details`. A valid row then carries a single null
    through the shuffles instead of the columns that only those rules read.
    """
    local_rules = [
        rule for rule in rules if rule.reads and set(rule.reads) <= set(df.columns)
    ]
    if not local_rules:
        return df, rules

    def to_lookup_rule(rule: Rule) -> Rule:
        detail = F.get("_details", local_rules.index(rule))
        return Rule(rule.issue_type, detail.isNotNull(), detail, rule.detail_key)

    details = F.when(
        any_of(rule.broken for rule in local_rules),
        F.array(*(F.when(rule.broken, rule.detail) for rule in local_rules)),
    )
    return df.withColumn("_details", details), [
        to_lookup_rule(rule) if rule in local_rules else rule for rule in rules
    ]


def _with_parents_and_first_id(
    df: DataFrame, id_column: str, rule_set: RuleSet
) -> DataFrame:
    """Add the parent attributes and `first_id`, which is lower than the row's own id only for duplicates."""

    def enrich_salted(
        subset_df: DataFrame, parents: Sequence[ParentReference]
    ) -> DataFrame:
        return with_first_id(
            _join_parents(subset_df, parents, [id_column]),
            rule_set.natural_key,
            id_column,
            origin=subset_df,
        )

    key = rule_set.natural_key
    first_id = F.when(
        all_not_null(key), F.min(id_column).over(Window.partitionBy(*key))
    )
    if not rule_set.parents:
        is_hot = HotKeys(lambda: df, key).contain(*key)
        return (
            df.filter(~is_hot)
            .withColumn("first_id", first_id)
            .unionByName(enrich_salted(df.filter(is_hot), ()))
        )
    first_parent, *other_parents = rule_set.parents
    if first_parent.column not in [part for part in key if isinstance(part, str)]:
        return enrich_salted(df, rule_set.parents)
    hot_keys = first_parent.hot or HotKeys(lambda: df, [first_parent.column])
    unsalted_df = df.filter(~hot_keys.contain(first_parent.column)).join(
        _build_parent_lookup(first_parent), first_parent.column, "left"
    )
    salted_df = enrich_salted(
        df.filter(hot_keys.contain(first_parent.column)),
        [replace(first_parent, hot=hot_keys)],
    )
    return _join_parents(
        unsalted_df.withColumn("first_id", first_id).unionByName(salted_df),
        other_parents,
        [id_column],
        df,
    )


def _join_parents(
    df: DataFrame,
    parents: Iterable[ParentReference],
    spread_by: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    joined_df = df
    hot_key_source = df if origin is None else origin
    for parent in parents:
        joined_df = salted_join(
            joined_df,
            _build_parent_lookup(parent),
            [parent.column],
            "left",
            spread_by,
            origin=parent.hot or hot_key_source,
        )
    return joined_df


def _build_parent_lookup(parent: ParentReference) -> DataFrame:
    return parent.rows.select(
        F.col(parent.key).alias(parent.column),
        F.lit(True).alias(f"_found_{parent.column}"),
        *parent.attributes,
    )
