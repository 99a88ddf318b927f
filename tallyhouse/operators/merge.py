"""Upserts on plain DataFrames.

These avoid full outer joins, which force Spark to shuffle both sides. If the source is small enough to be
broadcast, only the target's key columns are shuffled, to find the new keys in the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.operators.dedup import find_duplicate_keys


class DuplicateSourceKeyError(ValueError):
    """Raised when a merge source has duplicate keys. `keys` lists those keys with their row counts."""

    def __init__(self, key: Sequence[str], duplicates_df: DataFrame) -> None:
        super().__init__(f"the source repeats values of {', '.join(key)}")
        self.keys = duplicates_df


def old(column: str) -> Column:
    """Reference a target column in a merge condition."""
    return F.col(f"old.{column}")


def new(column: str) -> Column:
    """Reference a source column in a merge condition."""
    return F.col(f"new.{column}")


def any_column_differs(
    columns: Sequence[str], ignore_case: Sequence[str] = ()
) -> Column:
    """Return a null-safe merge condition that is true when target and source differ in any of `columns`."""

    def is_equal(column: str) -> Column:
        if column in ignore_case:
            return F.upper(old(column)).eqNullSafe(F.upper(new(column)))
        return old(column).eqNullSafe(new(column))

    return any_of(~is_equal(column) for column in columns)


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    replace_when: Column | bool = True,
    keep: Sequence[str] = (),
    all_offered: bool = False,
) -> DataFrame:
    """Upsert `source` into `target` and return all rows, with each row's outcome in an `action` column.

    A source row with a new key is INSERTED. A matched target row is UPDATED if `replace_when` is
    true, preserving the columns in `keep`; otherwise it is UNCHANGED. Target rows with no match
    in the source are UNTOUCHED.

    Both sides must have unique keys, so the join cannot be skewed. Duplicate keys are not silently dropped:
    they appear more than once in the output. Call `require_unique_keys` first to reject such a source.

    Set `all_offered` if the source contains every target key. Each side is then scanned once instead of twice.
    """
    if all_offered:
        return _merge_source_rows(target, source, key, replace_when, keep)
    is_matched = new("_offered").isNotNull()
    action = (
        F.when(~is_matched, "UNTOUCHED")
        .when(F.lit(replace_when), "UPDATED")
        .otherwise("UNCHANGED")
    )

    def merge_column(column: str) -> Column:
        if column in key or column in keep:
            return old(column)
        return (
            F.when(F.col("action") == "UPDATED", new(column))
            .otherwise(old(column))
            .alias(column)
        )

    joined_df = target.alias("old").join(
        source.withColumn("_offered", F.lit(True)).alias("new"), list(key), "left"
    )
    existing_df = joined_df.withColumn("action", action).select(
        *map(merge_column, target.columns), "action"
    )
    return existing_df.unionByName(
        _find_inserts(target, source, key).withColumn("action", F.lit("INSERTED"))
    )


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    replace_when: Column | bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return only the rows that `merge` would insert or update.

    Unconditional overwrites and insert-only merges do not read the target's non-key values. The target is scanned
    once and pre-filtered to the source's keys, so with a small source no other target rows are shuffled.
    """
    if replace_when is True and not keep:
        return source.select(*target.columns)
    matched_df = target.join(source.select(*key), list(key), "left_semi").select(
        *target.columns
    )
    if replace_when is False:
        return _find_inserts(matched_df, source, key)
    is_new = old("_stored").isNull()

    def merge_column(column: str) -> Column:
        return (
            F.when(is_new, new(column)).otherwise(old(column)).alias(column)
            if column in keep
            else new(column)
        )

    joined_df = source.alias("new").join(
        matched_df.withColumn("_stored", F.lit(True)).alias("old"), list(key), "left"
    )
    return joined_df.filter(is_new | F.lit(replace_when)).select(
        *map(merge_column, target.columns)
    )


def require_unique_keys(source: DataFrame, key: Sequence[str]) -> None:
    """Raise `DuplicateSourceKeyError` if any source rows share a key, even if the rows are identical."""
    duplicates_df = find_duplicate_keys(source, key)
    if not duplicates_df.isEmpty():
        raise DuplicateSourceKeyError(key, duplicates_df)


def _merge_source_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    replace_when: Column | bool,
    keep: Sequence[str],
) -> DataFrame:
    action = (
        F.when(old("_stored").isNull(), "INSERTED")
        .when(F.lit(replace_when), "UPDATED")
        .otherwise("UNCHANGED")
    )

    def merge_column(column: str) -> Column:
        if column in key:
            return new(column)
        write_actions = ["INSERTED"] if column in keep else ["INSERTED", "UPDATED"]
        return (
            F.when(F.col("action").isin(write_actions), new(column))
            .otherwise(old(column))
            .alias(column)
        )

    joined_df = source.alias("new").join(
        target.withColumn("_stored", F.lit(True)).alias("old"), list(key), "left"
    )
    return joined_df.withColumn("action", action).select(
        *map(merge_column, target.columns), "action"
    )


def _find_inserts(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    return source.join(target.select(*key), list(key), "left_anti").select(
        *target.columns
    )
