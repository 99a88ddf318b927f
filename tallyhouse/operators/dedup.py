"""Deduplication and duplicate detection by key.

Potentially skewed keys use aggregation instead of window ranking. With map-side partial aggregation,
a key with billions of rows reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, all_not_null, single_bit
from tallyhouse.operators.skew import HotKeys

# The salts used by each key are tracked in a single BIGINT bitmask.
_NUM_SALTS = 64


def keep_lowest_id(
    df: DataFrame, key: Sequence[ColumnOrName], id_column: str
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the lowest id. Ids must be unique.

    Columns are aggregated separately, so unused ones can be pruned and fixed-width ones need no sort.
    """
    row_id = F.col(id_column)
    excluded_columns = {id_column, *(part for part in key if isinstance(part, str))}
    aggregates = [
        F.min_by(column, row_id).alias(column)
        for column in df.columns
        if column not in excluded_columns
    ]
    return (
        df.groupBy(*key)
        .agg(F.min(row_id).alias(id_column), *aggregates)
        .select(*df.columns)
    )


def keep_lowest_id_by_parent(
    df: DataFrame, key: Sequence[ColumnOrName], id_column: str, parent_column: str
) -> DataFrame:
    """Deduplicate like `keep_lowest_id`, partitioning by `parent_column` so a join on it needs no further shuffle.

    `parent_column` must be part of `key`. Hot parent keys are detected with a sketch, and their rows are
    deduplicated before being shuffled to a single task.
    """
    is_hot = HotKeys(lambda: df, [parent_column]).contain(parent_column)
    partially_deduplicated = df.filter(~is_hot).unionByName(
        keep_lowest_id(df.filter(is_hot), key, id_column)
    )
    return keep_lowest_id_by_parent_unsalted(
        partially_deduplicated, key, id_column, parent_column
    )


def keep_lowest_id_by_parent_unsalted(
    df: DataFrame, key: Sequence[ColumnOrName], id_column: str, parent_column: str
) -> DataFrame:
    """Deduplicate like `keep_lowest_id_by_parent` without hot key detection. Use when skew is already handled."""
    rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.asc_nulls_last(id_column))
    )
    return (
        df.repartition(parent_column)
        .withColumn("_rank", rank)
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row in `order_by` order; nulls sort first."""
    return _keep_one_per_key(df, key, order_by, F.max_by)


def keep_earliest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in `order_by` order; nulls sort first."""
    return _keep_one_per_key(df, key, order_by, F.min_by)


def _keep_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(values, F.struct(*order_by)).alias("_winner"))
        .select(*key, "_winner.*")
    )


def with_first_id(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    id_column: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add `first_id`, the lowest id among rows with the same `key`.

    It is null if the key contains a null or has only one distinct id. The join back to `df` is salted by id
    to spread large groups over many tasks, which adaptive query execution can split further. Each group is
    replicated only to the salts its rows use. Pass `origin` to compute the groups from the same rows
    upstream of expensive joins.
    """
    key_columns = [
        part if isinstance(part, str) else f"_key{index}"
        for index, part in enumerate(key)
    ]
    temp_columns = {
        name: part
        for name, part in zip(key_columns, key, strict=True)
        if isinstance(part, Column)
    }
    temp_columns["_salt"] = F.pmod(F.hash(id_column), F.lit(_NUM_SALTS))
    duplicate_groups = (
        (df if origin is None else origin)
        .withColumns(temp_columns)
        .filter(all_not_null(key_columns))
        .groupBy(*key_columns)
        .agg(
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
            F.bit_or(single_bit(F.col("_salt"))).alias("salts"),
        )
        .filter(F.col("first_id") < F.col("last_id"))
    )
    salted_groups = duplicate_groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    first_id_lookup = salted_groups.filter(F.getbit("salts", "_salt") == 1).drop(
        "last_id", "salts"
    )
    return (
        df.withColumns(temp_columns)
        .join(first_id_lookup, [*key_columns, "_salt"], "left")
        .drop(*temp_columns)
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Return one row per duplicate `key`, with `row_count` and the given aggregates. Keys containing nulls are ignored."""
    groups = (
        df.filter(all_not_null(key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return groups.filter(F.col("row_count") > 1)
