"""Surrogate key generation without a sequence or a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(source_id: str) -> Column:
    """Return the surrogate key for a BIGINT source id.

    XXH64 of a single 64-bit value is a permutation, so these keys never collide. They are also
    deterministic across runs, so no lookup is needed.
    """
    return F.xxhash64(source_id)


def assign_surrogate_keys(
    df: DataFrame, column: str, existing_df: DataFrame
) -> DataFrame:
    """Fill nulls in `column` with unique keys greater than any in `existing_df`.

    Intended for composite natural keys, whose hashes would collide across billions of rows. Each task
    uses its own id range, so a retried task cannot collide with another. The keys have gaps and depend
    on partitioning, so write the result before anything references them.
    """
    next_key = existing_df.select(F.zeroifnull(F.max(column)) + 1).scalar()
    return df.withColumn(
        column, F.coalesce(column, next_key + F.monotonically_increasing_id())
    )
