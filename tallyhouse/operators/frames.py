"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Spark analyses every intermediate union, so a balanced tree is cheaper than a linear chain.
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets Catalyst detect that it is empty and prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from literal expressions. Unlike a list of Python rows, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)
