"""As-of lookups and running aggregates that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, all_not_null, as_column
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.scratch import materialize


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def events_as_of(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    date_column: str,
    event_date: ColumnOrName,
) -> DataFrame:
    """For each distinct key and date in `df`, return the key's latest event on or before that date.

    Joining the result back on `key` and `date_column` gives an as-of join without a range condition. `events_df`
    must have at most one row per key and day. Only a key's distinct dates are sorted together, so the number of
    calendar days bounds the size of each window partition, however many rows the key has.
    """
    lookup_keys_df = (
        df.select(key, date_column).filter(all_not_null([key, date_column])).distinct()
    )
    payload = F.struct(*(column for column in events_df.columns if column != key))
    payloads_df = events_df.select(
        key, as_column(event_date).alias(date_column), payload.alias("_event")
    )
    is_lookup_row = F.col("_event").isNull()
    window = frame_through_current_row(
        Window.partitionBy(key).orderBy(date_column, is_lookup_row)
    )
    return (
        union_all([lookup_keys_df, payloads_df])
        .withColumn("_latest", F.last("_event", ignorenulls=True).over(window))
        .filter(is_lookup_row & F.col("_latest").isNotNull())
        .select(key, date_column, "_latest.*")
    )


def with_range_chunks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` and add the partition id as `chunk`.

    Each chunk holds roughly one task's worth of rows, regardless of the value distribution. The result is
    materialized because Spark would sample different range boundaries on each recomputation.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id())
    )


def with_preceding_max(
    df: DataFrame,
    output_column: str,
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `output_column` with the maximum of `value` over the key's preceding rows, or null if there are none.

    `df` must have a `chunk` column that is non-decreasing in `order`. Rows are sorted only within their
    chunk, and the result is combined with the aggregates of the preceding chunks.
    """
    partials_df = _with_preceding_aggregates(df, F.max, value, key, order)
    return partials_df.select(
        *df.columns, F.greatest("_earlier_chunks", "_own_chunk").alias(output_column)
    )


def with_preceding_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Like `with_preceding_max`, but compute the sum, which is 0 for a key's first row."""
    partials_df = _with_preceding_aggregates(df, F.sum, value, key, order)
    return partials_df.select(
        *df.columns,
        (F.zeroifnull("_earlier_chunks") + F.zeroifnull("_own_chunk")).alias(
            output_column
        ),
    )


def _with_preceding_aggregates(
    df: DataFrame,
    agg_func: Callable[[ColumnOrName], Column],
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    chunk_key = [*key, "chunk"]
    preceding_chunks_agg = agg_func("_total").over(
        frame_before_current_row(Window.partitionBy(*key).orderBy("chunk"))
    )
    within_chunk_agg = agg_func(value).over(
        frame_before_current_row(Window.partitionBy(*chunk_key).orderBy(*order))
    )
    chunk_aggs_df = (
        df.groupBy(*chunk_key)
        .agg(agg_func(value).alias("_total"))
        .withColumn("_earlier_chunks", preceding_chunks_agg)
    )
    return df.join(chunk_aggs_df, chunk_key).withColumn("_own_chunk", within_chunk_agg)
