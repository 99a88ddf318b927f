"""Shared DataFrame utilities for building the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.scratch import materialize

Item = TypeVar("Item")
Record = dict[str, Any]

# Join key for matching results to their source rows; see `select_with_row_key`.
ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 2**22
_DECODE_BATCH_ROWS = 64
_TASKS_PER_PARTITION = 4


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle cleanup, so each action's shuffle files are deleted as soon as it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory, so executor loss never recomputes upstream steps.

    Stage per-key aggregates before joining them back to their rows: adaptive query execution splits skewed keys
    in a join between two scans, but not in a join directly on top of an aggregate.
    """
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `ROW_KEY` and `columns`. The text hash distinguishes rows with null or duplicate ids."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *columns
    )


def join_on_row_key(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on `ROW_KEY` using null-safe equality."""
    renamed = results.withColumnsRenamed(
        {column: f"found_{column}" for column in ROW_KEY}
    )
    join_condition = [
        F.col(column).eqNullSafe(F.col(f"found_{column}")) for column in ROW_KEY
    ]
    return rows.join(renamed, join_condition, how).drop(
        *(f"found_{column}" for column in ROW_KEY)
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, giving the same spillable join at any scale."""
    return rows.hint("merge")


def task_count(spark: SparkSession, num_groups: int | None = None) -> int:
    """Return the task count: one per expensive group, up to a few per shuffle partition (default: one each)."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        num_groups or shuffle_partitions, _TASKS_PER_PARTITION * shuffle_partitions
    )


def map_records(
    rows: DataFrame, func: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as dicts, using bounded memory. Best for a small number of large rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for offset in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield from batch.slice(offset, _DECODE_BATCH_ROWS).to_pylist()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in chunks(
            func(decode_batches(batches)), _estimate_record_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
    order: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Like `map_records`, but call `func` once per `key` group, streaming its rows sorted by `order`.

    Key columns listed in `schema` are added to the output automatically. The number of tasks is set by `task_count`,
    because the size of these rows in bytes is a poor predictor of their processing cost.
    """

    def apply_per_group(records: Iterator[Record]) -> Iterator[Record]:
        for key_values, group in groupby(
            records, lambda record: {column: record[column] for column in key}
        ):
            yield from (key_values | result for result in func(group))

    partitioned = rows.repartition(task_count(rows.sparkSession, tasks), *key)
    return map_records(
        partitioned.sortWithinPartitions(*key, *order), apply_per_group, schema
    )


def chunks(
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches `limit`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _estimate_record_bytes(record: Record) -> int:
    return sum(
        64 + (len(value) if isinstance(value, (bytes, str)) else 0)
        for value in record.values()
    )
