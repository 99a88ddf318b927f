"""Apply micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.warehouse import Draft, Release, Warehouse


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Draft, DataFrame], None],
) -> Release:
    """Call `process_batch` on each micro-batch of data that has arrived since the last call, then stop.

    Each batch's writes are committed atomically with its batch id, stored in `progress[name]`. After a crash,
    Spark replays the last batch: it is skipped if already committed, and otherwise left no visible changes. The
    checkpoint is stored inside the warehouse so that the two are always retained, copied or lost together.
    `stream` must be stateless: any state needed across batches belongs in a table.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if batch_id > draft.progress.get(name, -1):
            draft.progress[name] = batch_id
            process_batch(draft, batch)
            draft.publish()

    writer = stream.writeStream.foreachBatch(commit_batch).trigger(availableNow=True)
    writer.start(
        checkpointLocation=warehouse.root / f"checkpoints/{name}"
    ).awaitTermination()
    return warehouse.release()


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Combine several streams into one so that they share micro-batches and a checkpoint."""
    return union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a batch of streams combined by `multiplex_streams`."""
    return batch.filter(F.isnotnull(name)).select(f"{name}.*")
