"""The end-to-end warehouse load, driven by file arrival instead of a time window."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.raw import (
    FOLLOWS_EXPORT,
    upsert_images,
    require_no_generated_ids,
)
from tallyhouse.model.crm import ENTITIES, Entity
from tallyhouse.plans.load import Load
from tallyhouse.plans.replay import RunOutcome, finish_load
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.runner import (
    multiplex_streams,
    process_available_batches,
    demultiplex_batch,
)

# Progress keys for the last batch ingested into the raw layer, loaded by a completed run, and rejected by a run.
_RECEIVED = "deliveries"
_LOADED = "deliveries loaded"
_REFUSED = "deliveries refused"


def load_delivery(
    warehouse: Warehouse, feed: Feed, load_time: datetime, strict: bool = False
) -> RunOutcome | None:
    """Ingest all new files into the raw layer and load them in one run. Return None if there is nothing to load.

    Raw rows record their batch id, so an interrupted or rejected run loses no data: the next run processes
    every row after the last loaded batch. A rejected run is not retried until new files arrive.
    """
    require_no_generated_ids(warehouse.release())
    streams = multiplex_streams(
        {entity.name: feed.stream_images(entity) for entity in ENTITIES}
    )
    release = process_available_batches(warehouse, _RECEIVED, streams, _ingest_batch)
    last_received, last_loaded, last_rejected = (
        release.progress.get(key, -1) for key in (_RECEIVED, _LOADED, _REFUSED)
    )
    if last_received <= max(last_loaded, last_rejected):
        return None

    load = Load(
        warehouse,
        release.raw,
        load_time,
        is_new=F.col("delivery_id") > last_loaded,
        strict=strict,
    )
    load.draft.progress[_LOADED] = last_received
    outcome = finish_load(load)
    if not outcome.completed:
        draft = warehouse.draft()
        draft.progress[_REFUSED] = last_received
        draft.publish()
    return outcome


def _ingest_batch(draft: Draft, batch: DataFrame) -> None:
    # Micro-batches don't support column pruning. Materialize the batch so each entity reads only its own columns.
    staged_batch = draft.scratch.store(batch)
    draft.progress[FOLLOWS_EXPORT] = True

    def upsert_entity(entity: Entity) -> None:
        images = demultiplex_batch(staged_batch, entity.name).withColumn(
            "delivery_id", F.lit(draft.progress[_RECEIVED])
        )
        upsert_images(draft, entity, images)

    run_concurrently(
        draft.warehouse.spark, (partial(upsert_entity, entity) for entity in ENTITIES)
    )
