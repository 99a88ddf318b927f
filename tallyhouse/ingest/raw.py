"""Ingestion into the raw layer, which stores the latest row image of every record, valid or not."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.model.crm import ENTITIES, PROCESSED_LINES, Entity
from tallyhouse.model.table import TEXT
from tallyhouse.operators.dedup import keep_latest
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.merge import merge, merge_changes, new, old
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import (
    Draft,
    IncompatibleLoadError,
    Release,
    Warehouse,
)

# The latest row image takes precedence. On a timestamp tie, an edit supersedes the initial record (null change_id).
IMAGE_ORDER = ("ingested_at", "change_id")
# Progress flag for a warehouse that is synced from an export, which may deliver any id at any time.
FOLLOWS_EXPORT = "follows an export"


def ingested_between(after: datetime | None, until: datetime | None) -> Column:
    """Build the predicate `after < ingested_at <= until`; None leaves that side unbounded.

    The bounds are literals, so the predicate is pushed down to the Parquet scan.
    """
    ingested_at = F.col("ingested_at")
    unbounded = F.lit(True)
    return (ingested_at > timestamp_ntz_lit(after) if after else unbounded) & (
        ingested_at <= timestamp_ntz_lit(until) if until else unbounded
    )


def load_export(
    warehouse: Warehouse, feed: Feed, entities: Sequence[Entity] = ENTITIES
) -> Release:
    """Create the warehouse layers and insert the exported records whose ids are not stored yet.

    A null or duplicate id or a null timestamp raises `ConstraintViolation`, and nothing is published.
    """
    warehouse.create_layers()
    draft = warehouse.draft()
    require_no_generated_ids(draft)

    def load_entity(entity: Entity) -> None:
        records = with_raw_columns(feed.records(entity), entity)
        insert_missing = partial(merge_changes, key=[entity.id], replace_when=False)
        draft.upsert(entity.raw, records, insert_missing, records.select(entity.id))

    run_concurrently(
        warehouse.spark, (partial(load_entity, entity) for entity in entities)
    )
    draft.check_keys([entity.raw for entity in entities])
    return draft.publish()


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    until: datetime | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> Release:
    """Incrementally load records and edits into the raw layer up to `until`, or to the latest state if None.

    The previous call's `until` is the watermark: only row images ingested after it are read.
    """
    draft = warehouse.draft()
    require_no_generated_ids(draft)
    draft.progress[FOLLOWS_EXPORT] = True

    def ingest_entity(entity: Entity) -> None:
        watermark_key = f"{entity.raw.name} ingested until"
        watermark = (
            datetime.fromisoformat(draft.progress[watermark_key])
            if watermark_key in draft.progress
            else None
        )
        _upsert_if_newer(
            draft,
            entity,
            latest_arrivals(feed, entity, watermark, until),
            feed.images(entity),
        )
        if until:
            draft.progress[watermark_key] = max(until, watermark or until).isoformat()

    run_concurrently(
        warehouse.spark, (partial(ingest_entity, entity) for entity in entities)
    )
    return draft.publish()


def upsert_images(draft: Draft, entity: Entity, images: DataFrame) -> None:
    """Upsert row images, replacing only older records. Idempotent and independent of input order."""
    _upsert_if_newer(draft, entity, _latest_images(images, entity), images)


def require_no_generated_ids(release: Release) -> None:
    """Raise `IncompatibleLoadError` if batch inserts have generated ids, which would collide with an export's ids."""
    if release.has(PROCESSED_LINES):
        raise IncompatibleLoadError(
            "records were inserted into this warehouse; an export would reuse their ids"
        )


def with_raw_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Add any raw table columns missing from `df` as typed nulls."""
    existing_columns = df.columns
    missing_fields = (
        field for field in entity.raw.fields if field.name not in existing_columns
    )
    return df.withColumns(
        {field.name: F.lit(None).cast(field.type) for field in missing_fields}
    )


def latest_arrivals(
    feed: Feed, entity: Entity, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Return each record's latest row image ingested in (`after`, `until`], without reading earlier images."""
    is_new = ingested_between(after, until)
    # Records are already unique, so only the much smaller edits table needs deduplicating.
    records = with_raw_columns(feed.records(entity).filter(is_new), entity)
    edits = feed.edits(entity).filter(is_new)
    edited_ids = KeySet.of(edits, entity.id)
    apply_edits = partial(
        merge,
        source=_latest_images(edits, entity),
        key=[entity.id],
        replace_when=_is_newer(),
    )
    if not edited_ids.is_packed:
        return apply_edits(records).drop("action")
    return edited_ids.drop(records).unionByName(
        apply_edits(edited_ids.keep(records), all_offered=True).drop("action")
    )


def image_counts(feed: Feed, entity: Entity) -> DataFrame:
    """Return the `image_count` of each edited id: its distinct edits, plus one if it has an initial record."""
    edit_counts = (
        feed.edits(entity)
        .groupBy(entity.id)
        .agg(F.count_distinct("change_id").alias("images"))
    )
    record_counts = (
        feed.records(entity)
        .join(edit_counts, entity.id, "left_semi")
        .select(entity.id, F.lit(1).alias("images"))
    )
    return (
        union_all([edit_counts, record_counts])
        .groupBy(entity.id)
        .agg(F.sum("images").alias("image_count"))
    )


def column_profile(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per exported column with its row count, null count and maximum text length, in a single scan."""
    return df.select(
        explode_records(
            {
                "table_name": F.lit(entity.export.name),
                "column_name": F.lit(field.name),
                "column_position": F.lit(position),
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(field.name)),
                "max_length": (
                    F.max(F.length(field.name))
                    if field.type == TEXT
                    else F.lit(None).cast("int")
                ),
            }
            for position, field in enumerate(entity.export.fields, start=1)
        )
    )


def _latest_images(images: DataFrame, entity: Entity) -> DataFrame:
    return keep_latest(with_raw_columns(images, entity), [entity.id], IMAGE_ORDER)


def _upsert_if_newer(
    draft: Draft, entity: Entity, images: DataFrame, key_source: DataFrame
) -> None:
    ids = key_source.select(entity.id)
    draft.upsert(
        entity.raw,
        images,
        partial(merge_changes, key=[entity.id], replace_when=_is_newer()),
        ids,
    )


def _is_newer() -> Column:
    """Check that the source image is strictly newer, so that a redelivery doesn't make the stored row look new."""
    return F.struct(*map(new, IMAGE_ORDER)) > F.struct(*map(old, IMAGE_ORDER))
