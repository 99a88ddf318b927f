"""Load batches of text records into the raw layer, quarantining lines that fail schema validation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, is_true, alias_columns
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.parsing import parse_strictly
from tallyhouse.ingest.raw import FOLLOWS_EXPORT, with_raw_columns
from tallyhouse.model.crm import CRM_BATCH_LINES, ENTITIES, PROCESSED_LINES, Entity
from tallyhouse.model.table import PRICE, TEXT, Field, Table
from tallyhouse.operators.dedup import keep_earliest
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import with_range_chunks, with_preceding_sum
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import IncompatibleLoadError, Release, Warehouse

REJECTED_LINES = Table(
    "raw",
    "refused_lines",
    (
        *CRM_BATCH_LINES.fields,
        Field("outcome", TEXT),
        Field("bad_column", TEXT, required=False),
    ),
    key=("line_id",),
)


def insert_batch(
    warehouse: Warehouse,
    lines: DataFrame,
    loaded_at: datetime,
    any_length: bool = False,
) -> DataFrame:
    """Append valid lines to their raw tables and invalid lines to `REJECTED_LINES`, in a single release.

    Returns each line's `outcome`, `bad_column`, stored `amount` and `new_id`. The load is idempotent: an already
    processed `line_id` is skipped and its previous result is returned. With `any_length`, text length checks are
    deferred to the load. Raises `IncompatibleLoadError` if the warehouse is synced from an export, since the
    export would reuse the generated ids.
    """
    draft = warehouse.draft()
    if FOLLOWS_EXPORT in draft.progress:
        raise IncompatibleLoadError(
            "this warehouse follows an export, which would reuse the ids of inserted records"
        )
    unprocessed = lines.join(
        draft.read_around(PROCESSED_LINES, lines).select("line_id"),
        "line_id",
        "left_anti",
    )
    deduplicated = keep_earliest(
        unprocessed, ["line_id"], ["received_at", "target", "literals"]
    )
    validated = with_range_chunks(validate_lines(deduplicated, any_length), ["line_id"])
    rejected = validated.filter(F.col("outcome") != "LOADED")

    def append_records(entity: Entity) -> None:
        records = accepted.filter(F.col("target") == entity.export.name).select(
            F.col("new_id").alias(entity.id),
            *alias_columns(_parse_values(entity, any_length)),
            *(
                timestamp_ntz_lit(loaded_at).alias(field.name)
                for field in entity.timestamps
            ),
            F.lit(draft.number).alias("delivery_id"),
        )
        draft.append(entity.raw, with_raw_columns(records, entity))

    if not validated.isEmpty():
        accepted = draft.scratch.store(
            _with_new_ids(validated.filter(F.col("outcome") == "LOADED"), draft)
        )
        results_by_table = {
            REJECTED_LINES: rejected,
            PROCESSED_LINES: union_all([accepted, rejected]),
        }
        writes = [
            partial(draft.append, table, df) for table, df in results_by_table.items()
        ]
        run_concurrently(
            warehouse.spark,
            [*writes, *(partial(append_records, entity) for entity in ENTITIES)],
        )
        draft.publish()
    return draft.read_around(PROCESSED_LINES, lines).join(
        lines.select("line_id"), "line_id", "left_semi"
    )


def validate_lines(lines: DataFrame, any_length: bool = False) -> DataFrame:
    """Add each line's `outcome`, its first invalid column (`bad_column`), and the `amount` that would be stored."""
    parsed_values = {entity: _parse_values(entity, any_length) for entity in ENTITIES}

    def first_invalid_column(entity: Entity) -> Column:
        values = enumerate(parsed_values[entity].items())
        return first_matching_label(
            {
                name: F.get("literals", i).isNotNull() & value.isNull()
                for i, (name, value) in values
            }
        )

    expected_count = _dispatch_by_target(lambda entity: F.lit(len(entity.values)))
    has_expected_count = is_true(F.array_size("literals") == expected_count)
    outcome = (
        F.when(expected_count.isNull(), "UNKNOWN_TARGET")
        .when(~has_expected_count, "WRONG_COUNT")
        .when(F.isnotnull("bad_column"), "BAD_VALUE")
        .otherwise("LOADED")
    )
    amount = _dispatch_by_target(
        lambda entity: parsed_values[entity].get(entity.money, F.lit(None)).cast(PRICE)
    )
    return (
        lines.withColumn(
            "bad_column",
            F.when(has_expected_count, _dispatch_by_target(first_invalid_column)),
        )
        .withColumn("outcome", outcome)
        .withColumn("amount", F.when(F.col("outcome") == "LOADED", amount))
    )


def _parse_values(entity: Entity, any_length: bool) -> dict[str, Column]:
    return {
        field.name: parse_strictly(
            F.get("literals", position),
            field.type,
            None if any_length else field.max_length,
        )
        for position, field in enumerate(entity.values)
    }


def _dispatch_by_target(build_expr: Callable[[Entity], Column]) -> Column:
    """Select the expression for each line's target entity, or null if the target is unknown."""
    return F.coalesce(
        *(
            F.when(F.col("target") == entity.export.name, build_expr(entity))
            for entity in ENTITIES
        )
    )


def _with_new_ids(lines: DataFrame, release: Release) -> DataFrame:
    """Assign sequential ids starting after each target table's maximum id, avoiding a single-partition sort."""
    max_id = _dispatch_by_target(
        lambda entity: release.raw(entity).select(F.max(entity.id)).scalar()
    )
    numbered = with_preceding_sum(
        lines, "position", F.lit(1), key=["target"], order=["line_id"]
    )
    return numbered.withColumn(
        "new_id", F.zeroifnull(max_id) + F.col("position") + 1
    ).drop("position")
