"""Feed metrics: ingestion latency and column-level change counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.functions.dates import in_calendar, month_label, month_start
from tallyhouse.ingest.raw import IMAGE_ORDER
from tallyhouse.model.crm import ENTITIES, TRANSACTIONS, Entity, EntityReader
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import with_range_chunks, with_preceding_max
from tallyhouse.sources.feed import Feed


def arrival_delays(read_raw: EntityReader) -> DataFrame:
    """Count rows per table and ingestion month, bucketed by days from effective date to ingestion.

    Payments use `tx_date` as the effective date; those with a null or out-of-range date count as `undated`.
    """

    def compute_delays(entity: Entity) -> DataFrame:
        if entity is TRANSACTIONS:
            effective_date = F.when(in_calendar("tx_date"), F.col("tx_date"))
        else:
            effective_date = F.to_date("source_updated_at")
        ingest_date = F.to_date("ingested_at")
        return read_raw(entity).select(
            F.lit(entity.raw.name).alias("table_name"),
            month_start(ingest_date).alias("ingest_month"),
            F.datediff(ingest_date, effective_date).alias("days"),
        )

    delay_days = F.col("days")
    return (
        union_all(map(compute_delays, ENTITIES))
        .groupBy("table_name", "ingest_month")
        .agg(
            F.count_if(delay_days.isNull()).alias("undated"),
            F.count_if(delay_days < 0).alias("ahead_of_time"),
            F.count_if(delay_days.between(0, 1)).alias("by_next_day"),
            F.count_if(delay_days.between(2, 7)).alias("within_week"),
            F.count_if(delay_days.between(8, 31)).alias("within_month"),
            F.count_if(delay_days > 31).alias("later"),
            F.max(delay_days).alias("max_days"),
        )
        .withColumn("ingest_month", month_label("ingest_month"))
    )


def edited_columns(feed: Feed, entity: Entity) -> DataFrame:
    """Count, per business column, the `revisions` that changed it, including changes to and from null.

    A revision is any row image after a record's first. Each is compared with the previous image in arrival order.
    """
    changes_df = feed.edits(entity)
    initial_df = feed.records(entity).join(
        changes_df.select(entity.id).distinct(), entity.id
    )
    images_df = union_all([initial_df, changes_df.distinct()]).select(
        entity.id, *IMAGE_ORDER, *entity.value_columns
    )
    chunked_df = with_range_chunks(images_df, [entity.id, *IMAGE_ORDER])
    image = F.struct(*IMAGE_ORDER, *entity.value_columns)
    revisions_df = with_preceding_max(
        chunked_df, "previous", image, [entity.id], IMAGE_ORDER
    ).filter(F.isnotnull("previous"))

    def build_change_metrics(column: str) -> dict[str, Column]:
        before = F.col(f"previous.{column}")
        after = F.col(column)
        return {
            "table_name": F.lit(entity.raw.name),
            "column_name": F.lit(column),
            "revisions": F.count("*"),
            "changed": F.count_if(~before.eqNullSafe(after)),
            "cleared": F.count_if(before.isNotNull() & after.isNull()),
            "filled": F.count_if(before.isNull() & after.isNotNull()),
        }

    return revisions_df.select(
        explode_records(map(build_change_metrics, entity.value_columns))
    )
