"""Single-pass profiling of the raw tables. Only fixed-size sketches are shuffled, never the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.functions.sketches import distinct_sketch, frequent_values
from tallyhouse.model.crm import ENTITIES, Entity, EntityReader
from tallyhouse.operators.frames import union_all


def find_hot_parent_keys(
    read_raw: EntityReader, min_share: float = 0.015, num_counters: int = 10_000
) -> DataFrame:
    """Find foreign key values with at least `min_share` of a table's non-null references, with estimated row counts."""

    def find_frequent_keys(child: Entity, column: str) -> DataFrame:
        non_null_df = read_raw(child).filter(F.isnotnull(column))
        sketch_df = non_null_df.select(
            F.count(column).alias("total_rows"),
            frequent_values(F.col(column), min_share, num_counters).alias("frequent"),
        )
        return sketch_df.select("total_rows", F.inline("frequent")).select(
            F.lit(child.raw.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("item").alias("key_value"),
            "total_rows",
            F.col("count").alias("estimated_rows"),
        )

    return union_all(
        find_frequent_keys(child, parent.id)
        for child in ENTITIES
        for parent in child.parents
    )


def yearly_profile(read_raw: EntityReader) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per table, ingestion year and column."""

    def profile_entity(entity: Entity) -> DataFrame:
        columns = [entity.id, *entity.value_columns]
        yearly_stats_df = (
            read_raw(entity)
            .groupBy(F.year("ingested_at").alias("ingest_year"))
            .agg(
                F.count("*").alias("row_count"),
                *(F.count(column).alias(f"{column}_filled") for column in columns),
                *(
                    distinct_sketch(column).alias(f"{column}_sketch")
                    for column in columns
                ),
            )
        )
        column_stats = explode_records(
            {
                "column_name": F.lit(column),
                "row_count": F.col("row_count"),
                "null_count": F.col("row_count") - F.col(f"{column}_filled"),
                "distinct_values": F.least(
                    F.hll_sketch_estimate(f"{column}_sketch"), f"{column}_filled"
                ),
            }
            for column in columns
        )
        return yearly_stats_df.select(
            F.lit(entity.raw.name).alias("table_name"), "ingest_year", column_stats
        )

    return union_all(map(profile_entity, ENTITIES))
