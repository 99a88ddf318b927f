"""Entity resolution: find customer ids that refer to the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.model.crm import CUSTOMERS
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import with_first_id
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.operators.skew import salted_join


def near_duplicates(customers: DataFrame, max_edit_distance: int = 2) -> DataFrame:
    """Find pairs of companies with the same country and signup date whose names are within `max_edit_distance`.

    Exact duplicates count as one company, represented by their lowest id.
    """
    companies = (
        customers.filter(all_not_null(CUSTOMERS.identified_by))
        .groupBy(
            F.upper("company_name").alias("name"),
            F.upper("country").alias("country"),
            "signup_date",
        )
        .agg(F.min("customer_id").alias("customer_id"))
    )
    pairs = find_similar_pairs(
        companies, "customer_id", "name", ["country", "signup_date"], max_edit_distance
    )
    return pairs.withColumnsRenamed(
        {"id": "customer_id", "other_id": "other_customer_id"}
    )


def identity_groups(images: DataFrame) -> DataFrame:
    """Return every customer id with its group id (the lowest member id) and group size.

    Ids are linked if they ever shared a natural key, so groups span name and country changes. Each
    row image gets a single edge to the lowest id with its key, rather than one to every matching id.
    """
    edges = with_first_id(images, CUSTOMERS.natural_key(), "customer_id").filter(
        F.isnotnull("first_id")
    )
    members = connected_components(edges, "customer_id", "first_id")
    sizes = members.groupBy("root").agg((F.count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", F.col("root"))
    grouped = union_all(
        [salted_join(members, sizes, ["root"], "inner", spread_by=["node"]), roots]
    )
    ids = images.select("customer_id").distinct()
    return ids.join(
        grouped.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("root", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
