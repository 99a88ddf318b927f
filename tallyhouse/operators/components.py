"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations scales
with the logarithm of a component's size rather than its diameter, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.operators.dedup import with_first_id
from tallyhouse.sources.scratch import materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each `node` in the edge list to `root`, the lowest node in its component. Root nodes are omitted."""
    edges = df.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    edges = materialize(_drop_self_loops_and_duplicates(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    higher_neighbours = with_first_id(
        _symmetrize_edges(edges), ["node"], "neighbour"
    ).filter(F.col("neighbour") > F.col("node"))
    new_edges = higher_neighbours.select(
        F.col("neighbour").alias("high"), F.least("node", "first_id").alias("low")
    )
    return _drop_self_loops_and_duplicates(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbour = F.coalesce("first_id", "low")
    new_edges = explode_records(
        [
            {"high": F.col("high"), "low": min_neighbour},
            {"high": F.col("low"), "low": min_neighbour},
        ]
    )
    return _drop_self_loops_and_duplicates(
        with_first_id(edges, ["high"], "low").select(new_edges)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_records(
            [{"node": high, "neighbour": low}, {"node": low, "neighbour": high}]
        )
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("high") != F.col("low")).distinct()
