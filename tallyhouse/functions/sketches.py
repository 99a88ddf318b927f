"""Fixed-size, mergeable sketches for approximate aggregation. Only sketches are shuffled, never input rows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error below 0.9%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because Spark's sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG_REGISTERS
    )


def frequent_values(values: Column, min_share: float, max_items_tracked: int) -> Column:
    """Aggregate values with a relative frequency of at least `min_share` into an array of (`item`, `count`) structs.

    `values` must not contain nulls. Counts are approximate, with an error below 7 / `max_items_tracked` of the total.
    """
    candidates = F.call_function(
        "approx_top_k",
        values,
        F.lit(math.ceil(1 / min_share)),
        F.lit(max_items_tracked),
    )
    return F.filter(
        candidates, lambda candidate: candidate["count"] >= min_share * F.count(values)
    )
