"""An exact edit-distance self-join that avoids comparing all pairs of strings within a block.

If a string is split into k + 1 segments, k edits leave at least one intact and near its original position. Only
strings that share such a segment are compared (Li et al., "Pass-Join", 2011). If too many share a segment, such
as a company's legal suffix, it is removed and the remainder of those strings is segmented again.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import explode_records
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.scratch import materialize


class _SegmentPosition(NamedTuple):
    """The position of segment number `piece` in a string that is `gap` characters shorter, offset by `shift`."""

    gap: int
    piece: int
    shift: int


def find_similar_pairs(
    df: DataFrame,
    id_column: str,
    text_column: str,
    blocking_key: Sequence[str],
    max_edits: int,
    crowd: int = 64,
) -> DataFrame:
    """Find all pairs of strings within a block whose edit distance is between 1 and `max_edits`.

    Returns `id`, `other_id` (the higher id) and `edits`. Strings must be distinct within a block. `crowd` is the
    size above which a segment's bucket is split further instead of compared. It only affects performance.
    """
    texts_df = df.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.struct(*blocking_key).alias("block"),
    )
    shorter_df = longer_df = materialize(texts_df).withColumns(
        {"bucket": F.xxhash64("block"), "rest": F.col("text")}
    )
    index_positions = [
        _SegmentPosition(0, segment, 0) for segment in range(max_edits + 1)
    ]
    candidate_dfs = []
    while True:
        segments_df = _explode_segments(shorter_df, index_positions, max_edits)
        probes_df = _explode_segments(
            longer_df, _get_candidate_positions(max_edits), max_edits
        )
        # Stop splitting once at most `max_edits` characters remain, since those strings all match anyway.
        bucket_sizes_df = (
            segments_df.filter(F.length("rest") > max_edits).groupBy("bucket").count()
        )
        hot_buckets_df = materialize(
            bucket_sizes_df.filter(F.col("count") > crowd).select("bucket")
        )
        other_df = probes_df.select(
            "bucket", F.struct("id", "text", "block").alias("other")
        )
        candidate_dfs.append(
            segments_df.join(hot_buckets_df, "bucket", "left_anti").join(
                other_df, "bucket"
            )
        )
        if hot_buckets_df.isEmpty():
            break
        shorter_df = materialize(
            segments_df.join(hot_buckets_df, "bucket", "left_semi").distinct()
        )
        longer_df = materialize(
            probes_df.join(hot_buckets_df, "bucket", "left_semi").distinct()
        )

    return (
        union_all(candidate_dfs)
        .filter(
            (F.col("id") != F.col("other.id"))
            & (F.col("block") == F.col("other.block"))
        )
        .select(
            F.least("id", "other.id").alias("id"),
            F.greatest("id", "other.id").alias("other_id"),
            F.levenshtein("text", "other.text", max_edits).alias("edits"),
        )
        .filter(F.col("edits") > 0)
        .distinct()
    )


def _get_candidate_positions(max_edits: int) -> list[_SegmentPosition]:
    """Return the positions to probe for segments of a similar string of equal or shorter length.

    At least one intact segment has no more edits before it than segments before it, and likewise after it.
    """
    return [
        _SegmentPosition(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _explode_segments(
    texts_df: DataFrame, positions: Sequence[_SegmentPosition], max_edits: int
) -> DataFrame:
    """Return one row per string and valid position, with the segment hashed into `bucket` and removed from `rest`."""
    exploded_positions = explode_records(
        {name: F.lit(value) for name, value in position._asdict().items()}
        for position in positions
    )
    length = F.length("rest") - F.col("gap")
    segment = F.col("piece")
    shift = F.col("shift")
    start = (length * segment / (max_edits + 1)).cast("int") + shift
    end = (length * (segment + 1) / (max_edits + 1)).cast("int") + shift
    return (
        texts_df.select("*", exploded_positions)
        .filter((length >= 0) & (start >= 0) & (end <= F.length("rest")))
        .select(
            "id",
            "text",
            "block",
            F.xxhash64(
                "bucket", length, segment, F.substr("rest", start + 1, end - start)
            ).alias("bucket"),
            F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        )
    )
