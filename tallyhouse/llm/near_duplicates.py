"""Near-duplicate clustering using BagMinHash signatures, LSH banding and exact weighted Jaccard verification.

1. Documents with identical shingle bags are linked to the lowest id, and only that document is processed further.
2. Documents whose signatures match on a band are assigned to the same bucket.
3. Boilerplate can produce arbitrarily large buckets of dissimilar documents, so members of oversized buckets are
   rebucketed by their rarest shingles. This prefix filter (Xiao et al., 2008) adds no false negatives.
4. In each bucket, a leader is compared with members of other clusters and then removed. A bucket is resolved when
   its members form one cluster or cannot be similar. A group of duplicates of any size needs only one leader.
5. Clusters are the connected components of the verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import single_bit
from tallyhouse.llm.bagminhash import intersection_weights, shingle_bags, signatures
from tallyhouse.llm.batches import mix64, concat_ranges, split_batches
from tallyhouse.llm.steps import freeing_shuffles, never_broadcast, staged
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import with_first_id

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
_EPSILON = 1e-6
# Growth factor and cap for the number of leaders per pass over the unresolved buckets. The cap bounds the candidate
# pairs per pass, and Spark only applies a per-task top-k before the shuffle for rank limits of up to 1,000.
_MORE_LEADERS, _MOST_LEADERS = 64, 512
# Maximum number of frequent shingles to broadcast, at 16 bytes each.
_COMMON_SHINGLES = 2**19
# Size of the shared-shingle Bloom filter in 64-bit words. A saturated filter affects performance, not correctness.
_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their bags of `shingle`-word n-grams have a weighted Jaccard similarity of at least `threshold`.

    With `bands` bands of `rows` hashes, LSH misses a pair of similarity s with probability (1 - s^rows)^bands: one in
    twenty million for the defaults. Buckets larger than `crowd` are prefix-filtered; this only affects performance.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 32
    rows: int = 4
    crowd: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.bands, self.rows, self.crowd) < 1
        ):
            raise ValueError("the threshold must be in (0, 1] and all sizes at least 1")

    def heaviest_partner(self, most_shared: Column) -> Column:
        """Return the maximum weight of a bag that can match this row's bag with an overlap of at most `most_shared`."""
        return F.floor(
            most_shared * (1 + 1 / self.threshold) - F.col("weight") + _EPSILON
        ).alias("heaviest")


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `class_id` for each row of `docs`, where `class_id` is the lowest transitively matching id.

    A text shorter than one shingle only matches its duplicates. A text that is null or has no words matches
    nothing. Rows with the same id are treated as one document with multiple texts. Rows with a null id are
    never compared and get a null `class_id`.
    """
    ids = docs.select(F.col("doc_id").cast("long"))
    return _with_cluster_id(ids, _find_clusters(docs, likeness))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row per cluster, ordered by id and then text, with all its columns. Rows with null ids are kept."""
    doc_id = F.col("doc_id")
    rows = docs.filter(doc_id.isNotNull()).select(
        F.struct("*").alias("row"), doc_id.cast("long")
    )
    canonical_rows = rows.join(
        never_broadcast(_find_clusters(docs, likeness)), doc_id == F.col("node"), "anti"
    )
    ranked = canonical_rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(doc_id).orderBy("row.text"))
    )
    return ranked.filter("rank = 1").select("row.*").union(docs.filter(doc_id.isNull()))


def _find_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return `node` and `root` for every document except the lowest id in each cluster."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    sketches = staged(_sketch(texts, likeness))
    exact_duplicates = with_first_id(
        sketches.select("doc_id", "bag", "signature"), ["bag", "signature"], "doc_id"
    )
    clusters = exact_duplicates.dropna().select("doc_id", "first_id")

    band_buckets = staged(_shared_band_buckets(sketches))
    texts = staged(
        texts.join(
            never_broadcast(band_buckets.select("doc_id").distinct()), "doc_id", "semi"
        )
    )
    is_oversized = F.col("size") > likeness.crowd
    small_buckets = band_buckets.filter(~is_oversized).select(
        "bucket", "doc_id", "weight", likeness.heaviest_partner(F.col("weight"))
    )
    texts_to_rebucket = texts.join(
        never_broadcast(band_buckets.filter(is_oversized).select("doc_id").distinct()),
        "doc_id",
        "semi",
    )
    members = small_buckets.unionByName(
        _rare_shingle_buckets(texts_to_rebucket, likeness)
    ).withColumn("class_id", F.col("doc_id"))

    n_leaders = 1
    while True:
        members = _filter_unresolved_members(staged(members))
        top_ranked = staged(_select_leaders(members, n_leaders + 1))
        leaders = top_ranked.filter(F.col("rank") <= n_leaders)
        pending_buckets = top_ranked.filter(F.col("rank") > n_leaders)
        edges = _verified(_candidate_pairs(leaders, members), texts, likeness)
        with freeing_shuffles(docs.sparkSession):
            clusters = connected_components(edges.union(clusters), "one", "other")
        if pending_buckets.isEmpty():
            return clusters
        members = members.join(never_broadcast(pending_buckets), "bucket", "semi")
        remaining_members = members.join(
            never_broadcast(leaders), ["bucket", "doc_id"], "anti"
        )
        members = _with_cluster_id(
            remaining_members.select(*small_buckets.columns), clusters
        )
        n_leaders = min(n_leaders * _MORE_LEADERS, _MOST_LEADERS)


def _with_cluster_id(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = rows.join(
        never_broadcast(clusters), F.col("doc_id") == F.col("node"), "left"
    )
    return joined.select(*rows.columns, F.coalesce("root", "doc_id").alias("class_id"))


def _sketch(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute the bag `weight`, LSH `bands`, and hashes of the full `bag` and `signature` for each text with words."""

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bags = shingle_bags(batch["text"], likeness.shingle)
            # Each BagMinHash point belongs to one signature component, so the sums for different bands share no terms.
            bands = (
                signatures(bags, likeness.bands * likeness.rows)
                .reshape(len(batch), likeness.bands, -1)
                .sum(axis=2)
            )
            bag_hashes = np.zeros(len(batch), np.uint64)
            np.add.at(
                bag_hashes,
                bags.owners,
                mix64(bags.elements) * bags.weights.astype(np.uint64),
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * likeness.bands
            weight = bags.totals()
            columns = {
                "doc_id": batch["doc_id"],
                "weight": weight,
                "bag": bag_hashes.view(np.int64),
                "signature": bands.sum(axis=1).view(np.int64),
                "bands": pa.ListArray.from_arrays(
                    offsets, bands.ravel().view(np.int64)
                ),
            }
            yield pa.record_batch(columns).filter(weight > 0)

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, weight long, bag long, signature long, bands array<long>",
    )


def _shared_band_buckets(sketches: DataFrame) -> DataFrame:
    """Deduplicate by bag, then return the members and `size` of each LSH `bucket` with more than one member."""
    distinct_bags = sketches.groupBy("bag", "weight", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = distinct_bags.select(
        F.explode("bands").alias("bucket"), "doc_id", "weight"
    )
    bucket_sizes = staged(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return members.join(never_broadcast(bucket_sizes), "bucket")


def _rare_shingle_buckets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Apply prefix filtering: bucket each text by every shingle that could be the rarest it shares with a match.

    The overlap of two texts is bounded by their rarest shared shingle plus the more frequent shingles in each. The
    most frequent shingles are hot keys, so they are ranked within each task. Shingles that a Bloom filter shows to be
    unique to one text are dropped before the shuffle. Only the rest are joined to their document frequencies.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, counts = np.unique(
                shingle_bags(batch["text"], likeness.shingle).units()[1],
                return_counts=True,
            )
            yield pa.record_batch({"bucket": shingles.view(np.int64), "size": counts})

    shingle_counts = (
        texts.mapInArrow(count_shingles, "bucket long, size long")
        .groupBy("bucket")
        .agg(F.sum("size").alias("size"))
    )
    bucket_sizes = staged(shingle_counts.filter("size > 1"))
    by_frequency = bucket_sizes.filter(F.col("size") > likeness.crowd).orderBy(
        F.desc("size"), "bucket"
    )
    hot_keys = by_frequency.limit(_COMMON_SHINGLES).toArrow()["bucket"].to_numpy()
    common = texts.sparkSession.sparkContext.broadcast(
        (np.sort(hot_keys), np.argsort(hot_keys), _bloom_filter(bucket_sizes))
    )
    schema = (
        "bucket long, doc_id long, weight long, is_common boolean, most_shared long"
    )
    doc_shingles = staged(
        texts.mapInArrow(
            partial(_rank_shingles, likeness=likeness, common=common), schema
        )
    )
    common.destroy()

    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("size"), "bucket")
    )
    rare_shingles = doc_shingles.filter("NOT is_common").join(
        never_broadcast(bucket_sizes), "bucket"
    )
    ranked = rare_shingles.withColumn("most_shared", F.col("most_shared") + rank).drop(
        "size"
    )
    rare_prefixes = ranked.filter(
        F.col("most_shared") + _EPSILON >= likeness.threshold * F.col("weight")
    )
    prefixes = doc_shingles.filter("is_common").unionByName(rare_prefixes)
    return prefixes.select(
        "bucket", "doc_id", "weight", likeness.heaviest_partner(F.col("most_shared"))
    )


def _bloom_filter(shingles: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of 64-bit words, indexed by the low bits of each `bucket`."""
    word_index = F.shiftright("bucket", 6).bitwiseAND(_FILTER_WORDS - 1)
    bit_mask = single_bit(F.col("bucket").bitwiseAND(63))
    nonzero_words = (
        shingles.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _rank_shingles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each text's potentially shared shingles, with the count of its `common` shingles that are at least as frequent.

    A common shingle is dropped if that count is too low for the text to reach the similarity threshold.
    """
    hot_keys, hot_key_ranks, bloom = common.value
    for batch in split_batches(batches):
        bags = shingle_bags(batch["text"], likeness.shingle)
        row_indices, shingles = bags.units()
        shingles, weights = shingles.view(np.int64), bags.totals()
        start, end = (
            np.searchsorted(hot_keys, shingles, side) for side in ("left", "right")
        )
        ranks = np.full(len(shingles), len(hot_keys))
        ranks[start < end] = hot_key_ranks[start[start < end]]
        order = np.lexsort((ranks, row_indices))
        is_common = ranks[order] < len(hot_keys)
        most_shared = np.minimum(
            concat_ranges(weights) + 1,
            np.bincount(row_indices[is_common], minlength=len(batch))[row_indices],
        )
        columns = {
            "bucket": shingles[order],
            "doc_id": batch["doc_id"].take(row_indices),
            "weight": weights[row_indices],
        }
        rows = pa.record_batch(
            columns | {"is_common": is_common, "most_shared": most_shared}
        )
        may_be_shared = (
            (bloom[(shingles >> 6) & (len(bloom) - 1)] >> (shingles & 63)) & 1
        ).astype(bool)[order]
        can_reach_threshold = (
            most_shared + _EPSILON >= likeness.threshold * weights[row_indices]
        )
        yield rows.filter(np.where(is_common, can_reach_threshold, may_be_shared))


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members that may still match another cluster in their bucket, with the bucket's `main` cluster.

    The lower-weight text of a matching pair could also match a text of its own weight, so its slack (`room`) is >= 0.
    """
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("size"),
        F.min("weight").alias("least"),
        F.max("heaviest").alias("most"),
        F.max(F.col("heaviest") - F.col("weight")).alias("room"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.when(F.max("size") > 1, F.max_by("class_id", "size")).alias("main"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        ((F.count("*") > 1) & (F.max("room") >= 0)).alias("is_open"),
    )
    unresolved_buckets = staged(bucket_stats.filter("is_open").drop("is_open"))
    return staged(
        members.join(never_broadcast(unresolved_buckets), "bucket").filter(
            "heaviest >= least AND weight <= most"
        )
    )


def _select_leaders(members: DataFrame, limit: int) -> DataFrame:
    """Select the members with the most slack outside each bucket's main cluster. Top-k runs per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(
            F.col("weight") - F.col("heaviest"), "doc_id"
        )
    )
    candidates = members.filter(~F.col("class_id").eqNullSafe(F.col("main")))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _candidate_pairs(leaders: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each leader with the members of other clusters in its bucket whose weights allow a match."""
    pairs = never_broadcast(leaders).alias("a").join(members.alias("b"), "bucket")
    candidates = pairs.filter(
        "a.class_id != b.class_id AND a.weight <= b.heaviest AND b.weight <= a.heaviest"
    )
    id_cols = "a.doc_id", "b.doc_id"
    return candidates.select(
        F.least(*id_cols).alias("one"), F.greatest(*id_cols).alias("other")
    ).distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            left_bags, right_bags = (
                shingle_bags(batch[side], likeness.shingle)
                for side in ("one_text", "other_text")
            )
            overlap = intersection_weights(left_bags, right_bags)
            is_similar = overlap + _EPSILON >= likeness.threshold * (
                left_bags.totals() + right_bags.totals() - overlap
            )
            yield batch.select(["one", "other"]).filter(is_similar)

    for side in ("one", "other"):
        pairs = pairs.join(never_broadcast(texts.toDF(side, f"{side}_text")), side)
    return pairs.mapInArrow(verify_pairs, "one long, other long")
