"""Temperature-based source mixing: each source's weight is its token share raised to an exponent, then normalised.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. The weights are applied
without sampling noise. Documents are hashed into blocks, each epoch uses a different permutation of a source's
blocks, and the source is read in that order until its token quota is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.steps import never_broadcast, staged
from tallyhouse.llm.text import index_range, word_count
from tallyhouse.operators.ordered import frame_through_current_row, with_preceding_sum
from tallyhouse.operators.skew import salted_join

_BISECTIONS = 50
# Split each source's permuted blocks into 2^10 ranges so the cumulative sum never runs in a single task.
_RANGE_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Weights are flattened until their entropy reaches `entropy` times that of a uniform distribution, subject to
    reading the smallest source at most `max_epochs` times. `budget` is in tokens and defaults to the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def exponent(self, size_counts: Mapping[int, int]) -> float:
        """Compute the mixing exponent from a mapping of source size in tokens to number of sources."""
        if not size_counts:
            return 1.0
        budget = self.tokens(size_counts)
        if budget > self.max_epochs * _power_sum(size_counts, 1):
            raise ValueError(
                f"{budget} tokens take more than {self.max_epochs} epochs of the whole corpus"
            )

        def is_below_target_entropy(exponent: float) -> bool:
            normaliser = _power_sum(size_counts, exponent)
            entropy = -sum(
                n * size**exponent / normaliser * math.log(size**exponent / normaliser)
                for size, n in size_counts.items()
            )
            return entropy < self.entropy * math.log(sum(size_counts.values())) - 1e-12

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                budget
                * min(size_counts) ** (exponent - 1)
                / _power_sum(size_counts, exponent)
                <= self.max_epochs
            )

        return max(
            _find_min_exponent(is_below_target_entropy),
            _find_min_exponent(is_within_max_epochs),
        )

    def tokens(self, size_counts: Mapping[int, int]) -> int:
        return _power_sum(size_counts, 1) if self.budget is None else self.budget


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    columns: Sequence[str] = ("*",),
    block_docs: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, with `columns` plus the following, which overwrite on name conflict.

    `n_tokens` is the word count, `epoch` the zero-based repeat index, `weight` the weight of the `source`, and
    `exponent` the value computed for `config`. Sorting by `position` gives the permuted blocks with sources evenly
    interleaved. Each source meets its token quota to within half a document, regardless of how `docs` is partitioned.

    A null source is treated as a regular source. Documents without words are never sampled, so a corpus without
    words returns no rows. Duplicate rows and rows with null ids are treated as separate documents.
    """
    n_blocks = max(math.ceil(docs.count() / block_docs), 1)
    doc_hash = F.xxhash64(
        F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    )
    hashed_docs = docs.select(
        F.struct(*columns).alias("row"),
        F.xxhash64("source").alias("source"),
        F.pmod(doc_hash, F.lit(n_blocks)).alias("block"),
        doc_hash.alias("draw"),
        word_count("text").alias("n_tokens"),
    )
    blocks = staged(
        hashed_docs.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    sources = staged(blocks.groupBy("source").agg(F.sum("tokens").alias("size")))
    # Safe to collect: N tokens give fewer than sqrt(2 N) distinct sizes, regardless of the number of sources.
    size_counts = dict(sorted(sources.groupBy("size").count().collect()))
    exponent = config.exponent(size_counts)
    weighted_sources = sources.withColumn(
        "weight", F.pow("size", exponent) / (_power_sum(size_counts, exponent) or 1)
    )
    budgets = staged(
        _block_budgets(blocks, weighted_sources, config.tokens(size_counts), seed)
    )

    # In a source's final partial epoch, include a document if its midpoint falls within the block's allowance.
    cumulative_tokens = F.sum("n_tokens").over(
        frame_through_current_row(
            Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
        )
    )
    n_copies = F.col("whole_epochs") + (
        2 * cumulative_tokens - F.col("n_tokens") < 2 * F.col("allowance")
    ).cast("int")
    sampled_docs = (
        hashed_docs.join(never_broadcast(budgets), ["source", "block"])
        .withColumn("readings", F.when(F.col("n_tokens") > 0, n_copies))
        .withColumn("epoch", F.explode(index_range(F.col("readings"))))
    )
    epoch = F.col("epoch")
    position = (epoch + _permutation_key(epoch, seed) / 2.0**64 + 0.5) / F.col("epochs")
    added_cols = {name: F.col(name) for name in ("n_tokens", "epoch", "weight")}
    added_cols |= {"exponent": F.lit(exponent), "position": position}
    passthrough_cols = {
        name: F.col("row")[name]
        for name in hashed_docs.schema["row"].dataType.names
        if name.lower() not in added_cols
    }
    return sampled_docs.select(
        *(value.alias(name) for name, value in (passthrough_cols | added_cols).items())
    )


def _block_budgets(
    blocks: DataFrame, sources: DataFrame, budget: int, seed: int
) -> DataFrame:
    """Return each block's number of full epochs and the partial-epoch token budget remaining at its start."""
    quota = F.round(F.col("weight") * budget).cast("long")
    size = F.col("size")
    source_budgets = sources.filter(quota > 0).withColumns(
        {
            "epochs": quota / size,
            "whole_epochs": F.floor(quota / size).cast("int"),
            "rest": quota % size,
        }
    )
    permuted_blocks = (
        salted_join(blocks, source_budgets, ["source"], "inner", spread_by=["block"])
        .withColumn("turn", _permutation_key(F.col("whole_epochs"), seed))
        .withColumn("chunk", F.shiftright("turn", 64 - _RANGE_BITS))
    )
    prefix_sums = with_preceding_sum(
        permuted_blocks, "spent", F.col("tokens"), ["source"], ["turn", "block"]
    )
    allowance = (F.col("rest") - F.col("spent")).alias("allowance")
    return prefix_sums.select(
        "source", "block", "weight", "epochs", "whole_epochs", allowance
    )


def _permutation_key(epoch: Column, seed: int) -> Column:
    """Return the sort key of a block in the given epoch's permutation."""
    return F.xxhash64(F.lit(seed), "source", epoch, "block")


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return sum(count * size**exponent for size, count in size_counts.items())


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent that satisfies a monotonic predicate by bisection, or return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
