"""A hierarchical Pitman-Yor bigram language model (Teh, 2006) for perplexity scoring.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it.
Each table sends one customer to a root restaurant shared by all contexts, whose base distribution is uniform over the
vocabulary plus one unknown word. Token probabilities are averaged over several seating arrangements drawn by Gibbs
sampling. No word or bigram is pruned: the model is partitioned over the `bigrams` grid and is never collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import mix64, run_boundaries
from tallyhouse.llm.bigrams import (
    CELL_KEY,
    BigramCounts,
    Tokens,
    replicate_by_column,
    replicate_by_row,
    count_bigrams,
    decode_pairs,
    iter_column_chunks,
    map_blocks,
    lookup_word_ids,
    encode_pairs,
    group_indices,
    text_bytes,
)
from tallyhouse.llm.packing import pack_numbers, unpack_numbers, unpack_words
from tallyhouse.llm.restaurants import PitmanYor
from tallyhouse.llm.steps import Record, map_groups, map_records, staged, task_count
from tallyhouse.operators.frames import union_all

# Sum log probabilities in fixed point (multiples of 2^-32), so that scores don't depend on summation order.
_FIXED_POINT_SCALE = 2.0**32
_SUM_COLUMNS = ("n_tokens", "n_known", "base_cost", "cost")


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the context and root priors, the burn-in sweeps and the number of samples to average.

    Sampling starts from one table per word type in each restaurant, which is equivalent to Kneser-Ney smoothing and
    already close to the posterior.
    """

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    root: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def random(self, *stream: int) -> np.random.Generator:
        """Return an RNG seeded by `stream`, so draws match across task retries and cells that share a restaurant."""
        return np.random.default_rng([self.seed, len(stream), *stream])


class RootStats(NamedTuple):
    """The root restaurant's total customer and table counts after a sweep, and the uniform base probability."""

    sweep: int
    customers: int
    tables: int
    uniform: float


@dataclass(frozen=True)
class Seating:
    """One Gibbs sample of the seating arrangement.

    `cells` holds each bigram's `tables`; `groups` holds each word's `context_tables`, `customers` and `root_tables`.
    """

    cells: DataFrame
    groups: DataFrame
    root: RootStats


@dataclass(frozen=True)
class LanguageModel:
    counts: BigramCounts
    seatings: Sequence[Seating]
    sampler: SamplerConfig
    cell_bytes: int


def train_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    cell_bytes: int = 12 * 2**20,
) -> LanguageModel:
    """Train a model on all tokens in `docs`, including duplicate rows. Null texts are treated as empty.

    Each task holds the bigrams of about `cell_bytes` of text. The model is valid until the Spark application ends.
    """
    if sampler.samples < 1 or sampler.burn_in < 0:
        raise ValueError("at least one seating must be sampled")
    counts = count_bigrams(docs, cell_bytes)
    seatings = [_gibbs_sweep(counts, sampler, None)]
    for _ in range(sampler.burn_in + sampler.samples):
        seatings.append(_gibbs_sweep(counts, sampler, seatings[-1]))
    return LanguageModel(counts, seatings[-sampler.samples :], sampler, cell_bytes)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known`, the log10 probability `score`, `perplexity` and `base_score` for each `doc_id`.

    Tokens are the ASCII-lowercased words plus an end-of-text token, which is the only token of a null or empty text.
    `base_score` is a unigram baseline with additive smoothing of 0.5. Rows with the same ID are aggregated into one
    document, and rows with a null ID are dropped. A model trained on an empty corpus contains only the unknown word
    and gives every text a score of 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    counts = model.counts
    grid_size = model.counts.side
    buckets = max(math.ceil(text_bytes(texts) / model.cell_bytes), 1)
    n_tasks = task_count(docs.sparkSession, buckets)

    # Handle skew by salting: replicate cells with a disproportionate share of tokens and spread their records over
    # the replicas. There are fewer skewed cells than tasks.
    n_salts = F.floor(F.col("tokens") / max(counts.n_tokens, 1) * n_tasks).alias(
        "lanes"
    )
    skewed_cells = counts.cells.select(*CELL_KEY, n_salts).filter("lanes > 1")
    n_salts_by_cell = {
        (row, column): n_salts for row, column, n_salts in skewed_cells.collect()
    }
    parts = _model_parts(model).join(F.broadcast(skewed_cells), CELL_KEY, "left")
    salted_parts = parts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
    ).drop("lanes")

    def partition_tokens(batch: pa.RecordBatch) -> Iterator[Record]:
        tokens = Tokens(batch["text"], grid_size)
        doc_ids = batch["doc_id"].to_numpy()
        partition_id = batch["origin"][0].as_py()
        for record, indices in tokens.parcels(tokens.contexts, tokens.words):
            doc_indices = tokens.owners[indices]
            starts, ends = run_boundaries(doc_indices)
            record["lane"] = partition_id % n_salts_by_cell.get(
                (record["row"], record["column"]), 1
            )
            yield record | _pack_arrays(
                {"ids": doc_ids[doc_indices[starts]], "n_tokens": ends - starts}
            )

    schema = "row long, column long, size long, contexts binary, words binary, lane long, ids binary, n_tokens binary"
    packed_tokens = map_blocks(
        texts.withColumn("origin", F.spark_partition_id()), partition_tokens, schema
    )
    roots = [seating.root for seating in model.seatings]
    base_total = counts.n_tokens + (counts.n_types + 1) / 2
    score_cell = partial(
        _score_cell,
        sampler=model.sampler,
        roots=roots,
        base_total=base_total,
        buckets=buckets,
    )
    schema = ", ".join(
        [
            "bucket long",
            "size long",
            *(f"{name} binary" for name in ("ids", *_SUM_COLUMNS)),
        ]
    )
    partial_scores = map_groups(
        union_all([salted_parts, packed_tokens]),
        [*CELL_KEY, "lane"],
        score_cell,
        schema,
        order=["size"],
        tasks=n_tasks,
    )
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_SUM_COLUMNS))
    return map_groups(
        partial_scores, ["bucket"], _merge_partial_scores, schema, tasks=n_tasks
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        (-F.col("cost") / _FIXED_POINT_SCALE).alias("score"),
        F.pow(10.0, F.col("cost") / _FIXED_POINT_SCALE / F.col("n_tokens")).alias(
            "perplexity"
        ),
        (-F.col("base_cost") / _FIXED_POINT_SCALE).alias("base_score"),
    )


def _gibbs_sweep(
    counts: BigramCounts, sampler: SamplerConfig, previous: Seating | None
) -> Seating:
    """Resample the table counts of all context restaurants, then those of the root restaurant."""
    cells = counts.cells
    grid_size = counts.side
    root = previous and previous.root
    if previous:
        cells = cells.join(
            replicate_by_row(
                previous.groups, grid_size, context_tables="context_tables"
            ),
            CELL_KEY,
        )
        cells = cells.join(
            replicate_by_column(
                previous.groups,
                grid_size,
                customers="customers",
                root_tables="root_tables",
            ),
            CELL_KEY,
        )
    schema = "row long, column long, tables binary, by_context binary, by_word binary"
    cells = staged(
        map_records(
            cells, partial(_sample_context_tables, sampler=sampler, root=root), schema
        )
    )

    tables_by_context = cells.select(F.col("row").alias("group"), "by_context")
    tables_by_word = cells.select(F.col("column").alias("group"), "by_word")
    schema = "group long, n_customers long, n_tables long, context_tables binary, customers binary, root_tables binary"
    sample_root = partial(_sample_root_tables, sampler=sampler, root=root)
    groups = staged(
        map_groups(
            union_all([tables_by_context, tables_by_word]),
            ["group"],
            sample_root,
            schema,
            tasks=grid_size,
        )
    )
    n_customers, n_tables = groups.agg(
        F.zeroifnull(F.sum("n_customers")), F.zeroifnull(F.sum("n_tables"))
    ).first()
    return Seating(
        cells,
        groups,
        RootStats(
            root.sweep + 1 if root else 0,
            n_customers,
            n_tables,
            1 / (counts.n_types + 1),
        ),
    )


def _sample_context_tables(
    cells: Iterator[Record], sampler: SamplerConfig, root: RootStats | None
) -> Iterator[Record]:
    for cell in cells:
        contexts, words = decode_pairs(unpack_numbers(cell["pairs"]))
        tables = np.ones(len(words), np.int64)
        if root:
            row, column = cell["row"], cell["column"]
            context_tables = unpack_numbers(cell["context_tables"])
            new_table_weights = sampler.contexts.draw_openness(
                context_tables, sampler.random(root.sweep, 0, row)
            )
            # The root distribution is a Dirichlet sample whose normalizing sum is effectively constant.
            root_counts = unpack_numbers(cell["customers"]), unpack_numbers(
                cell["root_tables"]
            )
            masses = sampler.random(root.sweep, 1, column).gamma(
                sampler.root.mass(*root_counts, root.tables, root.uniform)
            )
            weights = (
                new_table_weights[contexts]
                * masses[words]
                / (sampler.root.strength + root.customers)
            )
            rng = sampler.random(root.sweep, 2, row, column)
            tables = sampler.contexts.draw_tables(
                unpack_numbers(cell["counts"]), weights, rng
            )
        table_counts = {
            "tables": tables,
            "by_context": np.bincount(contexts, tables),
            "by_word": np.bincount(words, tables),
        }
        yield {column: cell[column] for column in CELL_KEY} | _pack_arrays(table_counts)


def _sample_root_tables(
    cells: Iterator[Record], sampler: SamplerConfig, root: RootStats | None
) -> Iterator[Record]:
    context_tables = customers = unpack_numbers()
    for cell in cells:
        context_tables = _padded_sum(context_tables, unpack_numbers(cell["by_context"]))
        customers = _padded_sum(customers, unpack_numbers(cell["by_word"]))
    tables = np.ones(len(customers), np.int64)
    if root:
        weight = (
            sampler.root.draw_openness(root.tables, sampler.random(root.sweep, 3))
            * root.uniform
        )
        tables = sampler.root.draw_tables(
            customers, tables * weight, sampler.random(root.sweep, 4, cell["group"])
        )
    group_counts = {
        "context_tables": context_tables,
        "customers": customers,
        "root_tables": tables,
    }
    yield {
        "n_customers": int(customers.sum()),
        "n_tables": int(tables.sum()),
    } | _pack_arrays(group_counts)


def _model_parts(model: LanguageModel) -> DataFrame:
    """Return the model data each cell needs for scoring: one row per packed array, with its `part` and `seating`."""

    def unpivot_parts(
        df: DataFrame, key: Sequence[str], sample_index: int, **parts: str
    ) -> DataFrame:
        part_map = F.create_map(
            *chain.from_iterable(
                (F.lit(part), column) for part, column in parts.items()
            )
        )
        return df.select(
            *key,
            F.lit(sample_index).alias("seating"),
            F.explode(part_map).alias("part", "pack"),
        )

    counts, group_key = model.counts, ["group"]
    row_parts = [
        unpivot_parts(
            counts.vocabulary, group_key, 0, row_words="words", row_counts="counts"
        )
    ]
    column_parts = [
        unpivot_parts(
            counts.vocabulary,
            group_key,
            0,
            column_words="words",
            column_counts="counts",
        )
    ]
    cell_parts = [
        unpivot_parts(counts.cells, CELL_KEY, 0, pairs="pairs", counts="counts")
    ]
    for sample_index, seating in enumerate(model.seatings):
        row_parts.append(
            unpivot_parts(
                seating.groups, group_key, sample_index, context_tables="context_tables"
            )
        )
        column_parts.append(
            unpivot_parts(
                seating.groups,
                group_key,
                sample_index,
                customers="customers",
                root_tables="root_tables",
            )
        )
        cell_parts.append(
            unpivot_parts(seating.cells, CELL_KEY, sample_index, tables="tables")
        )
    passthrough = {column: column for column in ("seating", "part", "pack")}
    replicated = replicate_by_row(
        union_all(row_parts), counts.side, **passthrough
    ), replicate_by_column(union_all(column_parts), counts.side, **passthrough)
    return union_all([*replicated, *cell_parts])


class _ModelCell:
    """One grid cell of a model. Every count array ends with a sentinel 0 that unknown words and bigrams map to."""

    def __init__(
        self,
        parts: dict[tuple[str, int], bytes],
        sampler: SamplerConfig,
        roots: Sequence[RootStats],
    ) -> None:
        def load_counts(part: str, sample_index: int = 0) -> np.ndarray:
            values = np.append(unpack_numbers(parts.get((part, sample_index))), 0)
            return values.astype(np.min_scalar_type(values.max()))

        self._row, self._column = (
            unpack_words(parts.get((part, 0))) for part in ("row_words", "column_words")
        )
        self._pairs = unpack_numbers(parts.get(("pairs", 0)))
        self._counts, self._row_counts, self._column_counts = map(
            load_counts, ("counts", "row_counts", "column_counts")
        )
        self._contexts = sampler.contexts
        self._seatings = []
        for sample_index, root in enumerate(roots):
            root_counts = load_counts("customers", sample_index), load_counts(
                "root_tables", sample_index
            )
            root_probs = sampler.root.predict(
                *root_counts, root.customers, root.tables, root.uniform
            )
            self._seatings.append(
                (
                    load_counts("tables", sample_index),
                    load_counts("context_tables", sample_index),
                    root_probs,
                )
            )

    def predict(
        self, contexts: Sequence[bytes], words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each packed token's training count and its probability given its context, averaged over samples."""
        pairs = encode_pairs(
            lookup_word_ids(self._row, contexts), lookup_word_ids(self._column, words)
        )
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        context_ids, word_ids = decode_pairs(unique_pairs)
        pair_indices = np.searchsorted(self._pairs, unique_pairs)
        pair_indices[np.append(self._pairs, -1)[pair_indices] != unique_pairs] = len(
            self._pairs
        )
        customers = self._counts[pair_indices]
        context_customers = self._row_counts[context_ids].astype(float)
        prob_sums = sum(
            self._contexts.predict(
                customers,
                tables[pair_indices],
                context_customers,
                context_tables[context_ids],
                root_probs[word_ids],
            )
            for tables, context_tables, root_probs in self._seatings
        )
        return self._column_counts[word_ids][inverse], prob_sums[inverse] / len(
            self._seatings
        )


def _score_cell(
    records: Iterator[Record],
    sampler: SamplerConfig,
    roots: Sequence[RootStats],
    base_total: float,
    buckets: int,
) -> Iterator[Record]:
    """Yield a cell's partial sums per document, packed by `bucket` of IDs. Model parts must come first in `records`."""
    parts = {}
    for record in records:
        if record["part"] is None:
            break
        parts[record["part"], record["seating"]] = record["pack"]
    else:
        return
    cell = _ModelCell(parts, sampler, roots)
    for chunk in iter_column_chunks(chain([record], records)):
        train_counts, probabilities = cell.predict(chunk["contexts"], chunk["words"])
        doc_ids = unpack_numbers(*chunk["ids"])
        n_tokens = unpack_numbers(*chunk["n_tokens"])
        token_metrics = {
            "n_known": train_counts > 0,
            "base_cost": _scaled_neg_log_prob((train_counts + 0.5) / base_total),
            "cost": _scaled_neg_log_prob(probabilities),
        }
        starts = np.cumsum(n_tokens) - n_tokens
        sums = {
            name: np.add.reduceat(values.astype(np.int64), starts)
            for name, values in token_metrics.items()
        }
        sums |= {"ids": doc_ids, "n_tokens": n_tokens}
        for bucket, indices in group_indices(
            mix64(doc_ids.view(np.uint64)) % np.uint64(buckets)
        ):
            yield {"bucket": bucket, "size": len(indices)} | _pack_arrays(
                {name: sums[name][indices] for name in sums}
            )


def _merge_partial_scores(partial_scores: Iterator[Record]) -> Iterator[Record]:
    doc_ids = unpack_numbers()
    sums = dict.fromkeys(_SUM_COLUMNS, unpack_numbers())
    for chunk in iter_column_chunks(partial_scores):
        doc_ids, inverse = np.unique(
            np.concatenate([doc_ids, unpack_numbers(*chunk["ids"])]),
            return_inverse=True,
        )
        for name, previous in sums.items():
            sums[name] = np.zeros(len(doc_ids), np.int64)
            np.add.at(
                sums[name],
                inverse,
                np.concatenate([previous, unpack_numbers(*chunk[name])]),
            )
    for values in zip(
        doc_ids.tolist(), *(sums[name].tolist() for name in _SUM_COLUMNS)
    ):
        yield dict(zip(("doc_id", *_SUM_COLUMNS), values))


def _scaled_neg_log_prob(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) * _FIXED_POINT_SCALE)


def _pack_arrays(arrays: dict[str, np.ndarray]) -> Record:
    return {name: pack_numbers(values) for name, values in arrays.items()}


def _padded_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    size = max(len(left), len(right))
    return np.pad(left, (0, size - len(left))) + np.pad(right, (0, size - len(right)))
