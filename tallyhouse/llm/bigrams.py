"""Exact unigram and bigram counts for a corpus, partitioned over a 2D grid.

The vocabulary is hash-partitioned into `grid_size` groups. Each (context, word) bigram is assigned to the cell whose
row is the context's group and whose column is the word's group. A cell therefore needs only two vocabulary groups,
and the bigrams of even the most frequent word are spread over a whole row or column. The grid grows with the corpus
to keep the cell size stable. Each group and each cell is stored as one row of packed arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    TokenizedTexts,
    hash_strings,
    run_boundaries,
    split_batches,
)
from tallyhouse.llm.packing import (
    pack_numbers,
    pack_words,
    unpack_numbers,
    unpack_words,
)
from tallyhouse.llm.steps import Record, chunks, map_groups, never_broadcast, staged
from tallyhouse.operators.frames import union_all

CELL_KEY = ["row", "column"]
# End-of-text token, also used as the context of a text's first word. It is whitespace, so it can't collide with a word.
_BOUNDARY_TOKEN = "\n"
_BLOCK_BYTES = 2**22
# Approximate number of words or bigrams that a task unpacks at a time.
_CHUNK_SIZE = 2**19


class Tokens:
    """A tokenized batch of texts: the ASCII-lowercased words of each text, followed by the boundary token.

    Token `i` is `distinct[words[i]]`, follows `distinct[contexts[i]]` and belongs to text `owners[i]`.
    """

    def __init__(self, texts: pa.Array, grid_size: int) -> None:
        tokenized = TokenizedTexts(pc.ascii_lower(texts))
        self.distinct = pa.concat_arrays(
            [tokenized.distinct, pa.array([_BOUNDARY_TOKEN], tokenized.distinct.type)]
        )
        self.words = np.insert(
            tokenized.codes, np.cumsum(tokenized.counts), len(tokenized.distinct)
        )
        self.contexts = np.roll(self.words, 1)
        self.owners = np.repeat(np.arange(len(texts)), tokenized.counts + 1)
        self.groups = (hash_strings(self.distinct) % np.uint64(grid_size)).astype(
            np.int64
        )
        self._side = grid_size

    def parcels(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[Record, np.ndarray]]:
        """Partition bigrams by grid cell, yielding each cell's packed record and the input indices of its bigrams."""
        for cell, indices in group_indices(
            self.groups[contexts] * self._side + self.groups[words]
        ):
            pairs = {"contexts": contexts[indices], "words": words[indices]}
            packed = {
                name: pack_words(self.distinct.take(codes))
                for name, codes in pairs.items()
            }
            yield {
                "row": cell // self._side,
                "column": cell % self._side,
                "size": len(indices),
                **packed,
            }, indices


@dataclass(frozen=True)
class BigramCounts:
    """Unigram and bigram counts for a corpus of `n_bytes` bytes, `n_tokens` tokens and `n_types` distinct tokens.

    `vocabulary` holds the sorted `words` of each `group` and their `counts`. A word's ID is its index in its group.
    `cells` holds the sorted `pairs` of word IDs, their `counts`, and the total count as `tokens`.
    """

    side: int
    vocabulary: DataFrame
    cells: DataFrame
    n_bytes: int
    n_tokens: int
    n_types: int


def count_bigrams(docs: DataFrame, cell_bytes: int) -> BigramCounts:
    """Count all unigrams and bigrams, pre-aggregating each batch. Uses about one cell per `cell_bytes` of text."""
    texts = docs.select("text")
    n_bytes = text_bytes(docs)
    grid_size = max(math.ceil(math.sqrt(n_bytes / cell_bytes)), 1)

    def count_words(batch: pa.RecordBatch) -> Iterator[Record]:
        tokens = Tokens(batch["text"], grid_size)
        counts = np.bincount(tokens.words)
        for group, indices in group_indices(tokens.groups):
            yield {"group": group} | _pack_word_counts(
                tokens.distinct.take(indices), counts[indices]
            )

    def count_pairs(batch: pa.RecordBatch) -> Iterator[Record]:
        tokens = Tokens(batch["text"], grid_size)
        pairs, counts = np.unique(
            encode_pairs(tokens.contexts, tokens.words), return_counts=True
        )
        for record, indices in tokens.parcels(*decode_pairs(pairs)):
            yield record | {"counts": pack_numbers(counts[indices])}

    schema = "group long, size long, tokens long, words binary, counts binary"
    salted_counts = map_blocks(texts, count_words, schema).withColumn(
        "lane", F.spark_partition_id() % grid_size
    )
    partial_counts = map_groups(
        salted_counts,
        ["group", "lane"],
        _merge_word_counts,
        schema,
        tasks=grid_size * grid_size,
    )
    vocabulary = staged(
        map_groups(
            partial_counts, ["group"], _merge_word_counts, schema, tasks=2 * grid_size
        )
    )
    n_tokens, n_types = vocabulary.agg(
        F.zeroifnull(F.sum("tokens")), F.zeroifnull(F.sum("size"))
    ).first()

    schema = (
        "row long, column long, size long, contexts binary, words binary, counts binary"
    )
    cell_vocab = replicate_by_row(vocabulary, grid_size, row_words="words").join(
        replicate_by_column(vocabulary, grid_size, column_words="words"), CELL_KEY
    )
    cell_inputs = union_all([cell_vocab, map_blocks(texts, count_pairs, schema)])
    schema = "row long, column long, tokens long, pairs binary, counts binary"
    cells = staged(
        map_groups(
            cell_inputs,
            CELL_KEY,
            _merge_pair_counts,
            schema,
            order=["size"],
            tasks=grid_size * grid_size,
        )
    )
    return BigramCounts(grid_size, vocabulary, cells, n_bytes, n_tokens, n_types)


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.zeroifnull(F.sum(F.octet_length("text"))) + F.count("*")).first()[
        0
    ]


def map_blocks(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply `func` to batches of a few megabytes of text and return the resulting records as a DataFrame."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            yield pa.RecordBatch.from_pylist(list(func(batch)))

    return docs.mapInArrow(process_batches, schema)


def replicate_by_row(
    groups: DataFrame, grid_size: int, **columns: Column | str
) -> DataFrame:
    """Replicate each group's `columns` to every cell in its grid row."""
    return _replicate_groups(groups, grid_size, "row", "column", columns)


def replicate_by_column(
    groups: DataFrame, grid_size: int, **columns: Column | str
) -> DataFrame:
    """Replicate each group's `columns` to every cell in its grid column."""
    return _replicate_groups(groups, grid_size, "column", "row", columns)


def iter_column_chunks(records: Iterable[Record]) -> Iterator[dict[str, list]]:
    """Yield packed records in chunks small enough to unpack at once, each as a list of values per column."""
    for chunk in chunks(records, itemgetter("size"), _CHUNK_SIZE):
        yield {column: [record[column] for record in chunk] for column in chunk[0]}


def lookup_word_ids(vocab: pa.Array, packed_words: Iterable[bytes]) -> np.ndarray:
    """Look up the IDs of packed words in their vocabulary group. Out-of-vocabulary words get the ID `len(vocab)`."""
    # Build the hash table from the distinct query words, since there are far fewer of them than vocabulary words.
    query_words = unpack_words(*packed_words).dictionary_encode()
    word_ids = np.full(len(query_words.dictionary) + 1, len(vocab), np.int32)
    word_ids[pc.index_in(vocab, query_words.dictionary).fill_null(-1).to_numpy()] = (
        np.arange(len(vocab))
    )
    return word_ids[query_words.indices.to_numpy()]


def encode_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (contexts.astype(np.int64) << 32) | words


def decode_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key and the indices where it occurs, in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, end in zip(*run_boundaries(keys[order])):
        yield int(keys[order[start]]), order[start:end]


def _replicate_groups(
    groups: DataFrame,
    grid_size: int,
    group_axis: str,
    replica_axis: str,
    columns: dict[str, Column | str],
) -> DataFrame:
    replica_index = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid_size - 1)))
    return never_broadcast(
        groups.select("group", replica_index, *columns.values()).toDF(
            group_axis, replica_axis, *columns
        )
    )


def _pack_word_counts(words: pa.Array, counts: np.ndarray) -> Record:
    return {
        "size": len(words),
        "tokens": int(counts.sum()),
        "words": pack_words(words),
        "counts": pack_numbers(counts),
    }


def _merge_word_counts(records: Iterator[Record]) -> Iterator[Record]:
    words, counts = unpack_words(), unpack_numbers()
    for chunk in iter_column_chunks(records):
        encoded = pa.concat_arrays(
            [words, unpack_words(*chunk["words"])]
        ).dictionary_encode()
        partial_counts = np.concatenate([counts, unpack_numbers(*chunk["counts"])])
        words = encoded.dictionary
        counts = np.bincount(encoded.indices.to_numpy(), partial_counts)
    order = pc.sort_indices(words).to_numpy()
    yield _pack_word_counts(words.take(order), counts[order])


def _merge_pair_counts(records: Iterator[Record]) -> Iterator[Record]:
    """Merge a cell's partial bigram counts. Its vocabulary record has a null `size`, so it sorts first."""
    cell_vocab = next(records)
    row_vocab = unpack_words(cell_vocab["row_words"])
    column_vocab = unpack_words(cell_vocab["column_words"])
    pairs = counts = unpack_numbers()
    for chunk in iter_column_chunks(records):
        chunk_pairs = encode_pairs(
            lookup_word_ids(row_vocab, chunk["contexts"]),
            lookup_word_ids(column_vocab, chunk["words"]),
        )
        pairs, inverse = np.unique(
            np.concatenate([pairs, chunk_pairs]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, unpack_numbers(*chunk["counts"])])
        )
    yield {
        "tokens": int(counts.sum()),
        "pairs": pack_numbers(pairs),
        "counts": pack_numbers(counts),
    }
