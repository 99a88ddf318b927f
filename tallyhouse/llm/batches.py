"""Vectorized tokenization and hashing with flat NumPy arrays, for operators that process Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of text each; an oversized text is never split."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in batch.columns
            if _is_text(column)
        )
        # Add a fixed per-row overhead, which also bounds the number of short texts in a slice.
        for start, end in zip(
            *run_boundaries(np.cumsum(row_bytes + 256, dtype=np.int64) // target_bytes)
        ):
            yield batch.slice(start, end - start)


def _is_text(values: pa.Array) -> bool:
    return pa.types.is_string(values.type) or pa.types.is_large_string(values.type)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into flat, dictionary-encoded tokens. Null texts have no tokens.

    Token `i` is `distinct[codes[i]]` and belongs to text `owners[i]`; `counts` holds the token count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each token, truncating n-grams at the end of their text."""
        token_hashes = hash_strings(self.distinct)[self.codes]
        ngram_hashes = token_hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes ^= ngram_hashes >> np.uint64(29)
            ngram_hashes[:-offset] += token_hashes[offset:] * (
                self.owners[offset:] == self.owners[:-offset]
            )
        return mix64(ngram_hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so that similar inputs give uncorrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(count)` for each count in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_boundaries(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs in which all of the equal-length `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]
