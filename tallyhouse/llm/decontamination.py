"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its word k-grams. Identical windows have identical fingerprints and
adjacent windows usually share one, so about a third of the k-grams are enough to find every shared span of window
length. Fingerprints that also occur in the benchmark are expanded into their surrounding windows, which are then
compared exactly, so hash collisions can cost time but never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.steps import ROW_KEY, select_with_row_key, staged, join_on_row_key
from tallyhouse.llm.text import (
    ascii_lower,
    total_span_length,
    index_range,
    let,
    merged_spans,
    empty_spans,
    phrase,
    sliding,
    span,
    extract_words,
)
from tallyhouse.operators.frames import union_all

# Matches anything except ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[a-zA-Z0-9\P{ASCII}]+"
# Windows per segment. Texts are split into overlapping segments to bound the row size regardless of text length.
_SEGMENT_SIZE = 256
# The low bits of a k-gram's rank store its position in the segment, so the minimum rank also gives the argmin.
_POSITION_MASK = 2**16 - 1
# Broadcast up to this many 8-byte fingerprints; above that, use a shuffle join.
_MAX_BROADCAST_FINGERPRINTS = 10_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return `doc_id`, `n_words`, the word `spans` matching `benchmark`, `n_hit` and `items` for each row of `docs`.

    Spans are built from matches of `window` consecutive words of a benchmark item, or of the whole item if it is
    shorter. Matching ignores ASCII case and punctuation. `items` lists the distinct matching `item_id`s, sorted.
    Items with a null ID count towards the hits but are not listed. Null texts, texts without words and an empty
    benchmark produce no matches. Duplicate rows and null IDs are processed like any other row. No text is shuffled.
    """
    word_counts = select_with_row_key(
        docs, F.size(extract_words("text", _WORD_PATTERN)).cast("long").alias("n_words")
    )
    joined = join_on_row_key(word_counts, _shared_spans(docs, benchmark, window, gram))
    spans = F.coalesce("spans", empty_spans())
    items = F.coalesce("items", F.array())
    return joined.select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        items.alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, preserving all columns."""
    contaminated = _shared_spans(docs, benchmark, window, gram).select(*ROW_KEY)
    return join_on_row_key(
        select_with_row_key(docs, F.struct("*").alias("row")), contaminated, "anti"
    ).select("row.*")


def winnow(
    texts: DataFrame,
    words: Column,
    lengths: Sequence[int],
    gram: int,
    key: Sequence[str] = (),
) -> DataFrame:
    """Return one row per selected `fingerprint` of `words` for each window `length`, with the `key` of `texts`.

    `context` holds the words, from position `start`, that cover all windows represented by the fingerprint.
    """
    segments = let(
        words,
        lambda word_array: F.concat(
            *(_split_segments(word_array, length, gram) for length in lengths)
        ),
    )
    length = F.col("length")
    window_start = F.col("first")
    max_offset = F.greatest(length - gram, F.lit(0))

    def min_rank(window_start: Column) -> Column:
        offsets = range(max(max(lengths) - gram, 1) + 1)
        return F.least(
            *(
                F.when(max_offset >= offset, F.get("ranks", window_start + offset))
                for offset in offsets
            )
        )

    windows = texts.select(*key, F.inline(segments)).withColumn(
        "first", F.explode(index_range(F.size("ranks") - max_offset))
    )
    selected_windows = windows.filter(
        (window_start == 0) | (min_rank(window_start) != min_rank(window_start - 1))
    )
    position = min_rank(window_start).bitwiseAND(_POSITION_MASK).cast("int")
    context_start = F.greatest(position - max_offset, F.lit(0))
    return selected_windows.select(
        *key,
        min_rank(window_start).bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
        length,
        (F.col("offset") + context_start).alias("start"),
        F.slice("words", context_start + 1, position + length - context_start).alias(
            "context"
        ),
    )


def _split_segments(words: Column, length: int, gram: int) -> Column:
    def rank_kgrams(offset: Column, segment: Column) -> Column:
        hashes = sliding(segment, min(gram, length), F.xxhash64)
        ranks = F.transform(
            hashes, lambda value, i: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        )
        return F.struct(
            *alias_columns(
                {
                    "offset": offset,
                    "length": F.lit(length),
                    "words": segment,
                    "ranks": ranks,
                }
            )
        )

    def build_segment(index: Column) -> Column:
        return let(
            F.slice(words, index * _SEGMENT_SIZE + 1, _SEGMENT_SIZE + length - 1),
            lambda segment: rank_kgrams(index * _SEGMENT_SIZE, segment),
        )

    return F.transform(
        index_range(F.ceil((F.size(words) - length + 1) / _SEGMENT_SIZE).cast("int")),
        build_segment,
    )


def _shared_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return `spans` and `items` for documents with at least one benchmark match."""
    if min(window, gram) < 1 or window + _SEGMENT_SIZE > _POSITION_MASK:
        raise ValueError(
            f"window and gram must be from 1 to {_POSITION_MASK - _SEGMENT_SIZE} words"
        )
    words = extract_words(ascii_lower("text"), _WORD_PATTERN)
    items = staged(
        benchmark.select("item_id", words.alias("words")).filter(F.size("words") > 0)
    )
    window_length = F.least(F.size("words"), F.lit(window))
    lengths = sorted(
        length for (length,) in items.select(window_length).distinct().collect()
    ) or [window]

    fingerprints_by_length = (
        winnow(items.filter(window_length == n), F.col("words"), [n], gram)
        for n in lengths
    )
    benchmark_fingerprints = staged(
        union_all(fingerprints_by_length).select("fingerprint").distinct()
    )
    if benchmark_fingerprints.count() <= _MAX_BROADCAST_FINGERPRINTS:
        benchmark_fingerprints = F.broadcast(benchmark_fingerprints)
    hits = winnow(
        select_with_row_key(docs, "text"), words, lengths, gram, ROW_KEY
    ).join(benchmark_fingerprints, "fingerprint", "semi")

    matches = _expand_hits(hits).join(
        staged(_benchmark_windows(items, window)), "window"
    )
    matches_by_doc = matches.groupBy(*ROW_KEY).agg(
        *(F.collect_set(column).alias(column) for column in ("spans", "items"))
    )
    distinct_items = F.sort_array(F.array_distinct(F.flatten("items")))
    return staged(
        matches_by_doc.withColumns(
            {"spans": merged_spans(F.col("spans")), "items": distinct_items}
        )
    )


def _expand_hits(hits: DataFrame) -> DataFrame:
    """Expand each fingerprint hit into one row per candidate window in its context."""
    context = F.col("context")
    length = F.col("length")
    start = F.col("start") + F.col("shift")
    shifted = hits.withColumn(
        "shift", F.explode(index_range(F.size(context) - length + 1))
    )
    window = phrase(F.slice(context, F.col("shift") + 1, length))
    return shifted.select(
        *ROW_KEY, window.alias("window"), span(start, start + length).alias("spans")
    )


def _benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window, to avoid join fan-out on text that many items share."""
    words = F.col("words")
    windows = F.when(F.size(words) < window, F.array(phrase(words))).otherwise(
        sliding(words, window, phrase)
    )
    item_windows = items.select("item_id", F.explode(windows).alias("window"))
    return item_windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
