"""Exact substring deduplication: remove long repeated passages using suffix automata built over reference shards.

The reference is the corpus itself. Matching every document against every shard would take quadratic time, so each
window of words is matched only against the shard that contains all of its occurrences:

- The most widely shared passages form a bounded-size shard whose automaton is broadcast. Documents are matched
  against it map-side, so boilerplate and heavily duplicated text cause neither shuffle nor skew.
- Every other window is routed by its anchor (minimizer), the minimum hash of its n-grams. Identical windows have
  the same anchor. A window whose anchor occurs once is unique; the rest go to the shard of one segment containing
  the anchor. Adjacent windows usually map to the same shard and are shuffled as a single passage.

Hashes are used only for routing. Removal is decided by the automata's matching statistics on the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.automaton import maximal_matches, build_repeats_automaton
from tallyhouse.llm.batches import (
    TokenizedTexts,
    mix64,
    concat_ranges,
    run_boundaries,
    split_batches,
)
from tallyhouse.llm.steps import (
    ROW_KEY,
    Record,
    select_with_row_key,
    map_groups,
    map_records,
    never_broadcast,
    staged,
    join_on_row_key,
)
from tallyhouse.llm.text import (
    SPACE_PATTERN,
    WORD_PATTERN,
    total_span_length,
    merged_spans,
    empty_spans,
    replace_spans,
    span,
    extract_words,
)

# Consecutive windows per document segment. Shard ids are derived from segments, and no passage is longer than one.
_SEGMENT_SIZE = 1024
# Maximum number of windows per passage in the broadcast shard.
_COMMON_WINDOWS = 128


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    max_common_passages: int = 512,
    skew_threshold: int = 256,
) -> DataFrame:
    """Remove repeated passages. Return `doc_id`, the remaining `text`, `n_words`, `n_removed` and `spans` per row.

    A word is removed if it is part of `window` consecutive words that also occur at another position in any document;
    `spans` lists the removed word ranges. All occurrences are removed, including the first, and the remaining words
    keep their whitespace. Duplicate rows count as repeats, and null ids are supported. A null text stays null and
    has no words.

    `max_common_passages` bounds the broadcast shard. Windows whose anchor occurs more than `skew_threshold` times are
    routed individually by a hash of all their words, which bounds the other shards. Neither affects the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_with_row_key(docs, "text")
    common = _broadcast_common_shard(texts, window, max_common_passages)
    schema = "doc_id long, text_hash long, first int, windows int, anchor long, recurs boolean"
    anchor_runs = staged(
        texts.mapInArrow(partial(_assign_anchors, window=window, common=common), schema)
    )
    common.destroy()

    run_start = F.col("first")
    run_span = span(run_start, run_start + F.col("windows") + (window - 1)).alias(
        "span"
    )
    common_matches = anchor_runs.filter("anchor IS NULL").select(*ROW_KEY, run_span)
    passages = staged(
        _candidate_passages(
            texts, anchor_runs.filter("anchor IS NOT NULL"), window, skew_threshold
        )
    )
    matches_by_doc = common_matches.union(_match_in_shards(passages, window)).groupBy(
        *ROW_KEY
    )
    removed_spans = staged(
        matches_by_doc.agg(merged_spans(F.collect_set("span")).alias("spans"))
    )

    text = F.col("text")
    spans = F.coalesce("spans", empty_spans())
    indent = F.regexp_extract(text, f"^{SPACE_PATTERN}*", 0)
    spaced_words = extract_words(text, f"{WORD_PATTERN}{SPACE_PATTERN}*")
    remaining_text = F.concat(indent, replace_spans(spaced_words, spans, ""))
    return join_on_row_key(texts, never_broadcast(removed_spans)).select(
        "doc_id",
        F.when(F.size(spans) > 0, remaining_text).otherwise(text).alias("text"),
        F.size(extract_words(text)).cast("long").alias("n_words"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
    )


class _Windows:
    """Sliding word windows over a batch of texts. Window `i` starts at word `positions[i]` of text `owners[i]`."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self._words = TokenizedTexts(texts)
        self._length = length
        self._gram = max(length // 2 - 1, 1)
        positions = concat_ranges(self._words.counts)
        self._starts = np.flatnonzero(
            positions + length <= self._words.counts[self._words.owners]
        )
        self._grams = self._words.gram_hashes(self._gram)
        self.owners, self.positions = (
            self._words.owners[self._starts],
            positions[self._starts],
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether it equals the hash of the window's last n-gram."""
        min_hashes = self._grams
        width = 1
        num_grams = self._length - self._gram + 1
        while width < num_grams:
            step = min(width, num_grams - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return (
            min_hashes[self._starts],
            min_hashes[self._starts] == self._grams[self._starts + num_grams - 1],
        )

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a hash of the full contents of each selected window."""
        starts = self._starts[selection]
        last_offset = self._length - self._gram
        hashes = self._grams[starts + last_offset]
        for offset in range(0, last_offset, self._gram):
            hashes = mix64(hashes) + self._grams[starts + offset]
        return hashes

    def stretches(self, mask: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the [start, end) index ranges of consecutive windows selected by `mask` within each text."""
        starts, ends = run_boundaries(self.owners, mask)
        return zip(starts[mask[starts]].tolist(), ends[mask[starts]].tolist())

    def words(self, start: int, end: int) -> list[str]:
        codes = self._words.codes[
            self._starts[start] : self._starts[end - 1] + self._length
        ]
        return self._words.distinct.take(codes).to_numpy(zero_copy_only=False).tolist()


def _broadcast_common_shard(texts: DataFrame, window: int, limit: int) -> Broadcast:
    """Broadcast the anchors and automaton of up to `limit` passages, each guaranteed to occur at least twice."""

    def find_batch_repeats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield passages repeated within a batch. Frequent passages tend to be, so they are found without a shuffle."""
        for batch in split_batches(batches):
            windows = _Windows(batch["text"], window)
            _, inverse, counts = np.unique(
                windows.hashes(), return_inverse=True, return_counts=True
            )
            repeats = {
                (
                    windows.owners[i],
                    " ".join(windows.words(i, min(i + _COMMON_WINDOWS, end))),
                )
                for start, end in windows.stretches(counts[inverse] > 1)
                for i in range(start, end, _COMMON_WINDOWS)
            }
            yield pa.record_batch(
                {"passage": pa.array([passage for _, passage in repeats], pa.string())}
            )

    passage_counts = (
        texts.select("text")
        .mapInArrow(find_batch_repeats, "passage string")
        .groupBy("passage")
        .count()
    )
    passages = [
        row.passage
        for row in passage_counts.filter("count > 1")
        .orderBy(F.desc("count"), "passage")
        .take(limit)
    ]
    anchors, _ = _Windows(pa.array(passages, pa.string()), window).anchors()
    automaton = build_repeats_automaton((passage.split(" "), 2) for passage in passages)
    return texts.sparkSession.sparkContext.broadcast((np.unique(anchors), automaton))


def _assign_anchors(
    batches: Iterable[pa.RecordBatch], window: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield runs of `windows` consecutive windows that start at word `first` and share an `anchor`.

    The anchor is null for runs matched by the broadcast shard. `recurs` is true if the anchor occurs again within
    the run, which is always the case when two of its windows are identical.
    """
    common_anchors, automaton = common.value
    for batch in split_batches(batches):
        windows = _Windows(batch["text"], window)
        anchors, ends_with_anchor = windows.anchors()
        starts, ends = run_boundaries(anchors)
        has_common_anchor = np.repeat(
            np.isin(anchors[starts], common_anchors), ends - starts
        )
        is_matched = np.zeros(len(anchors), bool)
        for run_start, run_end in windows.stretches(has_common_anchor):
            for match_start, match_end in maximal_matches(
                automaton, windows.words(run_start, run_end), window
            ):
                is_matched[
                    run_start + match_start : run_start + match_end - window + 1
                ] = True
        # Use full-window hashes, since windows that only partly overlap a common passage would skew its anchors.
        anchors[has_common_anchor] = windows.hashes(has_common_anchor)
        anchors[is_matched] = 0

        starts, ends = run_boundaries(
            windows.owners, windows.positions // _SEGMENT_SIZE, anchors, is_matched
        )
        cumulative_hits = np.cumsum(ends_with_anchor | has_common_anchor)
        columns = {
            column: batch[column].take(windows.owners[starts]) for column in ROW_KEY
        } | {
            "first": windows.positions[starts].astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "anchor": pa.array(anchors[starts].view(np.int64), mask=is_matched[starts]),
            "recurs": cumulative_hits[ends - 1] > cumulative_hits[starts],
        }
        yield pa.record_batch(columns)


def _candidate_passages(
    texts: DataFrame, anchor_runs: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Return the text and target `shard` of the runs whose anchors occur more than once."""
    segment_id = F.xxhash64(*ROW_KEY, F.floor(F.col("first") / _SEGMENT_SIZE))
    anchors = anchor_runs.groupBy("anchor").agg(
        F.when(F.count("*") <= skew_threshold, F.min(segment_id)).alias("shard"),
        ((F.count("*") > 1) | F.max("recurs")).alias("is_repeated"),
    )
    shards = staged(anchors.filter("is_repeated").drop("is_repeated"))
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("first", "windows", "shard"))
    ).alias("runs")
    routes = staged(
        anchor_runs.join(never_broadcast(shards), "anchor")
        .groupBy(*ROW_KEY)
        .agg(sorted_runs)
    )
    routed = join_on_row_key(texts, never_broadcast(routes), "inner")
    flattened = routed.select(
        *ROW_KEY,
        F.col("text").cast("binary"),
        "runs.first",
        "runs.windows",
        "runs.shard",
    )
    schema = "doc_id long, text_hash long, first int, shard long, passage binary"
    return map_records(flattened, partial(_extract_passages, window=window), schema)


def _extract_passages(docs: Iterator[Record], window: int) -> Iterator[Record]:
    for doc in docs:
        words = doc["text"].split()
        key = {column: doc[column] for column in ROW_KEY}
        for start, end, shard in _merge_runs(
            zip(doc["first"], doc["windows"], doc["shard"])
        ):
            if shard is not None:
                yield key | {
                    "first": start,
                    "shard": shard,
                    "passage": b" ".join(words[start : end + window - 1]),
                }
                continue
            for i in range(start, end):
                passage = b" ".join(words[i : i + window])
                yield key | {
                    "first": i,
                    "shard": xxhash.xxh3_64_intdigest(passage) >> 1,
                    "passage": passage,
                }


def _merge_runs(runs: Iterable[tuple[int, int, int | None]]) -> list[list]:
    merged = []
    for start, num_windows, shard in runs:
        if merged and merged[-1][1:] == [start, shard] and start % _SEGMENT_SIZE:
            merged[-1][1] += num_windows
        else:
            merged.append([start, start + num_windows, shard])
    return merged


def _match_in_shards(passages: DataFrame, window: int) -> DataFrame:
    """Return the passages' repeated spans as document offsets. Identical passages are deduplicated before matching."""

    def match_shard(shard: Iterator[Record]) -> Iterator[Record]:
        tokenized = [
            (row["passage"].split(), row["count"], row["digest"]) for row in shard
        ]
        automaton = build_repeats_automaton(
            (words, count) for words, count, _ in tokenized
        )
        for words, _, digest in tokenized:
            for start, end in maximal_matches(automaton, words, window):
                yield {"digest": digest, "start": start, "end": end}

    digest_column = {"digest": F.unhex(F.sha2("passage", 256))}
    distinct_passages = (
        passages.groupBy("shard", "passage").count().withColumns(digest_column)
    )
    matches = staged(
        map_groups(
            distinct_passages,
            ["shard"],
            match_shard,
            "digest binary, start int, end int",
        )
    )
    joined = passages.withColumns(digest_column).join(
        never_broadcast(matches), "digest"
    )
    return joined.select(
        *ROW_KEY,
        span(F.col("first") + F.col("start"), F.col("first") + F.col("end")).alias(
            "span"
        ),
    )
