"""Column expressions for word-level text processing. All run in time linear in the length of the text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, whitespace is only the space character and the ASCII characters from tab to carriage return.
SPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, or an empty array if the text is null."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse whitespace to single spaces. Several times faster than splitting it into words."""
    return F.trim(F.regexp_replace(or_empty(text), r"\s(?:\s+|(?<! ))", " "))


def word_count(text: Column | str) -> Column:
    def count_words(normalized: Column) -> Column:
        num_spaces = F.octet_length(normalized) - F.octet_length(
            F.replace(normalized, F.lit(" "))
        )
        return F.when(normalized != "", num_spaces + 1).otherwise(0)

    return let(normalize_whitespace(text), count_words).cast("long")


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def sliding(values: Column, length: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `length` array elements, passed as separate arguments."""

    def map_windows(array: Column) -> Column:
        def combine_window(start: Column) -> Column:
            return combine(
                F.get(array, start),
                *(F.get(array, start + offset) for offset in range(1, length)),
            )

        return F.transform(index_range(F.size(array) - (length - 1)), combine_window)

    return let(values, map_windows)


def phrase(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (start, end) structs into a sorted array of spans. Ends are exclusive.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def replace_spans(tokens: Column, spans: Column, replacement: str) -> Column:
    """Concatenate `tokens`, substituting `replacement` for each span. `spans` must be sorted and non-overlapping."""

    def build_edits(bound_spans: Column) -> Column:
        def build_span_edits(current: Column, i: Column) -> Column:
            gap = current["start"] - F.zeroifnull(F.get(bound_spans, i - 1)["end"])
            deletions = F.array_repeat(F.lit(""), current["end"] - current["start"] - 1)
            return F.concat(
                F.array_repeat(F.lit(None).cast("string"), gap),
                F.array(F.lit(replacement)),
                deletions,
            )

        return F.flatten(F.transform(bound_spans, build_span_edits))

    return F.concat_ws(
        "",
        F.zip_with(
            let(spans, build_edits), tokens, lambda edit, token: F.coalesce(edit, token)
        ),
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
