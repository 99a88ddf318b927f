"""An inverted trigram index for finding the candidate documents that a regular expression could match.

Every match of `api_?key` contains `api`, plus either `pik`, `ike` and `key` or `pi_`, `i_k`, `_ke` and `key`. Running
this Boolean query over the posting lists leaves few documents to scan with the regex. See Cox, "Regular Expression
Matching with a Trigram Index" (2012). A trigram is three consecutive bytes of the lowercased text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import index_range

# A subpattern is expanded into its exact set of matches only if it has at most this many.
_MAX_EXACT_STRINGS = 32
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: the AND of `parts` if `needs_all`, otherwise their OR."""

    needs_all: bool
    parts: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


# Query for a pattern with no required trigrams: every document is a candidate.
MATCH_ALL = Query(True, ())


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build the posting lists: per `trigram` and `block` of 64 ids, a bitmap `bits` of the documents containing it.

    Even a very frequent trigram's list is spread across blocks. To reuse the index for many scans, store it sorted
    by trigram. If it is queried directly, Catalyst pushes the lookup filter down and builds only the lists needed.
    """
    texts = docs.select(
        doc_slot().alias("slot"), F.lower("text").cast("binary").alias("bytes")
    )
    positions = texts.withColumn("at", F.explode(index_range(F.length("bytes") - 2)))
    slot = F.col("slot")
    trigram = F.substring("bytes", F.col("at") + 1, 3).alias("trigram")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _slot_bit(slot))
    return positions.groupBy(trigram, slot_block(slot).alias("block")).agg(
        F.bit_or(bit).alias("bits")
    )


def lookup_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `block` that has a candidate, with a `candidates` struct of one document bitmap per query."""
    query_trigrams = sorted(
        trigram.encode() for query in queries.values() for trigram in query.trigrams()
    )
    bitmaps = F.struct(
        *(_evaluate_query(query).alias(name) for name, query in queries.items())
    ).alias("candidates")
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(bitmaps)
    )
    return blocks.filter(F.exists(F.array("candidates.*"), lambda bits: bits != 0))


def doc_slot() -> Column:
    """Return a document's slot in the posting lists. Slot collisions only add false-positive candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def slot_block(slot: Column) -> Column:
    return F.shiftright(slot, 6)


def is_slot_set(bits: Column, slot: Column) -> Column:
    return F.getbit(bits, _slot_bit(slot)) == 1


def regex_to_query(pattern: str) -> Query:
    """Return a trigram query that every text matching `pattern` satisfies, or `MATCH_ALL` if Python can't parse it."""
    try:
        return _as_query(_analyse_sequence(regex_syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _slot_bit(slot: Column) -> Column:
    return slot.bitwiseAND(63).cast("int")


def _evaluate_query(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.bit_or(
            F.when(F.col("trigram") == query.encode(), F.col("bits")).otherwise(0)
        )
    bitmaps = map(_evaluate_query, query.parts)
    return reduce(
        lambda acc, x: acc.bitwiseAND(x) if query.needs_all else acc.bitwiseOR(x),
        bitmaps,
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact set of strings a sequence of regex nodes matches if it is small, or else the implied query."""
    required, exact_strings = [], {""}
    for node in nodes:
        part = _analyse_node(*node)
        if isinstance(part, Query):
            required += [_as_query(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyse_node(opcode, argument) -> set[str] | Query:
    match opcode.name, argument:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case "IN", members:
            return _merge_alternatives(
                [_analyse_node(*member) for member in members], _MAX_CLASS_SIZE
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches], _MAX_EXACT_STRINGS
            )
        case "SUBPATTERN", (*_, body):
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives(
                    [{""}, _analyse_sequence(body)], _MAX_EXACT_STRINGS
                )
            # Repeating more than three times adds no new trigrams.
            repeated = _analyse_sequence(list(body) * min(min_count, 3))
            return repeated if min_count == max_count <= 3 else _as_query(repeated)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def _merge_alternatives(
    options: list[set[str] | Query], limit: int
) -> set[str] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and len(union := set().union(*options)) <= limit
    ):
        return union
    return _any_of([_as_query(option) for option in options])


def _as_query(analysis: set[str] | Query) -> Query:
    if isinstance(analysis, Query):
        return analysis
    # An alternative that contains another as a substring is redundant.
    minimal_strings = sorted(
        string
        for string in analysis
        if not any(other in string for other in analysis - {string})
    )
    return _any_of(
        [
            _all_of([string[i : i + 3] for i in range(len(string) - 2)])
            for string in minimal_strings
        ]
    )


def _all_of(parts: list[Query | str]) -> Query:
    return Query(
        True, tuple(part for part in dict.fromkeys(parts) if part != MATCH_ALL)
    )


def _any_of(parts: list[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(parts))
