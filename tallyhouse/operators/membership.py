"""Semi and anti joins that use broadcast bitmaps to filter a large table by key without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import single_bit

# Each bitmap covers 2^9 consecutive ids using eight 64-bit words.
_BITMAP_BITS, _WORDS = 9, 8
# Approximate limit on the number of bitmaps to broadcast, at roughly 110 bytes each.
_MAX_BROADCAST_BITMAPS = 600_000
# Schema of ids packed into bitmaps.
BITMAP_SCHEMA = "_bitmap BIGINT, _words ARRAY<BIGINT>"


@dataclass(frozen=True)
class KeySet:
    """A set of keys for filtering other DataFrames, matched on the column names of `keys`.

    Single-column BIGINT keys are packed into one bitmap per 512 consecutive ids and broadcast, provided the
    estimated count (`bitmaps`) is within the limit. Other keys fall back to a regular join with the same result.
    """

    keys: DataFrame
    bitmaps: int | None

    @classmethod
    def of(cls, df: DataFrame, *key: str) -> KeySet:
        """Build a key set from the `key` columns of `df`, which is scanned once here and once per use."""
        keys_df = df.select(*key)
        return cls(
            keys_df,
            (
                keys_df.select(estimate_bitmap_count(keys_df)).first()[0]
                if _is_single_bigint_key(keys_df)
                else None
            ),
        )

    @property
    def is_packed(self) -> bool:
        return self.bitmaps is not None and can_broadcast(self.bitmaps)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, including rows with a null in any key column."""
        return self._join(df, "left_anti")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter for a join on the keys: apply `keep` if it needs no shuffle, otherwise return `df` unchanged."""
        return self.keep(df) if self.is_packed else df

    def found_in(self, df: DataFrame) -> KeySet:
        """Return the subset of keys that also appear in `df`."""
        return KeySet(self.keep(df.select(*self.keys.columns)), self.bitmaps)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if not self.is_packed:
            return df.join(self.keys, self.keys.columns, how).select(*df.columns)
        [column] = self.keys.columns
        return join_bitmaps(df, column, pack_bitmaps(self.keys, column), how)


def pack_bitmaps(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Pack the BIGINT ids in `column` into `BITMAP_SCHEMA` rows per group, computing `aggregates` for each bitmap."""
    bitmap_index, word_index, bit_mask = _bitmap_position(column)
    positions_df = df.select(
        *group_by,
        bitmap_index.alias("_bitmap"),
        word_index.alias("word"),
        bit_mask.alias("bit"),
    )
    words_sql = ", ".join(
        f"bit_or(IF(word = {index}, bit, 0))" for index in range(_WORDS)
    )
    return positions_df.groupBy(*group_by, "_bitmap").agg(
        F.expr(f"array({words_sql})").alias("_words"), *aggregates
    )


def join_bitmaps(
    df: DataFrame, column: str, bitmaps_df: DataFrame, how: str
) -> DataFrame:
    """Filter `df` with a broadcast semi or anti join against bitmaps built by `pack_bitmaps`."""
    bitmap_index, word_index, bit_mask = _bitmap_position(column)
    is_set = F.get("_words", word_index).bitwiseAND(bit_mask) != 0
    return df.join(
        F.broadcast(bitmaps_df), (bitmap_index == F.col("_bitmap")) & is_set, how
    )


def can_broadcast(bitmap_count: int) -> bool:
    return bitmap_count <= _MAX_BROADCAST_BITMAPS


def estimate_bitmap_count(keys_df: DataFrame) -> Column:
    """Return an aggregate that estimates `KeySet.bitmaps`, or null if the key is not a single BIGINT column."""
    if not _is_single_bigint_key(keys_df):
        return F.lit(None).cast("long")
    return F.approx_count_distinct(F.shiftright(keys_df.columns[0], _BITMAP_BITS))


def _bitmap_position(column: str) -> tuple[Column, Column, Column]:
    """Return an id's bitmap index, its word index within that bitmap, and its bit mask within that word."""
    word_index = F.shiftright(column, 6).bitwiseAND(_WORDS - 1).cast("int")
    return (
        F.shiftright(column, _BITMAP_BITS),
        word_index,
        single_bit(F.col(column).bitwiseAND(63)),
    )


def _is_single_bigint_key(keys_df: DataFrame) -> bool:
    return [dtype for _, dtype in keys_df.dtypes] == ["bigint"]
