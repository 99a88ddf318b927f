"""Hot key detection and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.sketches import frequent_values

# Keys with at least this share of the rows are salted, so there are at most 100 hot keys.
_HOT_KEY_MIN_SHARE = 0.01
_SKETCH_COUNTERS = 1000
_MIN_SALTS = 64


class HotKeys:
    """The most frequent values of a key, estimated lazily with a sketch and cached for reuse across joins.

    They are collected to the driver rather than used as a subquery, because the sketch depends on row order
    and both sides of a join must see the same hot keys.
    """

    def __init__(
        self, rows: Callable[[], DataFrame], key: Sequence[ColumnOrName]
    ) -> None:
        self._rows, self._key = rows, key
        self._hashes: list[int] | None = None
        self._lock = Lock()

    def hashes(self) -> list[int]:
        with self._lock:
            if self._hashes is None:
                sketch = frequent_values(
                    F.xxhash64(*self._key), _HOT_KEY_MIN_SHARE, _SKETCH_COUNTERS
                )
                [(self._hashes,)] = self._rows().select(sketch["item"]).collect()
        return self._hashes

    def contain(self, *key: ColumnOrName) -> Column:
        """Return a boolean column that is true when the `key` columns hold a hot key. It is never null."""
        return F.xxhash64(*key).isin(self.hashes()) if self.hashes() else F.lit(False)


def salted_join(
    rows: DataFrame,
    parents_df: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left"],
    spread_by: Sequence[str],
    origin: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join on `key`, salting hot keys (including null) so that no single task receives all their rows.

    Hot keys are detected with a sketch over the key columns only. Their rows are distributed across the shuffle
    partitions by a hash of the `spread_by` columns, and only their parent rows are replicated for each salt. Keys
    below the threshold are left to adaptive query execution. The result does not depend on which keys are hot,
    so if `rows` is expensive to compute twice, pass its source table as `origin` to be sketched instead,
    or pass the `HotKeys` from an earlier join.
    """
    if any(
        rows.schema[column].dataType != parents_df.schema[column].dataType
        for column in key
    ):
        # Equal values of different types hash differently, so the two sides would disagree on which keys are hot.
        raise TypeError(f"both sides must have the same types for {', '.join(key)}")
    hot_key_source = rows if origin is None else origin
    hot_hashes = (
        hot_key_source
        if isinstance(hot_key_source, HotKeys)
        else HotKeys(lambda: hot_key_source, key)
    ).hashes()
    if not hot_hashes:
        return rows.join(parents_df, list(key), how)
    num_salts = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SALTS
    )
    is_hot = F.xxhash64(*key).isin(hot_hashes)
    salted_df = rows.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.hash(*spread_by), F.lit(num_salts))).otherwise(0),
    )
    replicated_df = parents_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
