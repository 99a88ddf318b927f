"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match the condition; other rows contribute 0."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))


def single_bit(position: Column) -> Column:
    """Return a BIGINT bitmask with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. All records must have the same column names."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))
