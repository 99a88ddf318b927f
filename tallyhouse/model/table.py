"""What a table declaration consists of."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
PAYMENT_AMOUNT = DecimalType(10, 2)
PRICE = DecimalType(12, 2)


@dataclass(frozen=True)
class Field:
    """A column with its type and the rules that its values obey; `max_length` and `expected` are only advisory."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    expected: tuple[str, ...] = ()
    positive: bool = False
    not_before: str | None = None
    references: Table | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A table of one layer.

    `key` identifies a row and is what merges match on; in a table that is partitioned or has its keys
    checked, it starts with an integer id. `surrogate` names the generated key, if there is one.
    `partition` builds an integer expression over columns of the key: as a row never moves, an update
    only has to rewrite the partitions that its batch touches.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    surrogate: str | None = None
    partition: Callable[[], Column] | None = None

    def __repr__(self) -> str:
        return self.full_name

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Every column is nullable here, as Parquet reads it; required ones are checked when written."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def primary_key(self) -> str:
        """The column that other tables refer to."""
        return self.surrogate or self.key[0]

    def columns_except(self, *names: str | None) -> list[str]:
        return [column for column in self.columns if column not in names]


def partition_by_id_range(column: str) -> Callable[[], Column]:
    """A partitioning that keeps each 2^28 consecutive ids, a few gigabytes of rows, together.

    Ids rise with arrival, so a load touches mostly the newest blocks. Block numbers wrap around to
    bound the number of folders whatever the ids look like.
    """
    return lambda: F.pmod(F.shiftright(F.zeroifnull(column), 28), F.lit(4096))


def partition_by_month(column: str) -> Callable[[], Column]:
    """A partitioning by the calendar month of a date, as yyyyMM."""
    return lambda: F.year(column) * 100 + F.month(column)
