"""Strict parsing of input strings into column types.

Spark's built-in casts trim whitespace and accept exponents, partial dates and more. These expressions
accept only the plain format and return null for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

# Regular expression for the accepted format of each type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_strictly(
    text: Column, data_type: DataType, max_length: int | None = None
) -> Column:
    """Parse `text` as `data_type`, returning null if it is invalid or too long. Decimals round half away from zero."""
    if isinstance(data_type, StringType):
        return (
            text if max_length is None else F.when(F.length(text) <= max_length, text)
        )
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
