"""Data quality rules for order lines, a schema independent of the CRM."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyhouse.model.table import BIGINT, INT, TEXT, TIMESTAMP, Field, Table
from tallyhouse.operators import rules
from tallyhouse.operators.rules import ParentReference, RuleSet

ORDERS = Table(
    "feed",
    "orders",
    (Field("o_orderkey", BIGINT), Field("o_orderdate", TIMESTAMP)),
    key=("o_orderkey",),
)

ORDER_LINES = Table(
    "feed",
    "lineitem",
    (
        Field("l_orderkey", BIGINT),
        Field("l_linenumber", INT),
        Field("l_extendedprice", DoubleType()),
        Field("l_returnflag", TEXT),
        Field("l_shipdate", TIMESTAMP),
    ),
    key=("l_orderkey", "l_linenumber"),
)


def order_line_violations(
    order_lines: DataFrame,
    orders: DataFrame,
    allowed_return_flags: Sequence[str] = ("A", "N", "R"),
    min_ship_date: date = date(1995, 1, 1),
    max_ship_date: date = date(2005, 12, 31),
) -> DataFrame:
    """Return the order line count and order key range per issue type. Timestamps are compared as dates."""
    order_dates_df = orders.withColumn("o_orderdate", F.to_date("o_orderdate"))
    rule_set = RuleSet(
        rules=[
            rules.not_null(
                "l_linenumber", "l_shipdate", "l_returnflag", "l_extendedprice"
            ),
            rules.one_of("l_returnflag", allowed_return_flags),
            rules.not_negative("l_extendedprice"),
            rules.in_range("l_shipdate", min_ship_date, max_ship_date),
            rules.not_before("l_shipdate", "o_orderdate"),
        ],
        natural_key=ORDER_LINES.key,
        parents=[
            ParentReference(
                "l_orderkey",
                ORDERS.name,
                order_dates_df,
                "o_orderkey",
                attributes=["o_orderdate"],
            )
        ],
    )
    summary_df = rules.summarize_issues(
        order_lines.withColumn("l_shipdate", F.to_date("l_shipdate")),
        "l_orderkey",
        rule_set,
    )
    return summary_df.withColumnsRenamed(
        {"lowest": "min_orderkey", "highest": "max_orderkey"}
    )
