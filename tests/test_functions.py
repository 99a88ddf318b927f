"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    explode_months,
    timestamp_ntz_lit,
    date_from_key,
    whole_months_between,
)
from tallyhouse.functions.parsing import parse_strictly
from tallyhouse.model.table import DATE, INT, PAYMENT_AMOUNT, TEXT
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.star import build_date_dimension
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            INT,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 7", "7\n", "+7", "7.0", "٣", ""],
        ),
        (
            PAYMENT_AMOUNT,
            {"-0.005": Decimal("-0.01"), "0" * 50 + "1": 1, "0.004" + "9" * 50: 0},
            ["99999999.995", "1e3", ".5", "5.", "1,50", "9" * 50],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            ["2025-02-29", "2024-2-9", "0000-01-01", "2024-01-01T00:00"],
        ),
        (TEXT, {"": "", "😀😀😀": "😀😀😀"}, ["abc "]),
    ],
)
def test_parse_strictly_parses_valid_values_and_returns_null_otherwise(
    spark, data_type, fitting, unfit
):
    input_df = make_df(spark, "text string", [(text,) for text in [*fitting, *unfit]])
    parsed_df = input_df.select(
        "text", parse_strictly(F.col("text"), data_type, max_length=3)
    )
    assert dict(collect_sorted_rows(parsed_df)) == fitting | dict.fromkeys(unfit)


def test_last_day_of_shorter_month_counts_as_whole_month(spark):
    dates_df = make_df(
        spark,
        "day date",
        [("2024-01-30",), ("2024-02-28",), ("2024-02-29",), ("2024-03-30",)],
    )
    months_df = dates_df.select(
        "day", whole_months_between(F.lit(date(2024, 1, 31)), "day")
    )
    assert [count for _, count in collect_sorted_rows(months_df)] == [-1, 0, 1, 1]


def test_explode_months_skips_reversed_and_open_ended_ranges(spark):
    ranges = [
        ("2025-03-01", "2025-01-01"),
        ("2025-03-01", None),
        ("2024-12-01", "2025-01-01"),
    ]
    months_df = make_df(spark, "first date, last date", ranges).select(
        explode_months("first", "last")
    )
    assert collect_sorted_rows(months_df) == [(date(2024, 12, 1),), (date(2025, 1, 1),)]


def test_date_dimension_uses_iso_weeks_and_keys_round_trip(spark):
    rows = (
        build_date_dimension(spark)
        .select("full_date", date_from_key("date_key"), "week_of_year", "day_of_week")
        .collect()
    )
    assert len(rows) == 4018
    assert all(
        (decoded_date, *iso_fields) == (day, *day.isocalendar()[1:])
        for day, decoded_date, *iso_fields in rows
    )


def test_timestamp_ntz_lit_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    assert collect_sorted_rows(
        create_literal_df(session, timestamp_ntz_lit(dst_gap_timestamp))
    ) == [(dst_gap_timestamp,)]
