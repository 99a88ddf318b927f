"""Tests that sketch-based estimates stay within their error bounds, using exact results from DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.analytics.jobs import approx_paying_customers, approx_payment_quantiles
from tallyhouse.crosscheck import render_sql
from tallyhouse.model.crm import ENTITIES
from tallyhouse.quality.jobs import approx_hot_keys, approx_raw_profile
from tests.support import connect_duckdb, collect_sorted_rows

SUCCESSFUL_PAYMENTS_SQL = (
    f"(FROM ({render_sql('payment_details')}) WHERE status = 'Success')"
)


@pytest.fixture(params=["large", "messy", "empty"])
def export(request, data_root) -> str:
    """Return the export path. Only the largest sample has enough distinct values for the sketches to be approximate."""
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, export):
    hot_keys = collect_sorted_rows(approx_hot_keys(spark, export))
    for table, column in [
        (child.export.name, parent.id) for child in ENTITIES for parent in child.parents
    ]:
        counts = connect_duckdb(export).sql(
            f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        )
        exact_counts = dict(counts.fetchall())
        total = sum(exact_counts.values())
        reported = {row[2]: row[3:] for row in hot_keys if row[:2] == (table, column)}
        assert {
            key for key, count in exact_counts.items() if count >= 0.02 * total
        } <= set(reported)
        for key, (total_rows, estimate) in reported.items():
            assert total_rows == total and exact_counts[key] >= 0.01 * total
            assert abs(estimate - exact_counts[key]) <= max(0.005 * total, 1)


def test_profile_has_exact_null_counts_and_distinct_counts_within_tolerance(
    spark, export
):
    query = " UNION ALL ".join(
        f"""SELECT '{entity.export.name}', year(ingested_at), '{column}', count(*), count(*) - count({column}),
                   count(DISTINCT {column}) FROM {entity.export.name} GROUP BY 2"""
        for entity in ENTITIES
        for column in [entity.id, *entity.value_columns]
    )
    expected = sorted(connect_duckdb(export).sql(query).fetchall())
    for actual, exact in zip(
        collect_sorted_rows(approx_raw_profile(spark, export)), expected, strict=True
    ):
        assert actual[:-1] == exact[:-1] and is_within_tolerance(actual[-1], exact[-1])


def test_paying_customers_per_month_and_trailing_year(spark, export):
    expected = connect_duckdb(export).sql(
        f"""WITH paid AS (SELECT date_trunc('month', tx_date) AS paid_in, plan_category, customer_id FROM {SUCCESSFUL_PAYMENTS_SQL})
            SELECT strftime(month, '%Y-%m'), plan_category, count(*) FILTER (paid_in = month),
                   count(DISTINCT customer_id) FILTER (paid_in = month), count(DISTINCT customer_id)
            FROM (SELECT DISTINCT paid_in AS month, plan_category FROM paid) JOIN paid USING (plan_category)
            WHERE date_diff('month', paid_in, month) BETWEEN 0 AND 11 GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    for actual, exact in zip(
        collect_sorted_rows(approx_paying_customers(spark, export)),
        expected.fetchall(),
        strict=True,
    ):
        assert (
            actual[:3] == exact[:3]
            and is_within_tolerance(actual[3], exact[3])
            and is_within_tolerance(actual[4], exact[4])
        )


def test_quantiles_are_observed_amounts_within_rank_error(spark, export):
    groups = connect_duckdb(export).sql(
        f"""SELECT year(tx_date), plan_category, plan_type, list(amount ORDER BY amount)
            FROM {SUCCESSFUL_PAYMENTS_SQL} GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""
    )
    estimates = collect_sorted_rows(approx_payment_quantiles(spark, export))
    for actual, (*group_key, amounts) in zip(estimates, groups.fetchall(), strict=True):
        group_size = len(amounts)
        assert (*actual[:5], actual[8]) == (
            *group_key,
            group_size,
            amounts[0],
            amounts[-1],
        )
        for quantile, amount in zip((0.5, 0.9, 0.99), actual[5:8], strict=True):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * group_size) <= 0.005 * group_size + 1
                for rank in ranks
            )
