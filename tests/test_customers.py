"""Tests for duplicate customer detection. All company names are synthetic."""

from __future__ import annotations

from tallyhouse.customers.jobs import customer_identity_groups, customer_near_duplicates
from tallyhouse.model.crm import CUSTOMERS
from tests.support import collect_sorted_rows, write_export

RECORD_TIMESTAMP = "2025-01-01"


def make_customer(
    customer_id: int,
    name: str | None,
    country: str = "Norland",
    signup: str = RECORD_TIMESTAMP,
) -> tuple:
    return (
        customer_id,
        name,
        country,
        None,
        signup,
        RECORD_TIMESTAMP,
        RECORD_TIMESTAMP,
    )


def test_near_duplicates_ignore_case_skip_exact_matches_and_require_same_country_and_signup(
    spark, tmp_path
):
    customers = [
        make_customer(1, "Straße AG"),
        make_customer(2, "STRASSE AG"),
        make_customer(3, "strasse ag ", country="NORLAND"),
        make_customer(4, "Str😀sse AG"),
        make_customer(5, "Strasse A", country="Norland "),
        make_customer(6, "Strasse A", signup="2025-01-02"),
        make_customer(7, "Strasse GmbH"),
        make_customer(8, None),
    ]
    pairs_df = customer_near_duplicates(
        spark, write_export(tmp_path, {CUSTOMERS.export: customers})
    )
    assert collect_sorted_rows(pairs_df) == [(1, 3, 1), (1, 4, 1), (3, 4, 2)]


def test_identity_groups_link_renamed_customers_but_not_null_names(spark, tmp_path):
    rows = {
        CUSTOMERS.export: [
            make_customer(5, "Ash"),
            make_customer(2, "Beech"),
            make_customer(8, None),
            make_customer(9, None),
        ],
        CUSTOMERS.changes: [
            (1, *make_customer(7, "ASH")),
            (2, *make_customer(7, "beech")),
        ],
    }
    groups_df = customer_identity_groups(spark, write_export(tmp_path, rows))
    assert collect_sorted_rows(groups_df) == [
        (2, 2, 3),
        (5, 2, 3),
        (7, 2, 3),
        (8, 8, 1),
        (9, 9, 1),
    ]
