"""URL rules take precedence, and host reputation is shrunk towards the domain prior. All hosts are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.urls import filter_urls, host_reputation, quality_outcomes
from tests.llm.corpus import TextGenerator, make_documents_df, write_table
from tests.support import make_df, sort_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
OUTCOME_SCHEMA = "url string, bad boolean"


def make_labelled_urls(host: str, num_bad: int, num_good: int) -> list[tuple]:
    return [(f"https://{host}/{n}", n < num_bad) for n in range(num_bad + num_good)]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "https://Blog.EXAMPLE.org/es/1?x#y": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.com/de/http://b.org/\n": (
            "É.com",
            "/de/http://b.org/\n",
            "com/de/",
            "block",
        ),
        f"http://com/fr/{'a' * 100_000}": (
            "com",
            f"/fr/{'a' * 100_000}",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [
        *((n, url, None) for n, url in enumerate(cases)),
        *[(None, "example.org/es/", "")] * 2,
    ]
    result_df = jobs.url_verdicts(
        spark, write_table(spark, tmp_path, "pages", PAGE_SCHEMA, pages)
    )
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sort_rows(
        (page_id, *cases[url]) for page_id, url, _ in pages
    )


def test_reputation_is_shrunk_towards_the_domain(spark):
    outcomes = [
        row for n in range(8) for row in make_labelled_urls(f"h{n}.spam.test", 18, 2)
    ]
    outcomes += [
        row for n in range(8) for row in make_labelled_urls(f"h{n}.news.test", 1, 19)
    ]
    outcomes += make_labelled_urls("unlucky.news.test", 1, 0) + make_labelled_urls(
        "hacked.news.test", 5000, 10
    )
    expected = {
        "h0.spam.test": "block",
        "new.spam.test": "block",
        "hacked.news.test": "block",
        "h0.news.test": "allow",
        "unlucky.news.test": "allow",
        "new.news.test": "allow",
        "unknown.invalid": "allow",
    }
    pages_df = make_documents_df(
        spark,
        [(n, f"http://{host}/", None) for n, host in enumerate(expected)],
        PAGE_SCHEMA,
    )
    assert (
        dict(
            collect_sorted_rows(
                filter_urls(pages_df, make_df(spark, OUTCOME_SCHEMA, outcomes)),
                "host",
                "verdict",
            )
        )
        == expected
    )


def test_bad_bound_is_monotonic_in_bad_and_good_page_counts(spark):
    outcomes = [
        row for n in range(8) for row in make_labelled_urls(f"h{n}.spam.test", 18, 2)
    ]
    hosts = {
        (num_bad, num_good): f"b{num_bad}g{num_good}.spam.test"
        for num_bad in range(4)
        for num_good in range(4)
    }
    outcomes += [
        row
        for counts, host in hosts.items()
        for row in [*make_labelled_urls(host, *counts), (f"http://{host}/", None)]
    ]
    bounds = dict(
        collect_sorted_rows(
            host_reputation(make_df(spark, OUTCOME_SCHEMA, outcomes)),
            "host",
            "bad_bound",
        )
    )
    for num_bad, num_good in product(range(3), repeat=2):
        assert (
            bounds[hosts[num_bad, num_good + 1]]
            < bounds[hosts[num_bad, num_good]]
            <= bounds[hosts[num_bad + 1, num_good]]
        )


def test_estimated_prior_gives_lower_error_than_raw_rates(spark):
    rng = random.Random(0)
    true_rates = {f"h{n}.site.test": rng.betavariate(6, 14) for n in range(400)}
    bad_counts = {
        host: sum(rng.random() < rate for _ in range(10))
        for host, rate in true_rates.items()
    }
    outcomes_df = make_df(
        spark,
        OUTCOME_SCHEMA,
        [
            row
            for host, count in bad_counts.items()
            for row in make_labelled_urls(host, count, 10 - count)
        ],
    )
    squared_error = sum(
        (rate - true_rates[host]) ** 2
        for host, rate in collect_sorted_rows(
            host_reputation(outcomes_df), "host", "bad_share"
        )
    )
    assert squared_error < 0.45 * sum(
        (bad_counts[host] / 10 - rate) ** 2 for host, rate in true_rates.items()
    )


def test_hosts_map_to_their_registered_domains(spark):
    expected = [
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me@www.site.test.:8080", "site.test", "test"),
    ]
    outcomes_df = make_df(
        spark, OUTCOME_SCHEMA, [(f"http://{host}/", None) for host, *_ in expected]
    )
    assert (
        collect_sorted_rows(host_reputation(outcomes_df), "host", "domain", "suffix")
        == expected
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    text = TextGenerator()(30)
    visible_html = f"<style>{'#*' * 99}</style><p>{text}&amp;</p>"
    pages = [
        (1, "shown", visible_html),
        (2, "hidden", f"<script>{text}"),
        (3, "", None),
    ]
    assert collect_sorted_rows(
        quality_outcomes(make_documents_df(spark, pages, PAGE_SCHEMA))
    ) == [("hidden", True), ("shown", False)]


@pytest.mark.parametrize("outcomes", [[], make_labelled_urls("a.test", 1, 1)])
def test_empty_input_returns_no_verdicts(spark, outcomes):
    assert filter_urls(
        make_documents_df(spark, [], PAGE_SCHEMA),
        make_df(spark, OUTCOME_SCHEMA, outcomes),
    ).isEmpty()
