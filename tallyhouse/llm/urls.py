"""URL filtering using explicit allow/block rules, falling back to host reputation when no rule matches.

A host's share of bad pages is estimated with a hierarchical beta-binomial model: the host's prior comes from its
registered domain, the domain's from its public suffix, and the suffix's from all pages. The prior strength at each
level is estimated from the data (empirical Bayes). As a result, a single bad page does not block a host, while a new
host under a bad domain is blocked before any of its pages have been seen.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.beta import beta_quantile
from tallyhouse.llm.quality import CURRENT_POLICY, Policy, apply_policy, quality_ledger
from tallyhouse.llm.steps import staged
from tallyhouse.llm.text import ascii_lower, or_empty
from tallyhouse.operators.skew import salted_join

# Common two-label public suffixes. For any other host, the suffix is its last label.
SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "host")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Prior strength in pages: the minimum, the maximum, and the default when no parent has two labelled children.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_USUAL_PRIOR = 10.0


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = SUFFIXES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `bad_share` and `bad_bound` for each row.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a page is blocked
    when its host's lower bound from `host_reputation`, at the given `confidence`, exceeds `max_bad_share`. `outcomes`
    has a `url` and a boolean `bad` per labelled page; if it is empty, only rules can block a page. A null URL, or
    one without `://`, has an empty host and path. Duplicate rows and null ids are preserved.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation = host_reputation(
        outcomes.select("url", "bad").union(unlabelled), confidence, suffixes
    )
    scored = salted_join(
        parsed_urls,
        reputation.select("host", "bad_share", "bad_bound"),
        ["host"],
        "left",
        ["page_id"],
    )
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(
        rule["verdict"],
        F.when(F.col("bad_bound") > max_bad_share, "block").otherwise("allow"),
    )
    decision_columns = rule["name"].alias("rule"), verdict.alias("verdict")
    return scored.select(
        "page_id", "host", "path", *decision_columns, "bad_share", "bad_bound"
    )


def host_reputation(
    outcomes: DataFrame, confidence: float = 0.95, suffixes: Collection[str] = SUFFIXES
) -> DataFrame:
    """Return `domain`, `suffix`, `n_labelled`, and the posterior `bad_share` and `bad_bound` per host in `outcomes`.

    `bad_bound` is the lower credible bound of the beta posterior at the given `confidence`. A host with no labelled
    pages, or whose pages are no better than its domain's, gets at least the domain's bound; domains inherit from
    their suffix in the same way. Rows with a null `bad` add the host to the output but contribute no evidence.
    Duplicate rows are counted separately.
    """
    counts = F.count("bad").cast("double").alias("n"), F.count_if("bad").cast(
        "double"
    ).alias("bad")
    level = staged(
        _with_domain_and_suffix(
            outcomes.groupBy(extract_host("url").alias("host")).agg(*counts), suffixes
        )
    )
    levels_bottom_up = []
    for depth in reversed(range(len(_LEVELS))):
        parent_key = list(_LEVELS[:depth])
        strength = _prior_strength(level, parent_key)
        levels_bottom_up.append((level, parent_key, strength))
        level = staged(_aggregate_child_evidence(parent_key, level, strength))

    # The global prior assumes that 10% of pages are bad.
    totals = level.first()
    posterior = None
    for level, parent_key, strength in reversed(levels_bottom_up):
        if parent_key:
            priors = posterior.select(
                *parent_key,
                F.col("bad_share").alias("prior"),
                F.col("bad_bound").alias("inherited"),
            )
            level = salted_join(
                level, priors, parent_key, "inner", spread_by=[_LEVELS[len(parent_key)]]
            )
        else:
            prior = F.lit((totals.bad + 1) / (totals.n + _USUAL_PRIOR))
            level = level.withColumns({"prior": prior, "inherited": F.lit(0.0)})
        posterior = staged(_with_posterior(level, strength, confidence))
    return posterior.select(
        *reversed(_LEVELS),
        F.col("n").cast("long").alias("n_labelled"),
        "bad_share",
        "bad_bound",
    )


def quality_outcomes(pages: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Derive labels for an unlabelled crawl: a page is bad if `policy` rejects its text. Null HTML is skipped."""
    texts = pages.filter(F.col("html").isNotNull()).select(
        "url", _visible_text(F.col("html")).alias("text")
    )
    return apply_policy(quality_ledger(texts, key=["url"]), policy).select(
        "url", (~F.col("kept")).alias("bad")
    )


def extract_host(url: Column | str) -> Column:
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add `domain` and `suffix`, ignoring user info and ports. An IP address is a domain with an empty suffix."""
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_lengths = [
        F.when(F.substring_index(hostname, ".", -length).isin(*suffixes), length)
        for length in lengths
    ]
    suffix_length = F.coalesce(*matched_lengths, F.lit(1))
    is_ip = hostname.rlike(r"^\[|^[0-9.]+\z")

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    domain = F.when(is_ip, hostname).otherwise(last_labels(suffix_length + 1))
    suffix = F.when(~is_ip, last_labels(suffix_length))
    return hosts.withColumns({"domain": domain, "suffix": or_empty(suffix)})


def _prior_strength(children: DataFrame, parent_key: Sequence[str]) -> float:
    """Estimate the prior strength from overdispersion among siblings, by the method of moments (Kleinman, 1973)."""
    n, bad = F.col("n"), F.col("bad")
    rate = F.sum(bad) / F.sum(n)
    dof = F.count("*") - 1
    sibling_groups = children.filter(n > 0).groupBy(*parent_key)
    excess, max_excess = (
        sibling_groups.agg(
            (F.sum(bad * bad / n) - rate * F.sum(bad) - rate * (1 - rate) * dof).alias(
                "excess"
            ),
            (rate * (1 - rate) * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias(
                "possible"
            ),
        )
        .agg(F.sum("excess"), F.zeroifnull(F.sum("possible")))
        .first()
    )
    if max_excess < 1e-6:
        return _USUAL_PRIOR
    return (
        min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess > 0
        else _STRONGEST_PRIOR
    )


def _aggregate_child_evidence(
    parent_key: Sequence[str], children: DataFrame, strength: float
) -> DataFrame:
    """Sum the children's weighted counts per parent.

    Pages of the same child are correlated, so its effective sample size is at most `strength + 1`.
    """
    weight = (strength + 1) / (F.col("n") + strength)
    return children.groupBy(*parent_key).agg(
        *(F.zeroifnull(F.sum(F.col(c) * weight)).alias(c) for c in ("n", "bad"))
    )


def _with_posterior(level: DataFrame, strength: float, confidence: float) -> DataFrame:
    """Add the posterior `bad_share` and `bad_bound`, given the parent's values in `prior` and `inherited`."""
    n = F.col("n")
    bad = F.col("bad")
    prior = F.col("prior")
    alpha = bad + strength * prior
    beta = n - bad + strength * (1 - prior)
    lower_bound = F.greatest(
        beta_quantile(alpha, beta, 1 - confidence),
        F.when(bad >= n * prior, F.col("inherited")),
    )
    return level.withColumns(
        {"bad_share": alpha / (n + strength), "bad_bound": lower_bound}
    )


def _visible_text(html: Column) -> Column:
    visible_html = F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))", " "
    )
    with_line_breaks = F.regexp_replace(
        visible_html, r"(?i)</?(?:p|br|div|li|tr|h[1-6]|title)\b[^<>]*>", "\n"
    )
    return F.regexp_replace(with_line_breaks, r"<[^<>]*>|&#?\w+;", " ")
