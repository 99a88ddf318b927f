"""Test that the trigram index has no false negatives and secret spans match a full scan with every rule."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tallyhouse.llm.trigrams import (
    MATCH_ALL,
    Query,
    lookup_candidates,
    regex_to_query,
    trigram_index,
)
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    get_executed_plan,
    sha256,
    write_table,
)
from tests.support import sort_rows, collect_sorted_rows

# All credentials here are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 16
TEXTS = [
    f'😀é token = "{HEX}" and {ACCESS}, {ACCESS[:-1]}',
    "PassWord:'abcdef' passwd=short API_KEY=a/b+c.d apikey\" : 123456",
    "token=token: abcdefg",
    "ſecret=abcdefg to\u212aen=abcdefg pas ass ssw swo wor ord",
    f"{HEX[:23]} {HEX[:24]} {HEX.upper()}",
    f"ghp_{'x' * 36} xoxb-{'0' * 12} Bearer {'z' * 30}",
    f"ftp://user:letmein@host.test eyJ{'g' * 9}.eyJ{'h' * 9}.{'i' * 9}",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY----- after",
    f"{TextGenerator()(50_000)} {f'{HEX} ' * 5000} secret=abcdef",
    "ab",
    "",
    None,
]
ROWS = [
    *((61 * n - 200, text) for n, text in enumerate(TEXTS)),
    (None, ACCESS),
    (7, ACCESS),
    (7, ACCESS),
    (7, "clean"),
]


def reference_secret_spans(text: str | None, rules=RULES) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [span for *_, span in matches]


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "abc", "BA", "[ab]", "[a-c]", "[^a]", ".", r"\d", "é"]),
    lambda parts: st.builds("{}{}".format, parts, parts)
    | st.builds("({}|{})".format, parts, parts)
    | st.builds(
        "(?:{}){}".format,
        parts,
        st.sampled_from(["?", "*", "+", "{2}", "{3}", "{4}", "{1,3}"]),
    ),
    max_leaves=7,
)


@settings(database=None, deadline=None, max_examples=200)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcAB1é")),
        regex_to_query(pattern),
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert regex_to_query("api_?key").trigrams() == {
        "api",
        "pik",
        "ike",
        "key",
        "pi_",
        "i_k",
        "_ke",
    }
    assert regex_to_query("abc|x") == regex_to_query(r"abc\p{L}") == MATCH_ALL


def test_lookup_intersects_posting_lists(spark):
    index_df = trigram_index(
        make_documents_df(
            spark, [(1, "AKIA"), (2, "aki"), (3, "kia aki"), (64, "none")]
        )
    )
    assert collect_sorted_rows(
        lookup_candidates(index_df, {"access": regex_to_query("AKIA.")})
    ) == [(0, (0b1010,))]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["texts", "empty"])
def test_job_matches_full_scan(spark, tmp_path, rows):
    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        counts = (len(reference_secret_spans(text, [rule])) for rule in BASE_RULES)
        return (
            doc_id,
            *counts,
            sha256(",".join(reference_secret_spans(text, BASE_RULES))),
            ",".join(reference_secret_spans(text)),
        )

    result_df = jobs.secret_findings(
        spark,
        write_table(spark, tmp_path, "documents", "doc_id long, text string", rows),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        expected_row(*row) for row in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_every_rule_is_exercised():
    assert {
        span.split(":")[0] for text in TEXTS for span in reference_secret_spans(text)
    } == {rule.kind for rule in RULES}


def test_materialized_index_supports_new_rules(spark):
    docs_df = make_documents_df(
        spark, [(1, "the pin-1234 is made up"), (2, "pin-code"), (3, None)]
    )
    secrets_df = find_secrets(
        docs_df,
        [SecretRule("pin", r"pin-\d{4}")],
        index=materialize(trigram_index(docs_df)),
    )
    assert collect_sorted_rows(secrets_df) == [(1, [(4, "pin", 12)]), (2, []), (3, [])]


def test_redaction_merges_overlapping_secrets_and_preserves_other_data(spark):
    docs_df = make_documents_df(
        spark, [(1, TEXTS[0]), (None, f"{ACCESS}\n{HEX}"), (2, "clean\n"), (3, None)]
    )
    redacted_df = redact_secrets(docs_df, marker="#")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "secrets") == [
        (None, "#\n#", "my secrets"),
        (1, f'😀é #" and #, {ACCESS[:-1]}', "my secrets"),
        (2, "clean\n", "my secrets"),
        (3, None, "my secrets"),
    ]
