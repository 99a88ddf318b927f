"""Detect and redact credentials. A trigram index selects candidate documents for each rule, and its regex verifies them.

Rules without required trigrams, such as a run of hexadecimal digits, fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import trigrams
from tallyhouse.llm.steps import never_broadcast, staged
from tallyhouse.llm.text import let, merged_spans, empty_spans, or_empty, span


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping matches of `pattern`, then drops those whose `group` is too short.

    The pattern is executed in Java and analysed in Python, so it must have the same semantics in both regex dialects.
    It must not match the empty string. A secret's span covers the full match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus some well-known key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer\x20+[A-Za-z0-9+/_.~=-]{24,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
    SecretRule("repository_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and `secrets`, an array of (`start`, `kind`, `end`) structs, for each row of `docs`.

    Offsets are zero-based, in code points, with exclusive ends. Secrets are sorted by start, then by rule order;
    secrets of different kinds may overlap. Pass `index` to reuse a stored `trigram_index` of the same documents. Null
    and empty texts have no secrets. Duplicate rows and rows with null ids are scanned normally.
    """
    return _scan(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each merged span of secrets in the text with `marker`, preserving all rows and columns of `docs`."""
    text = F.col("row.text")
    secrets = F.col("secrets")

    def extract_gaps(spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        )

    redacted = F.concat_ws(marker, let(merged_spans(secrets), extract_gaps))
    row = F.col("row").withField(
        "text", F.when(F.size(secrets) > 0, redacted).otherwise(text)
    )
    return _scan(docs, rules, index).select(F.inline(F.array(row)))


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return `secrets` for each document, with the input columns nested in a `row` struct to avoid name collisions."""
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("give one or more rules, each of a kind of its own")
    slot, text = F.col("slot"), or_empty("row.text")
    rows = docs.select(F.struct("*").alias("row"), trigrams.doc_slot().alias("slot"))
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigrams.regex_to_query(rule.pattern)) != trigrams.MATCH_ALL
    }
    if queries:
        candidate_blocks = staged(
            trigrams.lookup_candidates(
                trigrams.trigram_index(docs) if index is None else index, queries
            )
        )
        rows = rows.join(
            never_broadcast(candidate_blocks),
            trigrams.slot_block(slot) == F.col("block"),
            "left",
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _match_spans(text, rule)
        if rule.kind in queries:
            spans = F.when(
                trigrams.is_slot_set(F.col("candidates")[rule.kind], slot), spans
            ).otherwise(empty_spans())
        labels = F.lit(rule_index).alias("place"), F.lit(rule.kind).alias("kind")
        return F.transform(
            spans,
            lambda secret: F.struct(
                secret["start"].alias("start"), *labels, secret["end"].alias("end")
            ),
        )

    sorted_secrets = F.sort_array(
        F.concat(
            *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
        )
    )
    return rows.select(
        "row",
        F.transform(sorted_secrets, lambda secret: secret.dropFields("place")).alias(
            "secrets"
        ),
    )


def _match_spans(text: Column, rule: SecretRule) -> Column:
    """Return a rule's match spans. Spark returns matches without offsets, so derive them from gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def mark_secret_end(segment: Column) -> Column:
        """Return one entry per character of a gap and the next match: a secret's length at its last character, else 0."""
        length = F.length(segment["match"])
        end_marker = F.when(
            F.length(segment["value"]) >= rule.min_length, length
        ).otherwise(0)
        return F.concat(
            F.array_repeat(F.lit(0), F.length(segment["gap"]) + length - 1),
            F.array(end_marker),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        group_values = F.regexp_extract_all(text, pattern, rule.group)
        segments = F.arrays_zip(gaps, matches, group_values).cast(
            "array<struct<gap:string,match:string,value:string>>"
        )
        end_markers = F.flatten(F.transform(segments, mark_secret_end))
        spans = F.transform(
            end_markers,
            lambda length, offset: F.when(
                length > 0, span(offset + 1 - length, offset + 1)
            ),
        )
        return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(
            empty_spans()
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
