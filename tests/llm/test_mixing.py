"""Test that the sampling exponent meets its target and each source gets its share of the token budget."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tallyhouse.llm.mixing import MixConfig, mix_sources
from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
SIZES = {9000: 1, 900: 1, 50: 2}
ROWS = [
    (n, "word " * (5 + n % 11), source)
    for n, source in enumerate(["web"] * 900 + ["books"] * 90 + [None] * 30)
]


def expected_weights(config: MixConfig) -> list[float]:
    weights = [size ** config.exponent(SIZES) for size in Counter(SIZES).elements()]
    return [weight / sum(weights) for weight in weights]


def test_weights_are_flattened_only_to_target_entropy():
    weights = expected_weights(MixConfig(entropy=0.8, max_epochs=100))
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.8 * math.log(4)
    )
    assert (
        MixConfig(entropy=0.1).exponent(SIZES)
        == MixConfig(entropy=1).exponent({7: 1})
        == 1
    )


def test_max_epochs_takes_precedence_over_entropy():
    assert expected_weights(MixConfig(entropy=1, max_epochs=3))[
        -1
    ] * 10_000 / 50 == pytest.approx(3)
    with pytest.raises(ValueError, match="epochs"):
        MixConfig(max_epochs=2, budget=20_001).exponent(SIZES)


def test_sources_fill_quotas_epoch_by_epoch_and_interleave_evenly(spark):
    docs_df = make_documents_df(spark, ROWS, SCHEMA)
    config = MixConfig(entropy=0.9, max_epochs=10, budget=8000)
    mix = mix_sources(docs_df, config, block_docs=8).collect()
    sizes = Counter(source for _, text, source in ROWS for _ in text.split())
    weights = {source: size ** mix[0].exponent for source, size in sizes.items()}
    for source, weight in weights.items():
        source_rows, quota = [
            row for row in mix if row.source == source
        ], 8000 * weight / sum(weights.values())
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(quota, abs=8)
        assert sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        ) == pytest.approx(quota / 2, rel=0.3)
        sample_counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            quota / sizes[source],
        )
        assert {sample_counts[n] for n, _, name in ROWS if name == source} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert (
        len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
        and mix[0].block == "my block"
    )

    repartitioned_mix_df = mix_sources(
        docs_df.repartition(5), config, ["doc_id"], block_docs=8
    )
    assert collect_sorted_rows(repartitioned_mix_df, "doc_id", "position") == sorted(
        (row.doc_id, row.position) for row in mix
    )


def test_balanced_corpus_is_sampled_once_excluding_blank_texts(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "s"),
        (3, " ", "t"),
        (4, "d " * 200_000, "s"),
    ]
    expected = [(None, 1, 0), (1, 2, 0), (1, 2, 0), (4, 200_000, 0)]
    assert (
        collect_sorted_rows(
            mix_sources(make_documents_df(spark, rows, SCHEMA)),
            "doc_id",
            "n_tokens",
            "epoch",
        )
        == expected
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, [], SCHEMA)).isEmpty()
