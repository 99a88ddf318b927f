"""Test the Gibbs sampler's distribution and check scores against the stored Pitman-Yor seating arrangements."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.bigrams import decode_pairs
from tallyhouse.llm.language_model import (
    SamplerConfig,
    score_texts,
    train_language_model,
)
from tallyhouse.llm.packing import pack_numbers, unpack_numbers, unpack_words
from tallyhouse.llm.restaurants import PitmanYor
from tests.llm.corpus import (
    TextGenerator,
    ascii_lower,
    make_documents_df,
    split_words,
    write_table,
)
from tests.support import collect_sorted_rows

END_TOKEN = "\n"
SAMPLER = SamplerConfig(burn_in=0, samples=2)


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has three possible successors."""
    rng, texts = TextGenerator(seed).random, []
    for _ in range(count):
        word_ids = [rng.randrange(60)]
        while len(word_ids) < 40:
            word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 60)
        texts.append(" ".join(f"W{word_id}" for word_id in word_ids))
    return texts


TRAINING_TEXTS = [*generate_sentences(0, 80), "again " * 5000, "Ünï çode", "", None]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, list(enumerate(TRAINING_TEXTS))),
        SAMPLER,
        cell_bytes=6000,
    )


def count_tables(model, seating) -> tuple[Counter, Counter]:
    """Return the Chinese restaurant process table counts per bigram and, at the root, per word."""
    words = {
        row.group: unpack_words(row.words).to_pylist()
        for row in model.counts.vocabulary.collect()
    }
    bigram_tables, root_tables = Counter(), Counter()
    for cell in model.counts.cells.join(seating.cells, ["row", "column"]).collect():
        for context, word, tables in zip(
            *decode_pairs(unpack_numbers(cell.pairs)), unpack_numbers(cell.tables)
        ):
            bigram_tables[words[cell.row][context], words[cell.column][word]] = tables
    for group in seating.groups.collect():
        root_tables.update(
            dict(zip(words[group.group], unpack_numbers(group.root_tables)))
        )
    return bigram_tables, root_tables


def test_scores_average_predictions_over_stored_seatings(spark, model):
    bigrams = Counter(
        bigram
        for text in TRAINING_TEXTS
        for bigram in pairwise([END_TOKEN, *tokenize(text)])
    )
    seatings = [count_tables(model, seating) for seating in model.seatings]
    assert model.counts.side == 3 and seatings[0] != seatings[1]
    assert all(
        1 <= tables[bigram] <= count
        for tables, _ in seatings
        for bigram, count in bigrams.items()
    )

    def predict(
        prior: PitmanYor,
        customers: Counter,
        tables: Counter,
        word: str,
        parent_prob: float,
    ) -> float:
        discounted_count = customers[word] - prior.discount * tables[word]
        backoff_mass = (prior.strength + prior.discount * tables.total()) * parent_prob
        return (discounted_count + backoff_mass) / (prior.strength + customers.total())

    def predict_bigram(
        context: str, word: str, tables: Counter, root_tables: Counter
    ) -> float:
        root_customers = Counter(token for (_, token) in tables.elements())
        parent_prob = predict(
            SAMPLER.root, root_customers, root_tables, word, 1 / (len(root_tables) + 1)
        )
        context_counts = (
            Counter(
                {token: n for (prev, token), n in counts.items() if prev == context}
            )
            for counts in (bigrams, tables)
        )
        return predict(SAMPLER.contexts, *context_counts, word, parent_prob)

    texts = [
        *generate_sentences(1, 3),
        "again again unheard again w1",
        "never seen",
        "ÜNï",
        "",
        None,
    ]
    scores = dict(
        collect_sorted_rows(
            score_texts(
                make_documents_df(spark, list(enumerate(texts, start=-2))), model
            ),
            "doc_id",
            "score",
        )
    )
    for doc_id, text in enumerate(texts, start=-2):
        doc_bigrams = pairwise([END_TOKEN, *tokenize(text)])
        mean_probs = (
            np.mean([predict_bigram(*bigram, *seating) for seating in seatings])
            for bigram in doc_bigrams
        )
        assert scores[doc_id] == pytest.approx(
            sum(map(math.log10, mean_probs)), abs=1e-7
        )


def test_scoring_sums_duplicate_ids_and_drops_null_ids(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, "w1 w7"),
            (2, "w1 w7"),
            (2, "w1 w7"),
            (None, "w1"),
            (3, "again " * 600_000),
        ],
    )
    single_doc, duplicated_doc, long_doc = collect_sorted_rows(
        score_texts(docs_df, model), "doc_id", "n_tokens", "score"
    )
    assert duplicated_doc == (2, 6, 2 * single_doc[2]) and long_doc[1] == 600_001


def test_job_reports_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, tmp_path
):
    rows = list(enumerate([None, "", "only once", *generate_sentences(2, 100)]))
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokenize(text)
    )
    folder = write_table(spark, tmp_path, "documents", "doc_id long, text string", rows)
    for (doc_id, text), row in zip(
        rows, sorted(jobs.language_model_scores(spark, folder).collect()), strict=True
    ):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[:5] == (
            doc_id,
            is_held_out[doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(base_score, abs=1e-7)
        if row.held_out and doc_id > 2:
            assert row.score > row.base_score and 3 < row.perplexity < 7


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(
        make_documents_df(spark, []), SamplerConfig(burn_in=0, samples=1)
    )
    scores_df = score_texts(make_documents_df(spark, [(1, "any text")]), model)
    assert collect_sorted_rows(scores_df, "n_tokens", "n_known", "score") == [(3, 0, 0)]
    assert score_texts(make_documents_df(spark, []), model).isEmpty()


def test_gibbs_sampler_converges_to_exact_posterior():
    prior = PitmanYor(0.6, 1.5)
    parent_prob = 0.2
    rng = np.random.default_rng(0)
    # Unnormalized joint probability of each table count and all six customers (tokens) being the same word.
    probs = {1: parent_prob}
    for n_seated in range(1, 6):
        next_probs = Counter()
        for tables, prob in probs.items():
            next_probs[tables] += prob * (n_seated - prior.discount * tables)
            next_probs[tables + 1] += (
                prob * (prior.strength + prior.discount * tables) * parent_prob
            )
        probs = next_probs

    customers = np.full(40_000, 6)
    tables = np.ones(40_000)
    for _ in range(15):
        tables = prior.draw_tables(
            customers, prior.draw_openness(tables, rng) * parent_prob, rng
        )
    expected = [probs[count] / probs.total() for count in range(7)]
    assert np.bincount(tables, minlength=7) / len(tables) == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("weight", [1e-6, 1.0, 50.0, 1e5])
def test_table_counts_of_frequent_words_approximate_exact_mean(weight):
    prior = PitmanYor(0.8, 1.0)
    table_counts = np.arange(401)
    log_probs = prior.log_stirling(400)[400] + table_counts * math.log(weight)
    samples = prior.draw_tables(
        np.full(4000, 400), np.full(4000, weight), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        np.average(table_counts, weights=np.exp(log_probs - log_probs.max())), rel=0.04
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256], [-1, 2**63 - 1, -(2**63)]])
def test_pack_numbers_round_trip(values):
    assert (
        unpack_numbers(pack_numbers(np.array(values, np.int64)), None).tolist()
        == values
    )
