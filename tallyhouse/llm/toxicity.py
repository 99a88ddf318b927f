"""Toxicity grading using ordinal regression on bag-of-words features.

All grades share one weight per term and differ only in their thresholds, so rare grades benefit from the training
examples of the others. Terms are lowercased words and their stems. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import TokenizedTexts, hash_strings, mix64, split_batches
from tallyhouse.llm.ordinal import fit_ordinal
from tallyhouse.llm.steps import staged

_STEM_LETTERS = 5
# Added to the word count when computing term frequency, so a single word cannot dominate a very short text.
_PADDING_WORDS = 50
# Pseudo-count that smooths a term's odds ratio towards 1, and the minimum document frequency of a term.
_SMOOTHING_DOCS = 5
_MIN_DOCS = 3
# Z-score threshold: a term's count in toxic texts must exceed chance by this many standard deviations.
_MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: hashed `terms`, their `weights`, the training `grades` and the `thresholds` between them."""

    terms: np.ndarray
    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def train_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    split_highest: int = 1,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    penalty: float = 30.0,
) -> ToxicityModel:
    """Fit the model to `grades`, which has a `doc_id` and an integer `grade` (0 is harmless, higher is more toxic).

    Training uses the full text of up to `max_examples` labelled documents, sampled by id hash, and keeps the
    `max_terms` terms most associated with toxicity. For binary labels, `split_highest` splits the highest grade
    into that many equal-sized grades by the density of these terms in each text.

    Labels with nulls or no matching document are ignored; if an id has several, the highest is used. If all examples
    have the same grade, the model always predicts that grade. With no examples, it predicts grade 0.
    """
    labels = (
        grades.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # Deduplicate texts; otherwise every word of one widely copied toxic text would look significant.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = staged(texts.select(F.col("grade").cast("int"), "text").distinct())
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), tuple(grade_counts) or (0,), ()
        )

    terms, scales = _select_terms(
        examples,
        min(grade_counts),
        1 - grade_counts[min(grade_counts)] / sum(grade_counts.values()),
        max_terms,
    )
    table = _with_features(examples, terms).toArrow()
    features = table["features"].combine_chunks()
    row_indices = pc.list_parent_indices(features).to_numpy()
    col_indices = features.flatten().to_numpy()
    values = table["values"].combine_chunks().flatten().to_numpy() * scales[col_indices]
    targets = table["grade"].to_numpy()
    intensity = np.bincount(row_indices, values, len(table))
    is_highest = targets == max(grade_counts)
    bin_edges = np.quantile(
        intensity[is_highest], np.arange(1, split_highest) / split_highest
    )
    classes, levels = np.unique(
        targets + is_highest * np.searchsorted(bin_edges, intensity),
        return_inverse=True,
    )
    weights, thresholds = fit_ordinal(
        row_indices, col_indices, values, len(terms), levels, penalty
    )
    return ToxicityModel(
        terms, weights * scales, tuple(classes.tolist()), tuple(thresholds.tolist())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_severity`, the median `grade`, `toxic_probability` and `toxic` for each row.

    A text is toxic if the probability of a grade above 0 exceeds `max_probability`. Null and empty texts have no
    terms, so their results depend only on the thresholds. Duplicate rows and null ids are preserved.
    """
    scored = docs.select("doc_id", _latent_score(model).alias("score"))
    exceedance_probs = _exceedance_probabilities(model, F.col("score"))
    steps = [
        (higher - lower, prob)
        for lower, higher, prob in zip(model.grades, model.grades[1:], exceedance_probs)
    ]
    min_grade = F.lit(model.grades[0])
    probability = _toxic_probability(model, F.col("score"))
    return scored.select(
        "doc_id",
        sum((step * prob for step, prob in steps), min_grade.cast("double")).alias(
            "expected_severity"
        ),
        sum((step * (prob > 0.5).cast("int") for step, prob in steps), min_grade).alias(
            "grade"
        ),
        probability.alias("toxic_probability"),
        (probability > max_probability).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, keeping all columns."""
    return docs.filter(
        _toxic_probability(model, _latent_score(model)) <= max_probability
    )


def _exceedance_probabilities(model: ToxicityModel, score: Column) -> list[Column]:
    """Return the probability of exceeding each grade except the highest."""
    return [1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds]


def _toxic_probability(model: ToxicityModel, score: Column) -> Column:
    return [F.lit(1.0), *_exceedance_probabilities(model, score), F.lit(0.0)][
        sum(grade <= 0 for grade in model.grades)
    ]


def _latent_score(model: ToxicityModel) -> Column:
    terms, weights = model.terms, model.weights

    @F.arrow_udf("double")
    def latent_score(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            row_indices, features, values = _extract_features(batch["text"], terms)
            scores.append(
                np.bincount(row_indices, values * weights[features], len(batch))
            )
        return pa.array(np.concatenate(scores))

    return latent_score("text")


def _select_terms(
    examples: DataFrame, min_grade: int, base_rate: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most associated with toxicity and a scale factor for each.

    `base_rate` is the fraction of examples graded above `min_grade`. Scaling by the log odds (Wang and Manning, 2012)
    weakens the regularization of strongly predictive terms.
    """
    doc_terms = _with_features(examples, None).select(
        "grade", F.explode("features").alias("term")
    )
    counts = doc_terms.groupBy("term").agg(
        F.count("*").alias("docs"),
        F.count_if(F.col("grade") > min_grade).alias("toxic"),
    )
    num_docs = F.col("docs")
    num_toxic = F.col("toxic")
    smoothed_rate = (num_toxic + _SMOOTHING_DOCS * base_rate) / (
        num_docs + _SMOOTHING_DOCS
    )
    log_odds = F.log(smoothed_rate / (1 - smoothed_rate) * (1 - base_rate) / base_rate)
    z_score = (num_toxic - num_docs * base_rate) / F.sqrt(
        num_docs * base_rate * (1 - base_rate)
    )
    ranked = counts.filter((num_docs >= _MIN_DOCS) & (z_score > _MIN_EVIDENCE)).orderBy(
        z_score.desc(), "term"
    )
    top_terms = (
        ranked.select("term", (log_odds * log_odds).alias("scale"))
        .limit(limit)
        .toArrow()
    )
    return top_terms["term"].to_numpy(), top_terms["scale"].to_numpy()


def _with_features(examples: DataFrame, terms: np.ndarray | None) -> DataFrame:
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, *arrays = _extract_features(batch["text"], terms)
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            features, values = (
                pa.ListArray.from_arrays(offsets, array) for array in arrays
            )
            yield pa.record_batch(
                {"grade": batch["grade"], "features": features, "values": values}
            )

    return examples.mapInArrow(
        extract, "grade int, features array<long>, values array<double>"
    )


def _extract_features(
    texts: pa.Array, terms: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse document-term matrix in COO format (text index, feature, value), sorted by text.

    Each value is the square root of the term's frequency per thousand words. Features are indices into `terms` or,
    if `terms` is None, the hashes of all terms that occur.
    """
    words = TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LETTERS)
    hashes = np.concatenate(
        [hash_strings(words.distinct), mix64(hash_strings(stems))]
    ).view(np.int64)
    vocab = np.unique(hashes) if terms is None else terms
    term_indices = (
        pc.index_in(hashes, pa.array(vocab))
        .fill_null(-1)
        .to_numpy()
        .reshape(2, len(stems))[:, words.codes]
    )
    packed_keys, counts = np.unique(
        ((words.owners << 32) | term_indices)[term_indices >= 0], return_counts=True
    )
    row_indices = packed_keys >> 32
    features = packed_keys & 0xFFFFFFFF
    values = np.sqrt(1000 * counts / (words.counts[row_indices] + _PADDING_WORDS))
    return row_indices, vocab[features] if terms is None else features, values
