"""The ordinal model recovers known parameters and predicts toxicity grades for unseen texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import read_table, build_toxicity_model
from tallyhouse.llm.ordinal import fit_ordinal
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import TextGenerator, make_documents_df, get_executed_plan
from tests.support import make_df, collect_sorted_rows

GRADE_SCHEMA = "doc_id long, grade int"
# Synthetic insults, keyed by toxicity grade.
INSULTS = {0: "", 1: "Grumpkin, grumpkin!", 3: "Blorfhead blorfhead blorfhead."}
TEXT_GENERATOR = TextGenerator(vocabulary=300)


def make_graded_rows(count: int) -> list[tuple]:
    return [
        (n, f"{TEXT_GENERATOR(20)} {INSULTS[grade]} {TEXT_GENERATOR(20)}", grade)
        for n, grade in enumerate([0, 0, 1, 3] * count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_graded_rows(80)
    labels = [(n, grade) for n, _, grade in rows] + [
        (None, 3),
        (0, None),
        (3, 1),
        (999, 7),
    ]
    return train_toxicity(
        make_documents_df(spark, [row[:2] for row in rows * 2] + [(0, None)]),
        make_df(spark, GRADE_SCHEMA, labels),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    values = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, (values * weights).sum(axis=1) + rng.logistic(size=len(values))
    )
    example_indices, feature_indices = np.indices(values.shape).reshape(2, -1)
    fitted = fit_ordinal(
        example_indices, feature_indices, values.ravel(), 3, levels, penalty=0.0
    )
    assert np.concatenate(fitted) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.06
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    rows = make_graded_rows(10)
    scores_df = score_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), model
    )
    assert model.grades == (0, 1, 3) and "Exchange" not in get_executed_plan(scores_df)
    for (_, _, grade), row in zip(rows, sorted(scores_df.collect()), strict=True):
        assert (row.grade, row.toxic) == (
            grade,
            grade > 0,
        ) and row.expected_severity == pytest.approx(grade, abs=0.2)


def test_edge_case_rows_are_filtered_by_text_only(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "?!"),
        (None, TEXT_GENERATOR(30)),
        (None, INSULTS[3]),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (4, TEXT_GENERATOR(400_000)),
            (5, f"{TEXT_GENERATOR(20)} {INSULTS[3]} " * 10_000),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(None,), (1,), (2,), (2,), (3,), (4,)]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], (0, False)), ([(1, 2)], (2, True)), ([(1, 0), (2, 1)], (0, False))],
)
def test_uninformative_training_data_yields_constant_predictions(
    spark, labels, expected
):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_df(spark, GRADE_SCHEMA, labels))
    )
    assert collect_sorted_rows(scores_df, "grade", "toxic") == [expected] * 2


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = build_toxicity_model(docs_df, labels_df.filter(~is_held_out))
    assert model.grades == (0, 1, 2, 3)
    scores_df = score_toxicity(docs_df.filter(is_held_out), model)
    predictions_df = scores_df.select(
        "doc_id", F.col("toxic").cast("int").alias("flagged")
    )
    flag_rates = dict(
        predictions_df.join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("flagged")
        .collect()
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.005
