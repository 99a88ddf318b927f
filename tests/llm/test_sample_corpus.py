"""Test the jobs on the sample corpus against reference SQL where possible, and with sanity checks otherwise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.warc_round_trip,
        jobs.secret_findings,
        jobs.quality_verdicts,
        jobs.benchmark_contamination,
        jobs.url_verdicts,
    ],
)
def test_job_matches_reference_sql(spark, corpus, job):
    assert_matches_sql(job(spark, corpus), job.__name__, corpus)


def test_quality_policy_agrees_with_labels(spark, corpus):
    labeled_df = jobs.quality_verdicts(spark, corpus).join(
        jobs.read_table(spark, corpus, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter(~F.col("base_failed"))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, corpus):
    held_out_df = jobs.language_model_scores(spark, corpus).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
