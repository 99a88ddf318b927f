"""Build a training data mix from raw documents: `spark-submit corpus_pipeline.py TABLES OUTPUT`.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve their input columns. Every stage handles nulls, empty text, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import read_table, build_toxicity_model
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.steps import freeing_shuffles
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import get_session
from tallyhouse.sources.scratch import ScratchSpace


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in `data_dir`. Rows are scored on text only."""
    model = build_toxicity_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return drop_toxic(docs, model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain text from the benchmark in `data_dir`. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and rows with null text are unchanged."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document occurrence, with `position` as the training order. Drop rows with no words."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`. Each result is kept as Parquet until the next one is written."""
    docs = read_table(spark, data_dir, "documents")
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        with freeing_shuffles(spark):
            docs = scratch.store(stage(spark, docs, data_dir))
        previous_scratch.discard()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
