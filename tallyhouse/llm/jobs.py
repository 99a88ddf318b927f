"""Jobs that run each corpus operator with its production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html), `benchmark`
(item_id, text) and `labels` (doc_id, and quality and toxic as 0 or 1). Reports identify texts by hash digest, so
that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.quality import BASE_POLICY, apply_policy, quality_ledger
from tallyhouse.llm.secret_scan import BASE_RULES, find_secrets
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.llm.text import phrase, extract_words
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallyhouse.llm.urls import UrlRule, filter_urls, quality_outcomes
from tallyhouse.llm.warc import Archive
from tallyhouse.sources.scratch import create_scratch_folder

# Allow and block rules that take precedence over host reputation.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a four-grade model from binary labels: non-toxic, plus the toxic texts split into severity terciles."""
    return train_toxicity(
        docs, labels.select("doc_id", F.col("toxic").alias("grade")), split_highest=3
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep from each cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 or more words that are duplicated in the corpus and summarize each resulting document."""
    deduplicated = remove_repeats(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(phrase(extract_words("text")), 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read their metadata back through the index."""
    archive = Archive(spark, create_scratch_folder(spark))
    archive.write(read_table(spark, folder, "pages"))
    pages = archive.read_pages(archive.index(), content=["payload_bytes"])
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split, alongside a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end` spans, with counts and a digest of the base rule matches."""
    findings = find_secrets(read_table(spark, folder, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics for all documents, with pass/fail results under the base and current policies."""
    metrics = apply_policy(quality_ledger(read_table(spark, folder, "documents")))
    results = metrics.withColumn("base_failed", ~BASE_POLICY.keeps(F.col("failures")))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_columns,
        *(column for column in results.columns if column not in leading_columns),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in ten-word benchmark matches, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.concat_ws(",", F.sort_array(F.col("items").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL, based on `URL_RULES` or the quality policy results of its host's pages."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, quality_outcomes(pages), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training mix with a token budget equal to the corpus size, downweighting large sources."""
    return mix_sources(
        read_table(spark, folder, "documents"), columns=["doc_id", "source"]
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(
        docs, build_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
