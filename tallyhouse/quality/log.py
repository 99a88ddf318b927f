"""Data quality log: the full issue history, with the first and last run that detected each issue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.model.crm import ENTITIES
from tallyhouse.model.tables import DQ_LOG
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.merge import merge
from tallyhouse.plans.runs import Run
from tallyhouse.sources.warehouse import Release


def is_raw_issue() -> Column:
    """Return a predicate matching raw-layer issues, as opposed to post-load findings."""
    return F.col("table_name").startswith("raw.")


def is_seen_in_run(run: Run) -> Column:
    """Return a predicate matching issues still open as of `run`, which must be the latest run."""
    return F.col("last_seen_run_id") == run.run_id


def merge_findings(log_df: DataFrame, findings_df: DataFrame, run: Run) -> DataFrame:
    """Upsert a run's findings into the log, leaving `log_id` null for new rows.

    Existing issues keep their first detection run and time and get the latest message. Resolved issues are unchanged.
    """
    run_id = F.lit(run.run_id).cast("long")
    updates_df = findings_df.withColumns(
        {
            "log_id": F.lit(None).cast("long"),
            "run_id": run_id,
            "last_seen_run_id": run_id,
            "detected_at": run.now,
        }
    )
    return merge(
        log_df, updates_df, DQ_LOG.key, keep=["log_id", "run_id", "detected_at"]
    )


def issues_by_type(log_df: DataFrame, run: Run) -> DataFrame:
    """Count the new and recurring issues detected by `run`, by table and issue type."""
    return (
        log_df.filter(is_seen_in_run(run))
        .groupBy("table_name", "issue_type")
        .agg(
            F.count_if(F.col("run_id") == run.run_id).alias("new_count"),
            F.count_if(F.col("run_id") < run.run_id).alias("persisted_count"),
            F.count("*").alias("total_count"),
        )
        .orderBy("table_name", "issue_type")
    )


def resolved_issues(release: Release, run: Run) -> DataFrame:
    """Return raw issues that the completed `run` no longer detected, with each record's current status.

    If a record was not updated in the run's window, another record resolved its issue, e.g. a late-arriving parent.
    """
    log_df = release.read(DQ_LOG).filter(is_raw_issue())
    resolved_df = log_df.filter(~is_seen_in_run(run)).select(
        "table_name", "record_id", "issue_type", "detail_key"
    )

    def tag_records(
        df: DataFrame, table_name: Column, id_column: str, tag: str
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                {
                    "table_name": table_name,
                    "record_id": F.col(id_column),
                    "mark": F.lit(tag),
                }
            )
        )

    tagged_dfs = [
        tag_records(
            log_df.filter(is_seen_in_run(run)), F.col("table_name"), "record_id", "open"
        )
    ]
    for entity in ENTITIES:
        table_name = F.lit(entity.raw.full_name)
        tagged_dfs.append(
            tag_records(
                release.raw(entity).filter(run.window), table_name, entity.id, "edited"
            )
        )
        tagged_dfs.append(
            tag_records(release.clean(entity), table_name, entity.source_id, "loaded")
        )
    return (
        resolved_df.join(
            KeySet.of(resolved_df, "record_id").narrow(union_all(tagged_dfs)),
            ["table_name", "record_id"],
            "left",
        )
        .groupBy(*resolved_df.columns)
        .agg(
            (F.count_if(F.col("mark") == "edited") > 0).alias("was_edited"),
            F.count_if(F.col("mark") == "open").alias("open_issues"),
            (F.count_if(F.col("mark") == "loaded") > 0).alias("is_loaded"),
        )
    )
