"""Jobs that process exported customers and their change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers import history, identity
from tallyhouse.model.crm import CUSTOMERS, SUBSCRIPTIONS
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.scratch import materialize


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer SCD2 history, including versions that periodic runs collapse or reject."""
    return history.build_versions(
        history.daily_states(Feed(spark, data_dir).images(CUSTOMERS))
    )


def scd2_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer version at each subscription's start and flag whether the current country differs.

    Every exported subscription gets exactly one row, with nulls where no version matches.
    """
    versions = materialize(dim_customer_history(spark, data_dir))
    return history.join_versions_as_of(
        Feed(spark, data_dir).records(SUBSCRIPTIONS), versions
    )


def scd2_backdated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day and backdated customer changes so they can be corrected before they fail a run."""
    feed = Feed(spark, data_dir)
    return history.backdated_changes(feed.records(CUSTOMERS), feed.edits(CUSTOMERS))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate companies that exact deduplication misses because of a typo or extra whitespace."""
    return identity.near_duplicates(Feed(spark, data_dir).records(CUSTOMERS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids by company, linking duplicates across name and country changes."""
    return identity.identity_groups(Feed(spark, data_dir).images(CUSTOMERS))
