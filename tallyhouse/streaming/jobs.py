"""Jobs that stream all available export files into a temporary warehouse and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.crm import SUBSCRIPTIONS
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import edits, matching, monitors, payments


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each subscription, handling duplicate and out-of-order changes."""
    return edits.follow_edits(
        Warehouse.temporary(spark), Feed(spark, data_dir), SUBSCRIPTIONS
    ).drop("delivery_id")


def stream_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, applying late and backdated changes instead of failing the job."""
    return edits.follow_customer_history(
        Warehouse.temporary(spark), Feed(spark, data_dir)
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean payments, deduplicated across batches. Invalid payments go to a quarantine table."""
    clean = CleanLayer.from_export(spark, data_dir)
    return payments.clean_payments(
        Warehouse.temporary(spark), Feed(spark, data_dir), clean
    )


def stream_monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections by month and category, reflecting new, settled, corrected and refunded payments."""
    clean = CleanLayer.from_export(spark, data_dir)
    return payments.monthly_collections(
        Warehouse.temporary(spark), Feed(spark, data_dir), clean
    )


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment feed's daily volume, late rows and rule violations without waiting for the nightly load."""
    return monitors.feed_health(Warehouse.temporary(spark), Feed(spark, data_dir))


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for subscriptions whose payments failed on three or more consecutive payment days."""
    return monitors.failure_streaks(Warehouse.temporary(spark), Feed(spark, data_dir))


def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to subscriptions, waiting up to seven days for a late-arriving subscription."""
    return matching.match_payments(Warehouse.temporary(spark), Feed(spark, data_dir))
