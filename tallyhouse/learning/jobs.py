"""Jobs that backtest the models on the export, returning actual outcomes alongside the predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import risk, trends
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.sources.feed import Feed


def learn_churn_risk(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each active subscription's probability of churning within 180 days, to prioritize outreach."""
    return risk.churn_risk(CleanLayer.from_export(spark, data_dir), as_of)


def learn_payment_failure(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the decline probability of each charge from `first_day` onwards, training on earlier charges."""
    return risk.payment_failure_risk(CleanLayer.from_export(spark, data_dir), first_day)


def learn_collections_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2026, 1, 1)
) -> DataFrame:
    """Forecast six months of collections per plan category for cash planning, alongside the actuals."""
    return trends.collections_forecast(
        CleanLayer.from_export(spark, data_dir), first_month
    )


def learn_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume and issue rate, and flag anomalous days.

    This detects problems that row-level rules cannot: outages, volume spikes and sudden rises in the issue rate.
    """
    return trends.feed_anomalies(Feed(spark, data_dir).records)
