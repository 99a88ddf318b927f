"""Test model accuracy on holdout periods and guard against leakage of future data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.learning import jobs, risk, trends
from tallyhouse.model.crm import CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS
from tallyhouse.model.policy import CALENDAR_END_DATE
from tallyhouse.model.tables import DIM_DATE
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.star import build_date_dimension
from tallyhouse.sources.feed import Feed
from tests.business import SAMPLE_EXPORT
from tests.support import assert_matches_sql, collect_sorted_rows, write_export


def compute_roc_auc(labels, scores) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def perturb_future_data(feed: Feed, cutoff_date: date) -> CleanLayer:
    """Build a clean layer where, on or after the cutoff, no subscription ends and every payment is a failed one-cent charge."""

    def read_perturbed_records(entity):
        df = feed.records(entity)
        if entity is SUBSCRIPTIONS:
            ends_in_future = F.col("end_date").between(
                F.greatest("start_date", F.lit(cutoff_date)), CALENDAR_END_DATE
            )
            return df.withColumn("end_date", F.when(~ends_in_future, F.col("end_date")))
        if entity is TRANSACTIONS:
            is_past = F.col("tx_date") < cutoff_date
            overrides = {
                "status": F.lit("Failed"),
                "amount": F.lit("0.01").cast("decimal(10,2)"),
            }
            return df.withColumns(
                {
                    name: F.when(is_past, F.col(name)).otherwise(overrides[name])
                    for name in overrides
                }
            )
        return df

    return CleanLayer.from_raw(read_perturbed_records)


@pytest.mark.parametrize(
    ("job", "label", "least_area", "most_bias"),
    [
        (jobs.learn_churn_risk, "churned", 0.70, 0.05),
        (jobs.learn_payment_failure, "failed", 0.72, 0.03),
    ],
)
def test_risk_models_meet_auc_and_bias_thresholds_on_holdout(
    spark, data_root, job, label, least_area, most_bias
):
    scored = job(spark, str(data_root / "sf0.1")).toPandas()
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored[label], scored.risk) >= least_area
    assert abs(scored.risk.mean() - scored[label].mean()) <= most_bias


def test_collections_forecast_error_is_within_tolerance_on_holdout(spark, data_root):
    months = jobs.learn_collections_forecast(spark, str(data_root / "sf0.1")).collect()
    absolute_error = sum(
        abs(month.forecast_collected - float(month.actual_collected))
        for month in months
    )
    assert absolute_error <= 0.15 * sum(
        float(month.actual_collected) for month in months
    )


@pytest.mark.parametrize("months", [range(7, 13), [12]])
def test_short_constant_history_yields_constant_forecast(spark, tmp_path, months):
    rows = {table: SAMPLE_EXPORT[table] for table in (CUSTOMERS.export, PLANS.export)}
    rows[SUBSCRIPTIONS.export] = [
        (1, 1, 1, "2025-07-01", None, 1000, "2025-07-01", "2025-07-01")
    ]
    rows[TRANSACTIONS.export] = [
        (month, 1, date(2025, month, 1), "Success", 1000, "2026-01-01")
        for month in months
    ]
    forecast_df = jobs.learn_collections_forecast(spark, write_export(tmp_path, rows))
    expected = [0] * 12 + [1000] * 6
    assert [
        value
        for _, value in collect_sorted_rows(
            forecast_df, "plan_category", "forecast_collected"
        )
    ] == pytest.approx(expected)


@pytest.mark.parametrize("export", ["messy", "empty"])
@pytest.mark.parametrize(
    ("job", "outcomes", "prediction"),
    [
        (jobs.learn_churn_risk, "churn_outcomes", "risk"),
        (jobs.learn_payment_failure, "charge_outcomes", "risk"),
        (jobs.learn_collections_forecast, "actual_collections", "forecast_collected"),
    ],
)
def test_every_row_has_prediction_and_actual_outcome(
    spark, warehouse, request, export, job, outcomes, prediction
):
    # Models must work in a session that has already written to a warehouse.
    warehouse.replace(DIM_DATE, build_date_dimension(spark))
    export_dir = request.getfixturevalue(export)
    result_df = job(spark, export_dir)
    assert_matches_sql(result_df, outcomes, export_dir)
    assert all(
        0 <= value < float("inf")
        for (value,) in collect_sorted_rows(result_df, prediction)
    )


@pytest.mark.parametrize(
    ("model", "first_unknown_day", "columns"),
    [
        (risk.churn_risk, date(2025, 1, 2), ["sub_id", "risk"]),
        (
            trends.collections_forecast,
            date(2025, 1, 1),
            ["calendar_month", "plan_category", "forecast_collected"],
        ),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, sample, model, first_unknown_day, columns
):
    feed = Feed(spark, sample)
    baseline, perturbed = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(model(clean, date(2025, 1, 1)), *columns)
        }
        for clean in (
            CleanLayer.from_raw(feed.records),
            perturb_future_data(feed, first_unknown_day),
        )
    )
    assert baseline and perturbed == pytest.approx(baseline, rel=1e-3)


def test_payment_failure_risk_has_no_same_day_leakage(spark, sample):
    feed, day = Feed(spark, sample), date(2026, 2, 28)
    baseline, perturbed = (
        dict(
            collect_sorted_rows(risk.payment_failure_risk(clean, day), "tx_id", "risk")
        )
        for clean in (CleanLayer.from_raw(feed.records), perturb_future_data(feed, day))
    )
    same_day_ids = {
        tx_id
        for (tx_id,) in collect_sorted_rows(
            feed.records(TRANSACTIONS).where(F.col("tx_date") == day), "tx_id"
        )
    }
    tx_ids = sorted(same_day_ids & set(baseline) & set(perturbed))
    assert tx_ids and [perturbed[tx_id] for tx_id in tx_ids] == pytest.approx(
        [baseline[i] for i in tx_ids], rel=1e-3
    )


def test_flags_only_injected_anomalies(spark, tmp_path):
    outage_date = date(2025, 3, 11)
    volume_spike_date = date(2025, 3, 26)
    issue_spike_date = date(2025, 4, 10)
    rng, payments = random.Random(17), []
    for offset in range(110):
        day = date(2025, 1, 1) + timedelta(offset)
        baseline_count = (
            rng.randint(90, 110) if day.weekday() < 5 else rng.randint(15, 25)
        )
        for i in range(
            {outage_date: 0, volume_spike_date: 400}.get(day, baseline_count)
        ):
            is_invalid = rng.random() < (0.6 if day == issue_spike_date else 0.03)
            ingested_at = datetime(day.year, day.month, day.day, 12)
            payments.append(
                (
                    len(payments),
                    i,
                    day,
                    None if is_invalid else "Success",
                    10,
                    ingested_at,
                )
            )
    subscriptions = [
        (sub_id, 1, 1, "2024-01-01", None, 10, "2024-01-01", "2024-01-01")
        for sub_id in range(400)
    ]
    export_dir = write_export(
        tmp_path, {TRANSACTIONS.export: payments, SUBSCRIPTIONS.export: subscriptions}
    )

    anomalies_df = jobs.learn_feed_anomalies(spark, export_dir).where(
        F.isnotnull("anomaly")
    )
    assert collect_sorted_rows(anomalies_df, "ingest_date", "anomaly") == [
        (outage_date, "VOLUME_DROP"),
        (volume_spike_date, "VOLUME_SPIKE"),
        (issue_spike_date, "ISSUE_SPIKE"),
    ]


def test_outage_is_flagged_for_its_full_duration(spark, tmp_path):
    days = [datetime(2025, 1, 1) + timedelta(offset) for offset in range(160)]
    payments = [
        (n, n % 100, days[n // 100].date(), "Success", 10, days[n // 100])
        for n in range(6000)
    ]
    date_outliers = [
        (-1, 1, None, None, 1, "1900-01-01"),
        (-2, 1, None, None, 1, "9999-01-01"),
    ]
    subscriptions = [
        (n, 1, 1, "2024-01-01", None, 10, day, day) for n, day in enumerate(days)
    ]
    export_dir = write_export(
        tmp_path,
        {
            TRANSACTIONS.export: payments + date_outliers,
            SUBSCRIPTIONS.export: subscriptions,
        },
    )

    report = collect_sorted_rows(
        jobs.learn_feed_anomalies(spark, export_dir).where(
            "table_name = 'raw_transactions'"
        )
    )
    assert [row[1] for row in report] == [
        date(1900, 1, 1),
        *(day.date() for day in days),
        date(9999, 1, 1),
    ]
    assert [row[-1] for row in report] == [None] * 61 + ["VOLUME_DROP"] * 100 + [None]


def test_normal_batches_in_sparse_feed_are_not_flagged(spark, tmp_path):
    batch_sizes = [96, 6, 6, 1, 6, 6, 6, 1, 1, 6, 6, 80, 6]
    ingest_times = [
        datetime(2024, 1, 1) + timedelta(23 * batch)
        for batch, size in enumerate(batch_sizes)
        for _ in range(size)
    ]
    plans = [
        (n, f"Plan {n}", "Monthly", 1, "Starter", 10, ts, ts)
        for n, ts in enumerate(ingest_times)
    ]
    anomalies_df = jobs.learn_feed_anomalies(
        spark, write_export(tmp_path, {PLANS.export: plans})
    ).dropna(subset="anomaly")
    assert collect_sorted_rows(anomalies_df, "row_count", "anomaly") == [
        (80, "VOLUME_SPIKE")
    ]
