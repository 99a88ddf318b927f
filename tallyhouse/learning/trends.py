"""Time series models. Rows are first aggregated to daily or monthly totals, so the date range bounds their number."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_success, money, safe_divide
from tallyhouse.functions.dates import (
    explode_days,
    in_calendar,
    calendar_months_between,
    month_label,
)
from tallyhouse.model.crm import ENTITIES, EntityReader
from tallyhouse.model.policy import CALENDAR_START_DATE, PLAN_CATEGORIES
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import frame_before_current_row
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.quality.checks import with_issue_count

# Scales a median absolute deviation to the standard deviation of normal noise.
_MAD_TO_SIGMA = 1.4826
# Days of history that a feed needs before it is scored.
_MIN_HISTORY_DAYS = 28
# A feed is sparse if it has rows on less than this share of days; its baseline then needs `_MIN_DELIVERIES` deliveries.
_SPARSE_SHARE = 0.5
_MIN_DELIVERIES = 4


def collections_forecast(
    clean: CleanLayer, first_month: date, months: int = 6, half_life: float = 4.0
) -> DataFrame:
    """Return forecast and actual collections per category for `months` months starting at `first_month`.

    Fits a weighted linear trend to the square roots of the monthly totals: recurring revenue grows quadratically
    when sign-ups grow linearly, and is never negative. The fit uses the months between the category's first payment
    and `first_month`, with weights that halve every `half_life` months back. With no history, the forecast is 0.
    """
    forecast_start = F.lit(first_month)
    month_offset = F.col("step")
    successful_payments = clean.payments.filter(is_success()).withColumn(
        "step", calendar_months_between(forecast_start, "tx_date")
    )
    min_offset = min(
        (CALENDAR_START_DATE.year - first_month.year) * 12
        + CALENDAR_START_DATE.month
        - first_month.month,
        0,
    )
    month_spine = successful_payments.sparkSession.range(
        min_offset, months, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("step"),
        F.explode(F.lit(list(PLAN_CATEGORIES))).alias("category"),
    )
    monthly_totals = (
        union_all([successful_payments.filter(month_offset < months), month_spine])
        .groupBy("category", "step")
        .agg(
            money(F.sum("amount")).alias("actual_collected"),
            F.count("amount").alias("payments"),
        )
    )
    category_window = Window.partitionBy("category")
    sqrt_collected = F.sqrt("actual_collected")
    is_history = month_offset.between(
        F.min(F.when(F.col("payments") > 0, month_offset)).over(category_window), -1
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value).over(category_window) / F.sum(
            "weight"
        ).over(category_window)

    centered_offset = F.col("lag")
    slope = F.when(
        F.count("weight").over(category_window) > 1,
        safe_divide(
            weighted_mean(centered_offset * sqrt_collected),
            weighted_mean(centered_offset * centered_offset),
        ),
    )
    return (
        monthly_totals.withColumn(
            "weight", F.when(is_history, F.pow(2.0, month_offset / half_life))
        )
        .withColumn("lag", month_offset - weighted_mean(month_offset))
        .withColumn(
            "forecast_collected",
            F.greatest(
                weighted_mean(sqrt_collected) + F.zeroifnull(slope) * centered_offset,
                F.lit(0),
            )
            ** 2,
        )
        .filter(month_offset >= 0)
        .select(
            month_label(F.add_months(forecast_start, month_offset)).alias(
                "calendar_month"
            ),
            F.col("category").alias("plan_category"),
            "actual_collected",
            "forecast_collected",
        )
    )


def feed_anomalies(
    read_raw: EntityReader, lookback_weeks: int = 8, threshold: float = 5.0
) -> DataFrame:
    """Return each feed's daily volume and issue rate, with their expected values and anomaly scores.

    Baselines come from the preceding `lookback_weeks`: the median volume for the same weekday, adjusted for month
    ends, and the pooled issue rate. Scores are robust z-scores, with the standard deviation estimated from earlier
    residuals and floored at the sampling noise. `anomaly` is null on normal days, during a feed's first
    four weeks, and on dates outside the calendar range.

    Every feed is gap-filled up to the latest date across all feeds. Empty days are excluded from the baseline after
    the first week of a gap, so an outage stays flagged for as long as it lasts. A sparse feed has an expected volume
    of 0 on empty days, and each delivery is compared with its earlier deliveries.
    """
    row_count = F.col("row_count")
    expected_rows = F.col("expected_rows")
    expected_rate = F.col("expected_issue_rate")
    is_delivery = (row_count > 0) & in_calendar("ingest_date")
    is_live = F.col("is_live")
    lookback_days = 7 * lookback_weeks

    def smoothed_issue_rate(days: WindowSpec) -> Column:
        return (F.sum("flagged_rows").over(days) + 1) / (
            F.sum(row_count).over(days) + 2
        )

    def median_delivery_size(days: WindowSpec) -> Column:
        return F.when(
            F.count("*").over(days) >= _MIN_DELIVERIES,
            F.percentile(row_count, 0.5).over(days),
        )

    daily_stats = _daily_counts(read_raw).withColumn(
        "issue_rate", safe_divide(F.col("flagged_rows"), row_count)
    )
    daily_stats = _with_trailing_stats(
        daily_stats,
        is_live,
        lookback_weeks,
        F.weekday("ingest_date"),
        of_weekday=F.percentile(row_count, 0.5).over,
    )
    daily_stats = _with_trailing_stats(
        daily_stats, is_delivery, 2 * lookback_weeks, of_delivery=median_delivery_size
    )
    activity_aggs = {
        "history": F.count("*").over,
        "busy_share": F.avg(is_delivery.cast("int")).over,
    }
    daily_stats = _with_trailing_stats(
        daily_stats,
        is_live,
        lookback_days,
        expected_issue_rate=smoothed_issue_rate,
        **activity_aggs,
    )
    dense_baseline = F.col("of_weekday") * _month_end_factor(
        row_count, F.col("of_weekday")
    )
    sparse_baseline = F.when(row_count > 0, F.col("of_delivery")).otherwise(0)
    is_sparse = F.col("busy_share") < _SPARSE_SHARE
    daily_stats = daily_stats.withColumn(
        "expected_rows", F.when(is_sparse, sparse_baseline).otherwise(dense_baseline)
    )
    residuals = {
        "volume": row_count - expected_rows,
        "issues": F.col("issue_rate") - expected_rate,
    }
    mad_aggs = {
        name: F.percentile(F.abs(residual), 0.5).over
        for name, residual in residuals.items()
    }
    daily_stats = _with_trailing_stats(daily_stats, is_live, lookback_days, **mad_aggs)

    def robust_z_score(name: str, min_stddev: Column) -> Column:
        is_scorable = (F.col("history") >= _MIN_HISTORY_DAYS) & in_calendar(
            "ingest_date"
        )
        return F.when(
            is_scorable,
            residuals[name] / F.greatest(_MAD_TO_SIGMA * F.col(name), min_stddev),
        )

    rate_std_error = safe_divide(
        F.sqrt(row_count * expected_rate * (1 - expected_rate) + 1), row_count
    )
    scored = daily_stats.select(
        "table_name",
        "ingest_date",
        row_count,
        expected_rows,
        robust_z_score("volume", F.sqrt(expected_rows + 1)).alias("volume_score"),
        "issue_rate",
        expected_rate,
        robust_z_score("issues", rate_std_error).alias("issue_score"),
    )
    anomaly = (
        F.when(F.col("volume_score") > threshold, "VOLUME_SPIKE")
        .when(F.col("volume_score") < -threshold, "VOLUME_DROP")
        .when(F.col("issue_score") > threshold, "ISSUE_SPIKE")
    )
    return scored.withColumn("anomaly", anomaly)


def _with_trailing_stats(
    days: DataFrame,
    condition: Column,
    window_size: int,
    *partition_by: Column,
    **aggs: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add rolling aggregates over the previous `window_size` days matching `condition`, per feed and `partition_by`."""
    rolling_window = (
        Window.partitionBy("table_name", condition, *partition_by)
        .orderBy("ingest_date")
        .rowsBetween(1 - window_size, 0)
    )
    history_window = frame_before_current_row(
        Window.partitionBy("table_name", *partition_by).orderBy("ingest_date")
    )
    rolling_stats = days.withColumns(
        {name: F.when(condition, agg(rolling_window)) for name, agg in aggs.items()}
    )
    return rolling_stats.withColumns(
        {name: F.last(name, ignorenulls=True).over(history_window) for name in aggs}
    )


def _month_end_factor(actual: Column, expected: Column) -> Column:
    """Return the actual-to-expected ratio at the ends of earlier months of the same length, or 1 if not a month end.

    The last day of a short month also includes the charges for billing days that the month lacks.
    """
    day = F.col("ingest_date")
    month_length_bucket = F.when(
        (day == F.last_day(day)) & F.col("is_live"), F.greatest(F.day(day), F.lit(29))
    )
    history_window = frame_before_current_row(
        Window.partitionBy("table_name", month_length_bucket).orderBy(day)
    )
    # Additive smoothing shrinks the factor towards 1 when there is little history.
    factor = (F.sum(actual).over(history_window) + 10) / (
        F.sum(expected).over(history_window) + 10
    )
    return F.coalesce(F.when(month_length_bucket.isNotNull(), factor), F.lit(1))


def _daily_counts(read_raw: EntityReader) -> DataFrame:
    """Count total and flagged rows per feed and day; `is_live` means the feed had rows in the week ending that day.

    Gaps are filled only within the calendar range; otherwise one outlier timestamp could add centuries of empty days.
    """
    records = union_all(
        with_issue_count(entity, read_raw).select(
            F.lit(entity.raw.name).alias("table_name"), "ingested_at", "issue_count"
        )
        for entity in ENTITIES
    )
    delivery_days = records.groupBy(
        "table_name", F.to_date("ingested_at").alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("issue_count") > 0).alias("flagged_rows"),
    )
    # The aggregation leaves one row per feed and day, which is small enough for a single task.
    day = F.col("day")
    valid_day = F.when(in_calendar("day"), F.col("day"))
    next_delivery_day = F.lead(valid_day).over(
        Window.partitionBy("table_name").orderBy(day)
    )
    gap_end = F.coalesce(
        F.date_sub(next_delivery_day, 1),
        F.max(day).over(Window.partitionBy(in_calendar(day))),
    )
    has_rows = F.col("ingest_date") == day
    return (
        delivery_days.withColumn(
            "quiet_until", F.when(in_calendar(day), gap_end).otherwise(day)
        )
        .withColumn("ingest_date", explode_days(day, "quiet_until"))
        .withColumns(
            {
                name: F.when(has_rows, F.col(name)).otherwise(0)
                for name in ("row_count", "flagged_rows")
            }
        )
        .withColumn("is_live", in_calendar(day) & (F.datediff("ingest_date", day) < 7))
        .drop("day", "quiet_until")
    )
