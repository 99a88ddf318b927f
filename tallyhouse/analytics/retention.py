"""Churn, retention and monthly recurring revenue (MRR) metrics over time.

None of these reports explodes individual subscriptions into months or days. They aggregate starts and ends
first and explode the aggregates, so after the initial pass the cost scales only with the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import money, monthly_revenue, safe_divide
from tallyhouse.functions.columns import explode_records, sum_if
from tallyhouse.functions.dates import (
    explode_days,
    explode_months,
    calendar_months_between,
    month_label,
    month_start,
    whole_months_between,
)
from tallyhouse.model.policy import CALENDAR_END_DATE
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import (
    frame_before_current_row,
    frame_through_current_row,
)
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.mart import reporting_cutoff, explode_grouped_months


def monthly_churn(clean: CleanLayer) -> DataFrame:
    """Return the roll-forward of subscription counts per month, category and billing type.

    The churn rate is the share of the opening subscriptions that end in the month.
    """
    segment_cols = ["category", "plan_type"]
    subscriptions = clean.reusing_subscriptions(*segment_cols).subscriptions
    is_new = F.col("month") == F.col("start_month")
    is_churned = F.col("month").eqNullSafe(F.col("end_month"))
    return (
        explode_grouped_months(
            subscriptions, segment_cols, reporting_cutoff(subscriptions)
        )
        .groupBy(
            month_label("month").alias("calendar_month"),
            F.col("category").alias("plan_category"),
            "plan_type",
        )
        .agg(
            sum_if(~is_new, "n").alias("opening_count"),
            sum_if(is_new, "n").alias("new_count"),
            sum_if(is_churned, "n").alias("churned_count"),
            sum_if(~is_churned, "n").alias("closing_count"),
            safe_divide(sum_if(~is_new & is_churned, "n"), sum_if(~is_new, "n")).alias(
                "churn_rate"
            ),
        )
    )


def cohort_retention(clean: CleanLayer) -> DataFrame:
    """Group customers into cohorts by first subscription month and return each cohort's active share per month."""
    subscriptions = clean.reusing_subscriptions().subscriptions
    intervals = subscriptions.groupBy(
        "customer_id", month_start("start_date").alias("start_month")
    ).agg(
        month_start(F.max(F.coalesce("end_date", F.lit(CALENDAR_END_DATE)))).alias(
            "last_month"
        )
    )
    # Trim any overlap with the customer's earlier intervals to avoid double-counting months.
    customer_window = Window.partitionBy("customer_id").orderBy("start_month")
    covered_until = F.max("last_month").over(frame_before_current_row(customer_window))
    disjoint_intervals = intervals.select(
        F.min("start_month")
        .over(frame_through_current_row(customer_window))
        .alias("cohort"),
        F.greatest("start_month", F.add_months(covered_until, 1)).alias("first_month"),
        "last_month",
    )
    # Extend each customer's first interval to the reporting cutoff, so the cohort size is available in every month.
    is_first_interval = F.col("first_month") == F.col("cohort")
    explode_until = F.when(is_first_interval, F.col("cap")).otherwise(
        F.least("last_month", "cap")
    )
    return (
        disjoint_intervals.groupBy(*disjoint_intervals.columns)
        .count()
        .withColumn("cap", month_start(reporting_cutoff(subscriptions)))
        .withColumn("month", explode_months("first_month", explode_until))
        .groupBy(
            month_label("cohort").alias("cohort_month"),
            calendar_months_between("cohort", "month").alias("months_since"),
        )
        .agg(
            sum_if(is_first_interval, "count").alias("cohort_size"),
            sum_if(F.col("month") <= F.col("last_month"), "count").alias(
                "active_customers"
            ),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def revenue_movements(clean: CleanLayer) -> DataFrame:
    """Return each month's MRR movements, classified by the change in each customer's total MRR."""
    subscriptions = clean.reusing_subscriptions("billing_cycle_months").subscriptions
    change = F.col("change")
    customer_window = frame_through_current_row(
        Window.partitionBy("customer_id").orderBy("since")
    )
    customer_mrr = F.sum(change).over(customer_window)
    is_first_increase = F.count_if(change > 0).over(customer_window) == 1
    movement = (
        F.when(
            (change > 0) & (customer_mrr == change),
            F.when(is_first_increase, "new").otherwise("returned"),
        )
        .when(change > 0, "expansion")
        .when(customer_mrr == 0, "churned")
        .otherwise("contraction")
    )
    movements = (
        _mrr_changes(subscriptions)
        .groupBy("customer_id", "since")
        .agg(F.sum(change).alias("change"))
        .withColumn("movement", movement)
        .groupBy("since", "movement")
        .agg(F.sum(change).alias("change"))
    )
    is_effective_month = F.col("since") == F.col("month")
    movement_totals = (
        money(
            sum_if(is_effective_month & (F.col("movement") == kind), F.abs(change))
        ).alias(f"{kind}_revenue")
        for kind in ("new", "returned", "expansion", "contraction", "churned")
    )
    return (
        _expand_to_months(movements, subscriptions)
        .groupBy(month_label("month").alias("calendar_month"))
        .agg(
            money(sum_if(~is_effective_month, change)).alias("opening_revenue"),
            *movement_totals,
            money(F.sum(change)).alias("closing_revenue"),
        )
    )


def revenue_retention(clean: CleanLayer) -> DataFrame:
    """Return net and gross MRR retention per month, relative to the same customers' MRR twelve months earlier.

    Net retention includes expansion; gross retention caps each customer at its prior-year MRR.
    Both only change when a customer's MRR does, or twelve months later, so only those months are evaluated.
    """
    subscriptions = clean.reusing_subscriptions("billing_cycle_months").subscriptions
    current_event = {"since": F.col("since"), "now": F.col("change"), "then": F.lit(0)}
    lagged_event = {
        "since": F.add_months("since", 12),
        "now": F.lit(0),
        "then": F.col("change"),
    }
    customer_deltas = (
        _mrr_changes(subscriptions)
        .select("customer_id", explode_records([current_event, lagged_event]))
        .groupBy("customer_id", "since")
        .agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    current_mrr, year_ago_mrr = (
        money(F.sum(name).over(frame_through_current_row(customer_window)))
        for name in ("now", "then")
    )
    measures = {
        "year_ago_revenue": year_ago_mrr,
        "net_revenue": F.when(year_ago_mrr > 0, current_mrr).otherwise(0),
        "gross_revenue": F.least(current_mrr, year_ago_mrr),
    }
    monthly_deltas = (
        customer_deltas.withColumns(measures)
        .withColumns(
            {
                name: F.col(name) - F.zeroifnull(F.lag(name).over(customer_window))
                for name in measures
            }
        )
        .groupBy("since")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return (
        _expand_to_months(monthly_deltas, subscriptions)
        .groupBy(month_label("month").alias("calendar_month"))
        .agg(*(money(F.sum(name)).alias(name) for name in measures))
        .filter(F.col("year_ago_revenue") > 0)
        .withColumn(
            "net_retention",
            safe_divide(F.col("net_revenue"), F.col("year_ago_revenue")),
        )
        .withColumn(
            "gross_retention",
            safe_divide(F.col("gross_revenue"), F.col("year_ago_revenue")),
        )
    )


def survival(clean: CleanLayer, report_date: date) -> DataFrame:
    """Return Kaplan-Meier curves per category and billing type: the share of subscriptions surviving past each age.

    Subscriptions still active on `report_date` are right-censored: they count as at risk only up to their
    age on that date, so recent subscriptions don't inflate the survival estimate.
    """
    segment_cols = ["plan_category", "plan_type"]
    age = whole_months_between("start_date", F.least("end_date", F.lit(report_date)))
    counts_by_age = (
        clean.subscriptions.filter(F.col("start_date") <= report_date)
        .groupBy(
            F.col("category").alias("plan_category"),
            "plan_type",
            age.alias("age_months"),
        )
        .agg(
            F.count("*").alias("last_seen"),
            F.count_if(F.col("end_date") <= report_date).alias("ended"),
        )
    )
    at_risk = F.sum("last_seen").over(
        frame_through_current_row(
            Window.partitionBy(*segment_cols).orderBy(F.desc("age_months"))
        )
    )
    cumulative_window = frame_through_current_row(
        Window.partitionBy(*segment_cols).orderBy("age_months")
    )
    survival_rate = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        cumulative_window
    )
    return counts_by_age.withColumn("at_risk", at_risk).select(
        *segment_cols,
        "age_months",
        "at_risk",
        "ended",
        F.round(survival_rate, 9).alias("survival"),
    )


def daily_active(clean: CleanLayer) -> DataFrame:
    """Return active, started and ended subscription counts and the active contract value per day and category."""
    subscriptions = clean.reusing_subscriptions("category").subscriptions
    start_event = {
        "full_date": F.col("start_date"),
        "started": F.col("amount"),
        "ended": F.lit(None),
    }
    end_event = {
        "full_date": F.col("end_date"),
        "started": F.lit(None),
        "ended": F.col("amount"),
    }
    events = subscriptions.select(
        "category", explode_records([start_event, end_event])
    ).filter(F.isnotnull("full_date"))
    date_spine = (
        subscriptions.select("category")
        .distinct()
        .withColumns(
            {
                "first_day": subscriptions.select(F.min("start_date")).scalar(),
                "last_day": reporting_cutoff(subscriptions),
            }
        )
        .select("category", explode_days("first_day", "last_day").alias("full_date"))
    )
    daily_totals = (
        union_all([events, date_spine])
        .groupBy("category", "full_date")
        .agg(
            F.count("started").alias("started_count"),
            F.count("ended").alias("ended_count"),
            money(F.sum("started")).alias("started_value"),
            money(F.sum("ended")).alias("ended_value"),
        )
    )
    # A subscription is still active on its end date.
    category_window = Window.partitionBy("category").orderBy("full_date")
    active_count, active_value = (
        F.sum(f"started_{measure}").over(frame_through_current_row(category_window))
        - F.zeroifnull(
            F.sum(f"ended_{measure}").over(frame_before_current_row(category_window))
        )
        for measure in ("count", "value")
    )
    return daily_totals.select(
        "full_date",
        F.col("category").alias("plan_category"),
        active_count.alias("active_count"),
        "started_count",
        "ended_count",
        money(active_value).alias("contract_value"),
    )


def _mrr_changes(subscriptions: DataFrame) -> DataFrame:
    """Convert each subscription start and end to a `change` in the customer's MRR, effective from month `since`."""
    start_event = {"since": month_start("start_date"), "change": monthly_revenue()}
    end_event = {
        "since": F.add_months(month_start("end_date"), 1),
        "change": -monthly_revenue(),
    }
    return subscriptions.select(
        "customer_id", explode_records([start_event, end_event])
    ).filter(F.isnotnull("since"))


def _expand_to_months(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Explode each change to every `month` from `since` through the reporting cutoff, so monthly sums give balances."""
    return changes.withColumn(
        "cap", month_start(reporting_cutoff(subscriptions))
    ).withColumn("month", explode_months("since", "cap"))
