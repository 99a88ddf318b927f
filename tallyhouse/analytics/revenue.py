"""Revenue reports: customer value, collections and revenue recognition."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import (
    is_failure,
    is_refund,
    is_success,
    money,
    safe_divide,
)
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import (
    date_key,
    explode_months,
    calendar_months_between,
    month_label,
    month_start,
)
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.model.table import PAYMENT_AMOUNT
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.plans.star import build_date_dimension

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def lifetime_value(clean: CleanLayer) -> DataFrame:
    """Return one row per customer with subscription counts and the amounts collected and refunded to date."""
    clean = clean.reusing_subscriptions()
    subscriptions = clean.subscriptions.select("customer_id", "start_date", "end_date")
    payments = clean.payments.select("customer_id", "tx_date", "status", "amount")
    totals = (
        union_all([subscriptions, payments])
        .groupBy("customer_id")
        .agg(
            F.count("start_date").alias("started"),
            F.count("end_date").alias("ended"),
            F.min("start_date").alias("first_start_date"),
            sum_if(is_success(), "amount").alias("paid_in"),
            sum_if(is_refund(), "amount").alias("paid_back"),
            F.count_if(is_failure()).alias("failures"),
            F.max(F.when(is_success(), F.col("tx_date"))).alias("last_payment_date"),
        )
    )
    return clean.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "country",
        F.zeroifnull("started").alias("subscription_count"),
        F.zeroifnull(F.col("started") - F.col("ended")).alias("open_count"),
        "first_start_date",
        money("paid_in").alias("collected"),
        money("paid_back").alias("refunded"),
        money(F.col("paid_in") - F.col("paid_back")).alias("net_value"),
        F.zeroifnull("failures").alias("failed_count"),
        "last_payment_date",
    )


def top_customers(clean: CleanLayer, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by amount paid per country and year, with their share of that group's total."""
    group_cols = ["tx_year", "country"]
    customer_totals = (
        clean.payments.filter(is_success() & (F.col("amount") > 0))
        .groupBy(
            F.year("tx_date").alias("tx_year"), "country", "customer_id", "company_name"
        )
        .agg(money(F.sum("amount")).alias("collected"))
    )
    country_totals = customer_totals.groupBy(*group_cols).agg(
        F.sum("collected").alias("total")
    )
    # Spark applies the rank limit within each task before the shuffle, so skew from a large country is not a problem.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("collected"), "customer_id")
    )
    return (
        customer_totals.withColumn("rank_no", rank)
        .filter(F.col("rank_no") <= top_n)
        .join(country_totals, group_cols)
        .withColumn("share", safe_divide(F.col("collected"), F.col("total")))
        .select(
            *group_cols, "rank_no", "customer_id", "company_name", "collected", "share"
        )
    )


def sales_rollup(clean: CleanLayer) -> DataFrame:
    """Roll up amounts and paying customers from level 4 (year, quarter, category, country) to 0 (grand total)."""
    dimensions = {
        "tx_year": F.year("tx_date"),
        "tx_quarter": F.quarter("tx_date"),
        "plan_category": F.col("category"),
        "country": F.col("country"),
    }
    # Pre-aggregate per customer so the rollup doesn't replicate every payment five times.
    customer_totals = (
        clean.payments.withColumns(dimensions)
        .groupBy(*dimensions, "customer_id")
        .agg(
            sum_if(is_success(), "amount").alias("paid_in"),
            sum_if(is_refund(), "amount").alias("paid_back"),
            F.bool_or(is_success()).alias("has_paid"),
        )
    )
    totals = customer_totals.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level_no"),
        money(F.sum("paid_in")).alias("collected"),
        money(F.sum("paid_back")).alias("refunded"),
        money(F.sum("paid_in") - F.sum("paid_back")).alias("net_collected"),
        F.count_distinct(F.when(F.col("has_paid"), F.col("customer_id"))).alias(
            "paying_customers"
        ),
    )
    return totals.select(
        "level_no",
        *dimensions,
        "collected",
        "refunded",
        "net_collected",
        "paying_customers",
    )


def daily_collections(clean: CleanLayer) -> DataFrame:
    """Return successful payment and refund totals for every day in the date dimension, filling gaps with 0."""
    daily_totals = clean.payments.groupBy(date_key("tx_date").alias("date_key")).agg(
        F.count_if(is_success()).alias("payment_count"),
        sum_if(is_success(), "amount").alias("collected"),
        sum_if(is_refund(), "amount").alias("refunded"),
    )
    all_dates = (
        build_date_dimension(daily_totals.sparkSession)
        .join(daily_totals, "date_key", "left")
        .fillna({"payment_count": 0})
    )
    return all_dates.withColumns(
        {name: money(name) for name in ("collected", "refunded")}
    )


def recognised_revenue(clean: CleanLayer, report_date: date) -> DataFrame:
    """Return collected, recognised and deferred revenue per month and category up to `report_date`.

    A successful payment is recognised in equal instalments over its plan's billing cycle, starting in the payment
    month, which also gets the rounding remainder. Payments are aggregated before being exploded into months.
    """
    cycle_months = F.col("billing_cycle_months")
    prepayments = (
        clean.payments.filter(is_success() & (F.col("tx_date") <= report_date))
        .groupBy(month_start("tx_date").alias("paid_in"), "category", cycle_months)
        .agg(
            F.sum("amount").alias("paid"),
            F.sum(F.floor(F.col("amount") / cycle_months, 2)).alias("instalment"),
        )
    )
    age_months = calendar_months_between("paid_in", "month")
    paid = F.col("paid")
    instalment = F.col("instalment")
    deferred = instalment * F.greatest(cycle_months - 1 - age_months, F.lit(0))
    recognised = F.when(age_months == 0, paid - deferred).when(
        age_months < cycle_months, instalment
    )
    return (
        prepayments.withColumn(
            "month", explode_months("paid_in", month_start(F.lit(report_date)))
        )
        .groupBy(
            month_label("month").alias("calendar_month"),
            F.col("category").alias("plan_category"),
        )
        .agg(
            money(sum_if(age_months == 0, paid)).alias("collected"),
            money(F.sum(recognised)).alias("recognised"),
            money(F.sum(deferred)).alias("deferred"),
        )
    )


def paying_customers(clean: CleanLayer) -> DataFrame:
    """Estimate distinct paying customers per month and category, and over the trailing twelve months.

    Payments are scanned once; the trailing count is computed by merging the monthly HyperLogLog sketches.
    """
    monthly_sketches = (
        clean.payments.filter(is_success())
        .groupBy(month_start("tx_date").alias("paid_in"), "category")
        .agg(
            F.count("*").alias("payments"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    is_payment_month = F.col("paid_in") == F.col("month")
    return (
        monthly_sketches.withColumn(
            "month", explode_months("paid_in", F.add_months("paid_in", 11))
        )
        .groupBy(
            month_label("month").alias("calendar_month"),
            F.col("category").alias("plan_category"),
        )
        .agg(
            sum_if(is_payment_month, "payments").alias("payment_count"),
            sum_if(is_payment_month, F.hll_sketch_estimate("customers")).alias(
                "month_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("year_customers"),
        )
        .filter(F.col("payment_count") > 0)
        .withColumn("year_customers", F.greatest("year_customers", "month_customers"))
    )


def payment_quantiles(clean: CleanLayer, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and upper quantiles of successful payments, with relative rank error up to 1 / `accuracy`."""
    # The sketch stores doubles, which represent whole cents exactly.
    quantile_cents = F.percentile_approx(
        (F.col("amount") * 100).cast("long"), list(_QUANTILES.values()), accuracy
    )
    return (
        clean.payments.filter(is_success())
        .groupBy(
            F.year("tx_date").alias("tx_year"),
            F.col("category").alias("plan_category"),
            "plan_type",
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.min("amount").alias("min_amount"),
            *(
                (quantile_cents[i] * Decimal("0.01")).cast(PAYMENT_AMOUNT).alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
            F.max("amount").alias("max_amount"),
        )
    )
