"""Subscription reports: renewal chains, plan migrations, overlaps and price realisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import money, monthly_revenue, safe_divide
from tallyhouse.functions.columns import ColumnOrName, alias_columns, explode_records
from tallyhouse.model.policy import OPEN_END_DATE, PLAN_CATEGORIES
from tallyhouse.operators.dedup import keep_lowest_id
from tallyhouse.operators.ordered import (
    frame_before_current_row,
    events_as_of,
    with_preceding_sum,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.clean import CleanLayer
from tallyhouse.sources.scratch import materialize

# A subscription renews the customer's most recently ended one if it starts at most this many days later.
RENEWAL_DAYS = 31

_RESOLVED_CHAINS_TYPE = "array<struct<end_date date, sub_id bigint, root_id bigint, depth int, chain_start date>>"


def renewal_chains(clean: CleanLayer) -> DataFrame:
    """Return each subscription with its predecessor and the root and size of its renewal chain."""
    subscriptions = clean.reusing_subscriptions().subscriptions
    renewals = _with_predecessor(
        subscriptions, _resolve_chains(_renewal_candidates(subscriptions, "start_date"))
    )
    chain_cols = _chain_columns(F.col("sub_id"), F.col("start_date"), F.col("previous"))
    chains = materialize(
        renewals.select(
            "sub_id",
            F.col("previous.sub_id").alias("predecessor_id"),
            *alias_columns(chain_cols),
        )
    )
    chain_sizes = chains.groupBy("root_id").agg(F.count("*").alias("chain_size"))
    return salted_join(
        chains, chain_sizes, ["root_id"], "inner", spread_by=["sub_id"]
    ).select(*chains.columns, "chain_size")


def plan_migrations(clean: CleanLayer) -> DataFrame:
    """Aggregate renewals by year, previous category and new category, with their effect on monthly revenue."""
    subscriptions = clean.reusing_subscriptions(
        "category", "billing_cycle_months"
    ).subscriptions
    with_revenue = subscriptions.withColumn("revenue", monthly_revenue())
    tiers = F.lit(list(PLAN_CATEGORIES))
    tier_delta = F.array_position(tiers, F.col("category")) - F.array_position(
        tiers, F.col("previous.category")
    )
    return (
        _with_predecessor(
            with_revenue,
            _renewal_candidates(with_revenue, "plan_id", "category", "revenue"),
        )
        .filter(F.isnotnull("previous"))
        .groupBy(
            F.year("start_date").alias("move_year"),
            F.col("previous.category").alias("from_category"),
            F.col("category").alias("to_category"),
            F.when(tier_delta > 0, "UPGRADE")
            .when(tier_delta < 0, "DOWNGRADE")
            .otherwise("SAME")
            .alias("direction"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_if(F.col("plan_id") == F.col("previous.plan_id")).alias(
                "same_plan_count"
            ),
            money(F.sum(F.col("revenue") - F.col("previous.revenue"))).alias(
                "revenue_change"
            ),
        )
    )


def overlaps(clean: CleanLayer) -> DataFrame:
    """Find subscriptions that start while the customer is still on the same plan, a sign of double billing.

    A running sum over start and end events counts active subscriptions without a self-join. A customer
    starts a plan at most once a day, so the date range bounds the size of each window partition.
    """
    start_event = {
        "day": F.col("start_date"),
        "step": F.lit(1),
        "until": F.coalesce("end_date", F.lit(OPEN_END_DATE)),
    }
    end_event = {
        "day": F.date_add("end_date", 1),
        "step": F.lit(-1),
        "until": F.lit(None),
    }
    preceding_window = frame_before_current_row(
        Window.partitionBy("customer_id", "plan_id").orderBy("day", "step", "sub_id")
    )
    return (
        clean.subscriptions.select(
            "sub_id",
            "customer_id",
            "plan_id",
            explode_records([start_event, end_event]),
        )
        .filter(F.isnotnull("day"))
        .withColumns(
            {
                "running_count": F.sum("step").over(preceding_window),
                "covered_until": F.max("until").over(preceding_window),
            }
        )
        .filter((F.col("step") == 1) & (F.col("running_count") > 0))
        .select(
            "sub_id",
            "customer_id",
            "plan_id",
            F.col("day").alias("start_date"),
            "running_count",
            "covered_until",
        )
    )


def price_realisation(clean: CleanLayer) -> DataFrame:
    """Compare each plan's contracted amounts with its list price and compute their exact lower median."""
    subscriptions = clean.reusing_subscriptions("base_price").subscriptions
    total_count = F.col("subscription_count")
    totals = subscriptions.groupBy("plan_id").agg(
        F.count("*").alias("subscription_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_if(F.col("amount") < F.col("base_price")).alias("discounted_count"),
        F.sum("amount").alias("amount_sum"),
    )
    # Derive the median from cumulative counts per amount. Each chunk has at most 100,000 distinct amounts.
    amount_counts = (
        subscriptions.groupBy("plan_id", "amount")
        .count()
        .withColumn("chunk", F.floor(F.col("amount") / 1000))
    )
    ranked = with_preceding_sum(
        amount_counts, "cheaper", F.col("count"), key=["plan_id"], order=["amount"]
    )
    is_median = (2 * F.col("cheaper") < total_count) & (
        2 * (F.col("cheaper") + F.col("count")) >= total_count
    )
    medians = salted_join(
        ranked, totals, ["plan_id"], "inner", ["amount"], origin=subscriptions
    ).filter(is_median)
    return clean.plans.join(medians, "plan_id", "left").select(
        F.col("plan_id").alias("source_plan_id"),
        "category",
        "base_price",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("subscription_count", "customer_count", "discounted_count")
        ),
        money("amount_sum").alias("amount_sum"),
        safe_divide(F.col("amount_sum"), total_count * F.col("base_price")).alias(
            "realisation"
        ),
        F.col("amount").alias("median_amount"),
    )


def _renewal_candidates(subscriptions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ended subscriptions, deduplicated by customer and end date, keeping the lowest id."""
    ended = subscriptions.filter(F.isnotnull("end_date")).select(
        "customer_id", "end_date", "sub_id", *extra_cols
    )
    return keep_lowest_id(ended, ["customer_id", "end_date"], "sub_id")


def _is_renewal(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    return F.datediff(start_date, end_date).between(1, RENEWAL_DAYS)


def _with_predecessor(subscriptions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a `previous` struct column with the candidate that each subscription renews, or null if there is none."""
    events = candidates.select("customer_id", F.struct("*").alias("previous"))
    latest = events_as_of(
        subscriptions,
        events,
        "customer_id",
        "start_date",
        F.date_add("previous.end_date", 1),
    )
    renewed = latest.filter(_is_renewal("start_date", "previous.end_date"))
    return subscriptions.join(renewed, ["customer_id", "start_date"], "left")


def _chain_columns(
    sub_id: Column, start_date: Column, previous: Column
) -> dict[str, Column]:
    """Derive the chain root, depth and start date from the predecessor. A subscription without one is a root."""
    return {
        "root_id": F.coalesce(previous["root_id"], sub_id),
        "depth": F.zeroifnull(previous["depth"] + 1),
        "chain_start": F.coalesce(previous["chain_start"], start_date),
    }


def _resolve_chains(candidates: DataFrame) -> DataFrame:
    """Resolve the chain root, depth and start date of each renewal candidate.

    A predecessor always ends earlier, so one pass in date order resolves chains of any length without
    iterative joins. A customer has at most one candidate per end date, regardless of its subscription
    count, which bounds the size of the collected array.
    """

    def append_resolved(acc: Column, candidate: Column) -> Column:
        predecessors = F.filter(
            acc,
            lambda earlier: _is_renewal(candidate["start_date"], earlier["end_date"]),
        )

        def build_chain_entry(previous: Column) -> Column:
            chain_cols = _chain_columns(
                candidate["sub_id"], candidate["start_date"], previous
            )
            return F.struct(
                *alias_columns(
                    {
                        "end_date": candidate["end_date"],
                        "sub_id": candidate["sub_id"],
                        **chain_cols,
                    }
                )
            )

        # Transform a one-element array so the predecessor lookup is evaluated once instead of once per field.
        return F.concat(
            acc,
            F.transform(
                F.array(F.try_element_at(predecessors, F.lit(-1))), build_chain_entry
            ),
        )

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("end_date", "sub_id", "start_date"))
    )
    per_customer = candidates.groupBy("customer_id").agg(
        sorted_candidates.alias("endings")
    )
    return per_customer.select(
        "customer_id",
        F.inline(
            F.aggregate(
                "endings", F.array().cast(_RESOLVED_CHAINS_TYPE), append_resolved
            )
        ),
    )
