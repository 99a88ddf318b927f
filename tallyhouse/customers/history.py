"""Customer SCD2 history built from the full change feed.

The warehouse dimension only sees the latest state before each run and rejects backdated changes.
This history applies each change on its effective date, regardless of when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.raw import IMAGE_ORDER
from tallyhouse.model.crm import CUSTOMERS, TRACKED_CUSTOMER_COLUMNS
from tallyhouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    Field,
    Table,
    partition_by_id_range,
)
from tallyhouse.operators.dedup import keep_latest
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.history import build_scd2_history
from tallyhouse.operators.ordered import (
    events_as_of,
    with_range_chunks,
    with_preceding_max,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.clean import is_valid
from tallyhouse.sources.scratch import materialize

CUSTOMER_HISTORY = Table(
    "dimensional",
    "customer_history",
    (
        Field("customer_id", BIGINT),
        Field("version_no", INT),
        Field("company_name", TEXT),
        Field("country", TEXT),
        Field("industry", TEXT),
        Field("valid_from", DATE),
        Field("valid_to", DATE, not_before="valid_from"),
        Field("is_current", BOOLEAN),
    ),
    key=("customer_id", "version_no"),
    partition=partition_by_id_range("customer_id"),
)


def daily_states(images: DataFrame) -> DataFrame:
    """Return the last valid row image to arrive for each customer and effective date (`day`)."""
    valid_images = images.filter(is_valid(CUSTOMERS)).withColumn(
        "day", F.to_date("source_updated_at")
    )
    return keep_latest(valid_images, ["customer_id", "day"], IMAGE_ORDER)


def build_versions(states: DataFrame) -> DataFrame:
    """Build contiguous SCD2 versions from `daily_states`, extending the first back to the signup date."""
    tracked_columns = CUSTOMERS.comparable(TRACKED_CUSTOMER_COLUMNS)
    versions = build_scd2_history(
        states,
        "customer_id",
        "day",
        tracked_columns,
        first_day=F.least("day", "signup_date"),
    )
    return versions.select(*CUSTOMER_HISTORY.columns)


def join_versions_as_of(subscriptions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each subscription to the customer version as of its start date and to the customer's current country."""
    version_starts = history.select(
        "customer_id",
        "valid_from",
        "version_no",
        F.col("country").alias("country_at_start"),
        F.col("industry").alias("industry_at_start"),
    )
    # Versions are contiguous, so an as-of lookup on valid_from is enough to find the one in effect.
    as_of_versions = events_as_of(
        subscriptions, version_starts, "customer_id", "start_date", "valid_from"
    )
    current = history.filter("is_current").select(
        "customer_id", F.col("country").alias("current_country")
    )
    joined = salted_join(
        subscriptions,
        as_of_versions,
        ["customer_id", "start_date"],
        "left",
        spread_by=["sub_id"],
    )
    return salted_join(
        joined,
        current,
        ["customer_id"],
        "left",
        spread_by=["sub_id"],
        origin=subscriptions,
    ).select(
        "sub_id",
        "version_no",
        "country_at_start",
        "industry_at_start",
        "current_country",
        (F.upper("country_at_start") != F.upper("current_country")).alias("has_moved"),
    )


def backdated_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Find changes that would start a version on or before the effective date of a version that arrived earlier."""
    valid_changes = changes.filter(is_valid(CUSTOMERS))
    base_records = records.filter(is_valid(CUSTOMERS)).join(
        valid_changes.select("customer_id").distinct(), "customer_id"
    )
    images = union_all([base_records, valid_changes]).select(
        "customer_id",
        *IMAGE_ORDER,
        "signup_date",
        F.to_date("source_updated_at").alias("day"),
        F.struct(*CUSTOMERS.comparable(TRACKED_CUSTOMER_COLUMNS)).alias("tracked"),
    )
    chunked = with_range_chunks(images.distinct(), ["customer_id", *IMAGE_ORDER])

    with_previous = with_preceding_max(
        chunked,
        "previous",
        F.struct(*IMAGE_ORDER, "tracked"),
        ["customer_id"],
        IMAGE_ORDER,
    )
    effective_date = F.when(F.isnull("previous"), F.col("signup_date")).otherwise(
        F.col("day")
    )
    version_starts = with_previous.filter(
        ~F.col("tracked").eqNullSafe(F.col("previous.tracked"))
    ).select(
        "customer_id", "chunk", *IMAGE_ORDER, effective_date.alias("effective_date")
    )
    return (
        with_preceding_max(
            materialize(version_starts),
            "blocking_date",
            F.col("effective_date"),
            ["customer_id"],
            IMAGE_ORDER,
        )
        .withColumn("days_back", F.datediff("blocking_date", "effective_date"))
        .filter(F.col("days_back") >= 0)
        .select(
            "customer_id", "change_id", "effective_date", "blocking_date", "days_back"
        )
    )
