"""Validation and deduplication of raw records into the clean layer, and read access to that layer for reports."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import in_calendar
from tallyhouse.model.crm import (
    CUSTOMERS,
    ENTITIES,
    PLANS,
    SUBSCRIPTIONS,
    TRANSACTIONS,
    Entity,
    EntityReader,
)
from tallyhouse.model.policy import PAYMENT_STATUSES, PLAN_CATEGORIES, PLAN_TYPES
from tallyhouse.model.tables import AUDIT_COLUMNS
from tallyhouse.operators.dedup import (
    keep_lowest_id,
    keep_lowest_id_by_parent,
    keep_lowest_id_by_parent_unsalted,
)
from tallyhouse.operators.keys import surrogate_key
from tallyhouse.operators.membership import KeySet
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.sources.feed import Feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Release

_TIMESTAMPS = ("source_updated_at", "ingested_at", *AUDIT_COLUMNS)


def is_valid(entity: Entity) -> Column:
    """Return the row-level validation condition for a raw record. Nulls intentionally fail every comparison."""
    has_natural_key = all_not_null(entity.identified_by)
    if entity is CUSTOMERS:
        return has_natural_key & F.isnotnull("industry") & in_calendar("signup_date")
    if entity is PLANS:
        has_valid_enums = F.col("plan_type").isin(*PLAN_TYPES) & F.col("category").isin(
            *PLAN_CATEGORIES
        )
        return (
            has_natural_key
            & has_valid_enums
            & (F.col("base_price") > 0)
            & (F.col("billing_cycle_months") > 0)
        )
    if entity is SUBSCRIPTIONS:
        has_valid_end_date = F.isnull("end_date") | (
            in_calendar("end_date") & (F.col("end_date") >= F.col("start_date"))
        )
        return (
            has_natural_key
            & (F.col("amount") > 0)
            & in_calendar("start_date")
            & has_valid_end_date
        )
    return (
        has_natural_key
        & F.col("status").isin(*PAYMENT_STATUSES)
        & (F.col("amount") >= 0)
        & in_calendar("tx_date")
    )


def is_consistent_with_parents(entity: Entity) -> Column:
    """Return the condition that validates a record against the columns of its clean parents."""
    if entity is SUBSCRIPTIONS:
        return F.col("start_date") >= F.col("signup_date")
    if entity is TRANSACTIONS:
        return F.col("tx_date").between(
            F.col("start_date"), F.coalesce("end_date", "tx_date")
        )
    return F.lit(True)


def find_hot_customers(read_raw: EntityReader) -> HotKeys:
    """Return the customers with so many subscriptions that joins between the two tables must be salted."""
    return HotKeys(lambda: read_raw(SUBSCRIPTIONS), [CUSTOMERS.id])


def clean_records(
    entity: Entity,
    raw_df: DataFrame,
    read_clean: EntityReader,
    resellers: HotKeys | None = None,
    by_parent: bool = False,
) -> DataFrame:
    """Return the valid record with the lowest id per natural key, with surrogate keys and parent columns added.

    Consistency with parents depends only on the natural key, so records can be deduplicated before the
    parent joins. `by_parent` deduplicates and joins in one shuffle, at the cost of two extra scans of the input.
    Reseller subscriptions still take two shuffles, which distribute them across many tasks.
    """
    valid_df = raw_df.select(*entity.export.columns).filter(is_valid(entity))
    key = entity.natural_key()
    id_renames = {table.id: table.source_id for table in (entity, *entity.parents)}
    resellers = resellers or HotKeys(lambda: valid_df, [CUSTOMERS.id])

    def join_and_validate(
        deduped_df: DataFrame, read_parent: EntityReader, is_salted: bool = True
    ) -> DataFrame:
        keyed_df = deduped_df.withColumnsRenamed(id_renames).withColumn(
            entity.id, surrogate_key(entity.source_id)
        )
        return join_clean_parents(
            entity, keyed_df, read_parent, resellers, is_salted
        ).filter(is_consistent_with_parents(entity))

    if not by_parent:
        return join_and_validate(keep_lowest_id(valid_df, key, entity.id), read_clean)
    if entity is not SUBSCRIPTIONS:
        return join_and_validate(
            keep_lowest_id_by_parent(valid_df, key, entity.id, entity.parents[0].id),
            read_clean,
        )
    is_reseller = resellers.contain(CUSTOMERS.id)
    direct_df = join_and_validate(
        keep_lowest_id_by_parent_unsalted(
            valid_df.filter(~is_reseller), key, entity.id, CUSTOMERS.id
        ),
        read_clean,
        is_salted=False,
    )
    parent_dfs = {
        CUSTOMERS: read_clean(CUSTOMERS).filter(resellers.contain(CUSTOMERS.source_id)),
        PLANS: read_clean(PLANS),
    }
    return direct_df.unionByName(
        join_and_validate(
            keep_lowest_id(valid_df.filter(is_reseller), key, entity.id),
            parent_dfs.__getitem__,
        )
    )


def recover_missing_records(
    entity: Entity, raw_df: DataFrame, read_clean: EntityReader, is_stored: bool = False
) -> DataFrame:
    """Return child records that now pass validation and are missing from the clean table by both id and natural key.

    Set `is_stored` if the raw and clean data are cheap to rescan. Only the missing records, their first parents
    and those parents' existing children are then shuffled.
    """
    existing_df = read_clean(entity)
    existing_ids_df = existing_df.select(F.col(entity.source_id).alias(entity.id))
    id_renames = {parent.id: parent.source_id for parent in entity.parents}
    parent_dfs = {parent: read_clean(parent) for parent in entity.parents}
    first_parent = entity.parents[0]
    if is_stored:
        clean_parent_keys = KeySet.of(
            parent_dfs[first_parent].select(
                F.col(first_parent.source_id).alias(first_parent.id)
            ),
            first_parent.id,
        )
        missing_df = clean_parent_keys.narrow(
            KeySet.of(existing_ids_df, entity.id).drop(raw_df.filter(is_valid(entity)))
        )
        affected_parent_keys = KeySet.of(
            missing_df.withColumnsRenamed(id_renames), first_parent.source_id
        )
        existing_df, parent_dfs[first_parent] = affected_parent_keys.keep(
            existing_df
        ), affected_parent_keys.narrow(parent_dfs[first_parent])
    else:
        missing_df = raw_df.join(existing_ids_df, entity.id, "left_anti")
    natural_key = [id_renames.get(column, column) for column in entity.identified_by]
    return clean_records(entity, missing_df, parent_dfs.__getitem__).join(
        existing_df, natural_key, "left_anti"
    )


def join_clean_parents(
    entity: Entity,
    df: DataFrame,
    read_clean: EntityReader,
    resellers: HotKeys | None = None,
    is_salted: bool = True,
) -> DataFrame:
    """Inner join `df` to its clean parent tables, prefixing a parent's `amount` column with the parent's name.

    Only the customer join is salted, to handle reseller skew. After deduplication a subscription has at most one
    payment per day and status, and Spark broadcasts the plans table as long as it is small.
    If `df` has no resellers, disable `is_salted` to reuse its existing partitioning by customer.
    """
    for parent in entity.parents:
        parent_df = read_clean(parent).withColumnRenamed(
            "amount", f"{parent.name}_amount"
        )
        lookup_df = parent_df.drop(*({*df.columns, *_TIMESTAMPS} - {parent.source_id}))
        if parent is CUSTOMERS and is_salted:
            df = salted_join(
                df,
                lookup_df,
                [parent.source_id],
                "inner",
                [entity.source_id],
                resellers,
            )
        else:
            df = df.join(lookup_df, parent.source_id)
    return df


def restore_source_ids(df: DataFrame) -> DataFrame:
    """Drop the surrogate keys and restore the original names of the CRM id columns."""
    without_surrogates_df = df.drop(*(entity.id for entity in ENTITIES))
    return without_surrogates_df.withColumnsRenamed(
        {entity.source_id: entity.id for entity in ENTITIES}
    )


class CleanLayer:
    """Clean customers, plans, subscriptions and payments, denormalized with the columns of all their parents.

    Catalyst prunes the columns a report does not use, so the extra columns cost nothing, and reports
    do not need to repeat the parent joins already done for validation.
    """

    def __init__(
        self,
        build_table: Callable[[Entity, EntityReader], DataFrame],
        resellers: HotKeys | None = None,
    ) -> None:
        self.resellers = resellers
        self._build = build_table
        self._tables: dict[Entity, DataFrame] = {}

    @classmethod
    def from_raw(
        cls, read_raw: EntityReader, by_parent: Collection[Entity] = ()
    ) -> CleanLayer:
        """Build the layer an initial load would produce, without writing it. See `clean_records` for `by_parent`."""
        resellers = find_hot_customers(read_raw)
        return cls(
            lambda entity, read_clean: clean_records(
                entity, read_raw(entity), read_clean, resellers, entity in by_parent
            ),
            resellers,
        )

    @classmethod
    def from_export(cls, spark: SparkSession, folder: str) -> CleanLayer:
        """Build the layer an initial load of the exported records would produce, without applying edits."""
        return cls.from_raw(Feed(spark, folder).records)

    @classmethod
    def from_release(cls, release: Release) -> CleanLayer:
        """Build the layer from the clean tables stored in a warehouse release."""
        return cls(
            lambda entity, read_clean: join_clean_parents(
                entity, release.clean(entity), read_clean
            )
        )

    def reusing_subscriptions(self, *parent_columns: str) -> CleanLayer:
        """Return a copy of the layer with subscriptions materialized, keeping only the given parent columns."""
        subscription_columns = SUBSCRIPTIONS.clean.columns_except(*_TIMESTAMPS)
        layer = CleanLayer(self._build, self.resellers)
        layer._tables[SUBSCRIPTIONS] = materialize(
            self.table(SUBSCRIPTIONS).select(*subscription_columns, *parent_columns)
        )
        return layer

    def table(self, entity: Entity) -> DataFrame:
        """Return the table with clean-layer column names: `sub_id` is a surrogate key, `source_sub_id` the CRM id."""
        if entity not in self._tables:
            self._tables[entity] = self._build(entity, self.table)
        return self._tables[entity]

    @property
    def customers(self) -> DataFrame:
        return restore_source_ids(self.table(CUSTOMERS))

    @property
    def plans(self) -> DataFrame:
        return restore_source_ids(self.table(PLANS))

    @property
    def subscriptions(self) -> DataFrame:
        return restore_source_ids(self.table(SUBSCRIPTIONS))

    @property
    def payments(self) -> DataFrame:
        return restore_source_ids(self.table(TRANSACTIONS))
