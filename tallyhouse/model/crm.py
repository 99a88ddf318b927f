"""The four CRM source entities and their ingestion tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.model import tables
from tallyhouse.model.table import (
    BIGINT,
    DATE,
    INT,
    PAYMENT_AMOUNT,
    PRICE,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    partition_by_id_range,
)

_INGESTED_AT = Field("ingested_at", TIMESTAMP)
_TIMESTAMPS = (Field("source_updated_at", TIMESTAMP), _INGESTED_AT)


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """A CRM record type.

    `values` are its business columns, all nullable in the source. The `identified_by` columns form the
    natural key, and the `caseless` ones are compared case-insensitively. A record references each of
    its `parents` through a foreign key with the same name as the parent's id column.
    """

    name: str
    id: str
    values: tuple[Field, ...]
    timestamps: tuple[Field, ...]
    identified_by: tuple[str, ...]
    clean: Table
    caseless: tuple[str, ...] = ()
    money: str | None = None
    parents: tuple[Entity, ...] = ()

    def __repr__(self) -> str:
        return self.name

    @property
    def source_id(self) -> str:
        """The name of the CRM id column in the clean layer."""
        return f"source_{self.id}"

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.values]

    def comparable(self, columns: Iterable[str]) -> list[Column | str]:
        """Normalize columns for comparison by upper-casing the case-insensitive ones."""
        return [
            F.upper(column) if column in self.caseless else column for column in columns
        ]

    def natural_key(self) -> list[Column | str]:
        return self.comparable(self.identified_by)

    def amount(self) -> Column:
        """Return the monetary column as `amount`, cast to a common type, or null if the entity has none."""
        return (
            (F.col(self.money) if self.money else F.lit(None))
            .cast(PRICE)
            .alias("amount")
        )

    @cached_property
    def export(self) -> Table:
        """The feed table of records as initially exported."""
        nullable_fields = (
            Field(field.name, field.type, required=False) for field in self.values
        )
        return Table(
            "feed",
            f"raw_{self.name}s",
            (Field(self.id, BIGINT), *nullable_fields, *self.timestamps),
            (self.id,),
        )

    @cached_property
    def changes(self) -> Table:
        """The change data capture (CDC) table: a full after-image per update, sequenced by `change_id`."""
        return Table(
            "feed",
            f"{self.name}_changes",
            (Field("change_id", BIGINT), *self.export.fields),
            ("change_id",),
        )

    @cached_property
    def raw(self) -> Table:
        """The raw table: the latest record per id, with its originating change and file or line delivery, if any."""
        lineage_fields = (
            Field("change_id", BIGINT, required=False),
            Field("delivery_id", BIGINT, required=False),
        )
        fields = (*self.export.fields, *lineage_fields)
        return Table(
            "raw",
            self.export.name,
            fields,
            (self.id,),
            partition=partition_by_id_range(self.id),
        )


# Reads an entity from one layer, such as the CRM export or the warehouse's raw tables.
EntityReader = Callable[[Entity], DataFrame]

CUSTOMERS = Entity(
    "customer",
    "customer_id",
    (
        Field("company_name", TEXT, max_length=100),
        Field("country", TEXT, max_length=100),
        Field("industry", TEXT, max_length=100),
        Field("signup_date", DATE),
    ),
    _TIMESTAMPS,
    identified_by=("company_name", "country", "signup_date"),
    caseless=("company_name", "country"),
    clean=tables.CLEAN_CUSTOMERS,
)

PLANS = Entity(
    "plan",
    "plan_id",
    (
        Field("plan_name", TEXT, max_length=100),
        Field("plan_type", TEXT, max_length=50),
        Field("billing_cycle_months", INT),
        Field("category", TEXT, max_length=50),
        Field("base_price", PRICE),
    ),
    _TIMESTAMPS,
    identified_by=("plan_name", "plan_type"),
    caseless=("plan_name",),
    clean=tables.CLEAN_PLANS,
    money="base_price",
)

SUBSCRIPTIONS = Entity(
    "subscription",
    "sub_id",
    (
        Field("customer_id", BIGINT),
        Field("plan_id", BIGINT),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("amount", PRICE),
    ),
    _TIMESTAMPS,
    identified_by=("customer_id", "plan_id", "start_date"),
    clean=tables.CLEAN_SUBSCRIPTIONS,
    money="amount",
    parents=(CUSTOMERS, PLANS),
)

TRANSACTIONS = Entity(
    "transaction",
    "tx_id",
    (
        Field("sub_id", BIGINT),
        Field("tx_date", DATE),
        Field("status", TEXT, max_length=100),
        Field("amount", PAYMENT_AMOUNT),
    ),
    (_INGESTED_AT,),
    identified_by=("sub_id", "tx_date", "status"),
    clean=tables.CLEAN_TRANSACTIONS,
    money="amount",
    parents=(SUBSCRIPTIONS,),
)

ENTITIES = (CUSTOMERS, PLANS, SUBSCRIPTIONS, TRANSACTIONS)

# A change to any of these columns creates a new customer version (SCD type 2).
TRACKED_CUSTOMER_COLUMNS = ("company_name", "country", "industry")

# Unparsed records: `literals` holds the business values for the `target` table as strings, in column order.
CRM_BATCH_LINES = Table(
    "feed",
    "crm_batch_lines",
    (
        Field("line_id", BIGINT),
        Field("target", TEXT, required=False),
        Field("literals", ArrayType(TEXT), required=False),
        Field("received_at", TIMESTAMP),
    ),
    key=("line_id",),
)

# The outcome of every line the warehouse has received, so redelivered lines are not loaded twice.
PROCESSED_LINES = Table(
    "etl",
    "handled_lines",
    (
        Field("line_id", BIGINT),
        Field("target", TEXT, required=False),
        Field("outcome", TEXT),
        Field("bad_column", TEXT, required=False),
        Field("amount", PRICE, required=False),
        Field("new_id", BIGINT, required=False),
    ),
    key=("line_id",),
    partition=partition_by_id_range("line_id"),
)
