"""Table definitions for the control, clean, dimensional and mart layers.

Child tables store their parents' source ids alongside the surrogate keys. This lets downstream steps
avoid a join back to the parent, which for payments would shuffle the largest table.
"""

from pyspark.sql.types import DecimalType

from tallyhouse.model.policy import (
    ISSUE_TYPES,
    PAYMENT_STATUSES,
    PLAN_CATEGORIES,
    PLAN_TYPES,
    RUN_STATUSES,
)
from tallyhouse.model.table import (
    BIGINT,
    BOOLEAN,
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

LAYERS = ("raw", "clean", "dimensional", "mart", "etl")

# Timestamps of the runs that inserted and last updated a row.
AUDIT_COLUMNS = ("created_at", "updated_at")

_AUDIT_FIELDS = tuple(Field(column, TIMESTAMP) for column in AUDIT_COLUMNS)
_SOURCE_UPDATED_AT = Field("source_updated_at", TIMESTAMP, required=False)
_CUSTOMER_FIELDS = (
    Field("customer_id", BIGINT),
    Field("source_customer_id", BIGINT),
    Field("company_name", TEXT, max_length=100),
    Field("country", TEXT, max_length=100),
    Field("industry", TEXT, max_length=100),
    Field("signup_date", DATE),
    _SOURCE_UPDATED_AT,
)
_PLAN_FIELDS = (
    Field("plan_id", BIGINT),
    Field("source_plan_id", BIGINT),
    Field("plan_name", TEXT, max_length=100),
    Field("plan_type", TEXT, max_length=50, allowed=PLAN_TYPES),
    Field("billing_cycle_months", INT, positive=True),
    Field("category", TEXT, max_length=50, allowed=PLAN_CATEGORIES),
    Field("base_price", PRICE, positive=True),
)

# One row per load attempt, with its `ingested_at` watermark range.
ETL_RUNS = Table(
    "etl",
    "etl_runs",
    (
        Field("run_id", BIGINT),
        Field("started_at", TIMESTAMP),
        Field("ended_at", TIMESTAMP, required=False),
        Field("status", TEXT, expected=RUN_STATUSES),
        Field("batch_effective_date", DATE),
        Field("watermark_lower_bound", TIMESTAMP, required=False),
        Field("watermark_upper_bound", TIMESTAMP, required=False),
    ),
    key=("run_id",),
)

# One row per data quality issue ever detected. `detail_key` distinguishes issues of the same type on a record.
DQ_LOG = Table(
    "etl",
    "dq_log",
    (
        Field("log_id", BIGINT),
        Field("run_id", BIGINT, references=ETL_RUNS),
        Field("last_seen_run_id", BIGINT, references=ETL_RUNS),
        Field("table_name", TEXT, max_length=100),
        Field("record_id", BIGINT),
        Field("issue_type", TEXT, allowed=ISSUE_TYPES),
        Field("detail_key", TEXT, max_length=100),
        Field("detail", TEXT, required=False),
        Field("detected_at", TIMESTAMP),
    ),
    key=("record_id", "table_name", "issue_type", "detail_key"),
    surrogate="log_id",
)

# Each clean table has one row per accepted CRM id, with its latest valid values.
CLEAN_CUSTOMERS = Table(
    "clean",
    "clean_customers",
    (*_CUSTOMER_FIELDS, *_AUDIT_FIELDS),
    key=("source_customer_id",),
    surrogate="customer_id",
    partition=partition_by_id_range("source_customer_id"),
)

CLEAN_PLANS = Table(
    "clean",
    "clean_plans",
    (*_PLAN_FIELDS, _SOURCE_UPDATED_AT, *_AUDIT_FIELDS),
    key=("source_plan_id",),
    surrogate="plan_id",
)

CLEAN_SUBSCRIPTIONS = Table(
    "clean",
    "clean_subscriptions",
    (
        Field("sub_id", BIGINT),
        Field("source_sub_id", BIGINT),
        Field("customer_id", BIGINT, references=CLEAN_CUSTOMERS),
        Field("plan_id", BIGINT, references=CLEAN_PLANS),
        Field("source_customer_id", BIGINT),
        Field("source_plan_id", BIGINT),
        Field("start_date", DATE),
        Field("end_date", DATE, required=False, not_before="start_date"),
        Field("amount", PRICE),
        _SOURCE_UPDATED_AT,
        *_AUDIT_FIELDS,
    ),
    key=("source_sub_id",),
    surrogate="sub_id",
    partition=partition_by_id_range("source_sub_id"),
)

CLEAN_TRANSACTIONS = Table(
    "clean",
    "clean_transactions",
    (
        Field("tx_id", BIGINT),
        Field("source_tx_id", BIGINT),
        Field("sub_id", BIGINT, references=CLEAN_SUBSCRIPTIONS),
        Field("source_sub_id", BIGINT),
        Field("tx_date", DATE),
        Field("status", TEXT, max_length=100, allowed=PAYMENT_STATUSES),
        Field("amount", PAYMENT_AMOUNT),
        *_AUDIT_FIELDS,
    ),
    key=("source_tx_id",),
    surrogate="tx_id",
    partition=partition_by_id_range("source_tx_id"),
)

# One row per day in the valid date range; the key is the date as yyyyMMdd.
DIM_DATE = Table(
    "dimensional",
    "dim_date",
    (
        Field("date_key", INT),
        Field("full_date", DATE),
        Field("year", INT),
        Field("quarter", INT),
        Field("month", INT),
        Field("month_name", TEXT),
        Field("day_of_month", INT),
        Field("day_of_week", INT),
        Field("day_name", TEXT),
        Field("is_weekend", BOOLEAN),
        Field("week_of_year", INT),
    ),
    key=("date_key",),
)

# One row per customer version, with inclusive `valid_from` and `valid_to` dates (SCD type 2).
DIM_CUSTOMER = Table(
    "dimensional",
    "dim_customer",
    (
        *_CUSTOMER_FIELDS,
        Field("valid_from", DATE),
        Field("valid_to", DATE, not_before="valid_from"),
        Field("is_current", BOOLEAN),
        *_AUDIT_FIELDS,
    ),
    key=("source_customer_id", "valid_from"),
    surrogate="customer_id",
    partition=partition_by_id_range("source_customer_id"),
)

# One row per plan, always with its current values (SCD type 1).
DIM_PLAN = Table(
    "dimensional",
    "dim_plan",
    (*_PLAN_FIELDS, *_AUDIT_FIELDS),
    key=("source_plan_id",),
    surrogate="plan_id",
)

_DIMENSION_KEYS = (
    Field("customer_id", BIGINT, references=DIM_CUSTOMER),
    Field("plan_id", BIGINT, references=DIM_PLAN),
    Field("source_customer_id", BIGINT),
    Field("customer_valid_from", DATE),
    Field("source_plan_id", BIGINT),
)

# One row per subscription, keyed by CRM id, with the customer version as of its start date.
FACT_SUBSCRIPTION = Table(
    "dimensional",
    "fact_subscription",
    (
        Field("sub_id", BIGINT),
        *_DIMENSION_KEYS,
        Field("start_date_key", INT, references=DIM_DATE),
        Field("end_date_key", INT, required=False, references=DIM_DATE),
        Field("amount", PRICE),
        Field("subscription_duration_days", INT, required=False),
        Field("is_active", BOOLEAN),
        Field("total_successful_payments", INT),
        Field("total_failed_payments", INT),
        Field("total_refunded_payments", INT),
        Field("sum_successful_payments", PRICE),
    ),
    key=("sub_id",),
    partition=partition_by_id_range("sub_id"),
)

# One row per payment, keyed by CRM id, with its subscription's dimension keys.
FACT_TRANSACTION = Table(
    "dimensional",
    "fact_transaction",
    (
        Field("tx_id", BIGINT),
        Field("sub_id", BIGINT),
        *_DIMENSION_KEYS,
        Field("date_key", INT, references=DIM_DATE),
        Field("amount", PAYMENT_AMOUNT),
        Field("is_success", BOOLEAN),
        Field("is_failed", BOOLEAN),
        Field("is_refunded", BOOLEAN),
        *_AUDIT_FIELDS,
    ),
    key=("tx_id",),
    partition=partition_by_id_range("tx_id"),
)

# One row per month, plan category and country with at least one active subscription.
SALES_MART = Table(
    "mart",
    "dm_sales_performance",
    (
        Field("calendar_month", TEXT),
        Field("plan_category", TEXT),
        Field("country", TEXT),
        Field("active_subscriptions", BIGINT),
        Field("new_subscriptions", BIGINT),
        Field("churned_subscriptions", BIGINT),
        Field("total_contract_value", DecimalType(22, 2)),
        Field("total_collected", DecimalType(30, 2)),
    ),
    key=("calendar_month", "plan_category", "country"),
)

CLEAN_TABLES = (CLEAN_CUSTOMERS, CLEAN_PLANS, CLEAN_SUBSCRIPTIONS, CLEAN_TRANSACTIONS)
STAR_TABLES = (DIM_DATE, DIM_PLAN, DIM_CUSTOMER, FACT_SUBSCRIPTION, FACT_TRANSACTION)
LOADED_TABLES = (*CLEAN_TABLES, *STAR_TABLES, DQ_LOG, SALES_MART)
