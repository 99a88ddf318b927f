"""Column expressions for monetary amounts, payment statuses and billing cycles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import whole_months_between
from tallyhouse.model.policy import FAILED, REFUNDED, SUCCESS


def money(total: ColumnOrName, digits: int = 22) -> Column:
    """Cast a total to a decimal with precision `digits` and scale 2, replacing null with 0."""
    return F.zeroifnull(total).cast(DecimalType(digits, 2))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Decimal division would round too early."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_success() -> Column:
    return F.col("status") == SUCCESS


def is_failure() -> Column:
    return F.col("status") == FAILED


def is_refund() -> Column:
    return F.col("status") == REFUNDED


def is_charge() -> Column:
    """Return whether a payment is a charge attempt, either successful or failed."""
    return F.col("status").isin(SUCCESS, FAILED)


def monthly_revenue() -> Column:
    """Return a subscription's price per cycle divided by the cycle length in months, rounded half up to cents."""
    return F.round(F.col("amount") / F.col("billing_cycle_months"), 2)


def billing_period(day: ColumnOrName) -> Column:
    """Return the zero-based index of the subscription's billing period that contains `day`."""
    return F.floor(
        whole_months_between("start_date", day) / F.col("billing_cycle_months")
    ).cast("int")


def period_start(period: Column) -> Column:
    """Return the first day of a billing period, offset from the subscription's start to avoid month-end drift."""
    return F.add_months("start_date", period * F.col("billing_cycle_months"))
