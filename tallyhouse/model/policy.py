"""Accepted business values and calendar bounds."""

from datetime import date, datetime

PLAN_TYPES = ("Monthly", "Annual")
# Ordered by price tier, ascending.
PLAN_CATEGORIES = ("Starter", "Professional", "Enterprise")

SUCCESS = "Success"
FAILED = "Failed"
REFUNDED = "Refunded"
PAYMENT_STATUSES = (SUCCESS, FAILED, REFUNDED)

# An interrupted run stays RUNNING; FAILED is only set manually.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
RUN_STATUSES = (RUNNING, COMPLETED, "FAILED")

# Issue types recorded in the data quality log.
ISSUE_TYPES = (
    "NULL_VALUE",
    "INVALID_CATEGORY",
    "DATE_LOGIC_ERROR_DATES",
    "DATE_LOGIC_ERROR_SIGNUP",
    "DATE_OUT_OF_RANGE",
    "NEGATIVE_NUMBER",
    "DUPLICATE",
    "DERIVED_VALUE_MISMATCH",
    "MISSING_FK",
)

# Business dates outside this range are invalid; the date dimension covers exactly this range.
CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)

# Sentinels for the end date of a current version and the lower watermark of the first run.
OPEN_END_DATE = date(9999, 12, 31)
INITIAL_WATERMARK = datetime(1900, 1, 1)
