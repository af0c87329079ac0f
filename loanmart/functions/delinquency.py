"""Delinquency metrics derived from a single ledger row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    datediff,
    lit,
    try_divide,
    when,
)

from loanmart.functions.dates import month_index
from loanmart.settings import BAD_DPD

DPD_BUCKETS = ("current", "1-29", "30-59", "60-89", "90+", "unknown")


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the overdue amount as a number of installments, rounded up.

    Prepayment gives a negative count. Returns 0 if nothing is due or the count overflows an int.
    """
    return coalesce(
        ceil(try_divide(overdue_amount, due_amount)).try_cast("int"), lit(0)
    )


def first_missed_date(snapshot_date: Column, missed_count: Column) -> Column:
    """Subtract one month per missed installment; null if none or if the result precedes year 1."""
    in_range = missed_count.between(1, month_index(snapshot_date))
    return when(in_range, add_months(snapshot_date, -missed_count))


def days_past_due(
    overdue_amount: Column, snapshot_date: Column, first_missed: Column
) -> Column:
    """Return days since ``first_missed``: 0 if not overdue, null if overdue with no known date."""
    return when(overdue_amount > 0, datediff(snapshot_date, first_missed)).otherwise(0)


def is_bad(threshold: int = BAD_DPD, dpd_col: str = "dpd") -> Column:
    """Check whether ``dpd_col`` is at or above the threshold; false for null."""
    return coalesce(col(dpd_col) >= threshold, lit(False))


def default_flag(threshold: int = BAD_DPD, dpd_col: str = "dpd") -> Column:
    """Return ``is_bad`` as a 0/1 flag."""
    return is_bad(threshold, dpd_col).cast("int")


def dpd_bucket(dpd: Column) -> Column:
    """Map days past due to one of ``DPD_BUCKETS``."""
    return (
        when(dpd == 0, "current")
        .when(dpd < 30, "1-29")
        .when(dpd < 60, "30-59")
        .when(dpd < 90, "60-89")
        .when(dpd >= 90, "90+")
        .otherwise("unknown")
    )
