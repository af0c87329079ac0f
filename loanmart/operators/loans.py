"""Transform raw ledger rows into silver loan rows and deduplicate them by loan and month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, struct, when

from loanmart.functions import delinquency
from loanmart.functions.cleaning import zero_fill
from loanmart.functions.dates import is_month_after, month_index
from loanmart.operators.casting import enforce_schema
from loanmart.operators.dedupe import greatest_per_key
from loanmart.operators.snapshots import filter_by_snapshot_dates
from loanmart.runtime import built_once
from loanmart.schemas import LEDGER, LOAN_MONTH_KEY, SILVER_LOANS
from loanmart.settings import MonthRange

# Deduplication keeps the greatest row per loan and month by these columns. The highest overdue
# amount comes first as the conservative choice; the other columns break ties deterministically.
DEDUP_ORDER = [
    "overdue_amt",
    "customer_id",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "balance",
]
LEDGER_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in LEDGER.items() if dtype in ("int", "float")
}


def cast_ledger(ledger: DataFrame) -> DataFrame:
    """Cast ledger rows to their schema without dropping rows or filling nulls."""
    return enforce_schema(ledger, LEDGER)


def with_delinquency(loans: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd`` to typed rows."""
    for step in _delinquency_steps():
        loans = loans.withColumns(step)
    return loans


def to_silver_loans(ledger: DataFrame, dates: Sequence[date] | MonthRange) -> DataFrame:
    """Filter raw rows to ``dates``, cast them, zero-fill numeric nulls and add delinquency columns.

    Rows are processed independently, so this needs no shuffle and supports batch and streaming.
    """
    typed = cast_ledger(filter_by_snapshot_dates(ledger, dates))
    return with_delinquency(typed.withColumns(_zero_filled_columns()))


def to_loan_months(loans: DataFrame) -> DataFrame:
    """Deduplicate silver rows by loan and month using ``DEDUP_ORDER``, dropping null loan IDs."""
    valid_loans = loans.filter(col("loan_id").isNotNull())
    return greatest_per_key(valid_loans, LOAN_MONTH_KEY, DEDUP_ORDER)


def get_loan_months_at_mob(loans: DataFrame, mob: int) -> DataFrame:
    """Return the rows of ``to_loan_months`` at the given month on book."""
    return to_loan_months(loans).filter(col("mob") == mob)


def loan_months_with_conflicts(loans: DataFrame) -> DataFrame:
    """Deduplicate like ``to_loan_months``, adding ``source_rows`` and a ``has_conflict`` flag."""
    row_struct = struct(*DEDUP_ORDER)
    deduped = (
        loans.filter(col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.max(row_struct).alias("kept"),
            count("*").alias("source_rows"),
            (F.min(row_struct) != F.max(row_struct)).alias("has_conflict"),
        )
        .select("*", "kept.*")
    )
    return with_delinquency(deduped).select(
        *SILVER_LOANS, "source_rows", "has_conflict"
    )


def loan_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by snapshot date.

    Intended for the output of ``to_loan_months``, where each loan has at most one row per date.
    """
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def loan_cumulative_window() -> WindowSpec:
    """Return ``loan_window`` with a frame from the first row through the current row."""
    return loan_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def loan_month_range_window(start_offset: int | None, end_offset: int) -> WindowSpec:
    """Return a per-loan range window between two calendar-month offsets from the current row.

    A ``start_offset`` of None means unbounded preceding. Missing months do not widen the frame.
    Requires the ``month_no`` column added by ``with_month_no``.
    """
    start = Window.unboundedPreceding if start_offset is None else start_offset
    return (
        Window.partitionBy("loan_id")
        .orderBy("month_no")
        .rangeBetween(start, end_offset)
    )


def with_month_no(loan_months: DataFrame) -> DataFrame:
    """Add a calendar month index, so that all ``loan_month_range_window`` frames share one sort."""
    return loan_months.withColumn("month_no", month_index("snapshot_date"))


def next_month_value(value: Column | str) -> Column:
    """Return the loan's value exactly one calendar month later, or null if that row is missing."""
    is_consecutive = is_month_after(
        lead("snapshot_date").over(loan_window()), "snapshot_date"
    )
    return when(is_consecutive, lead(value).over(loan_window()))


@built_once
def _zero_filled_columns() -> dict[str, Column]:
    return {
        name: zero_fill(col(name), dtype)
        for name, dtype in LEDGER_NUMERIC_COLUMNS.items()
    }


@built_once
def _delinquency_steps() -> tuple[dict[str, Column], ...]:
    overdue = col("overdue_amt")
    snapshot = col("snapshot_date")
    missed = delinquency.installments_missed(overdue, col("due_amt"))
    first_missed = delinquency.first_missed_date(snapshot, col("installments_missed"))
    return (
        {"mob": col("installment_num"), "installments_missed": missed},
        {"first_missed_date": first_missed},
        {"dpd": delinquency.days_past_due(overdue, snapshot, col("first_missed_date"))},
    )
