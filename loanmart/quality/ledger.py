"""Data quality checks for the loan ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    greatest,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from loanmart.functions.dates import is_month_after, month_index
from loanmart.operators.casting import parsed_column
from loanmart.operators.loans import LEDGER_NUMERIC_COLUMNS, loan_window, cast_ledger
from loanmart.schemas import LEDGER, LOAN_MONTH_KEY


def with_failure_reasons(ledger: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of each raw row's failed rules, comma-separated; empty if valid."""
    parsed = struct(
        *(parsed_column(name, dtype).alias(name) for name, dtype in LEDGER.items())
    )
    typed = col("_typed")

    def any_null(*names: str) -> Column:
        return greatest(*(typed[name].isNull() for name in names))

    months_elapsed = month_index(typed["snapshot_date"]) - month_index(
        typed["loan_start_date"]
    )
    failures = {
        "missing_id": any_null("loan_id", "customer_id"),
        "bad_date": any_null("loan_start_date", "snapshot_date"),
        "bad_number": any_null(*LEDGER_NUMERIC_COLUMNS),
        "mob_mismatch": typed["installment_num"] != months_elapsed,
        "overdue_without_due": (typed["overdue_amt"] > 0) & (typed["due_amt"] <= 0),
    }
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in failures.items())
    )
    return (
        ledger.withColumn("_typed", parsed)
        .withColumn("reasons", reasons)
        .drop("_typed")
    )


def quarantine_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Store raw rows under ``verdict=passed`` or ``verdict=quarantined``, in one pass.

    Returns the quarantined rows with their reasons.
    """
    verdict = when(col("reasons") == "", "passed").otherwise("quarantined")
    validated_df = with_failure_reasons(ledger).withColumn("verdict", verdict)
    writer = validated_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="verdict")
    stored_df = ledger.sparkSession.read.schema(validated_df.schema).parquet(path)
    return stored_df.filter(col("verdict") == "quarantined").drop("verdict")


def reconcile(ledger: DataFrame, silver: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compare source and silver row counts and balances by month and backfill load status."""
    snapshot_date = col("snapshot_date")
    in_range = snapshot_date.between(min(dates), max(dates)) if dates else lit(False)
    load_status = (
        when(snapshot_date.isNull(), "no_date")
        .when(~in_range, "out_of_range")
        .when(dayofmonth(snapshot_date) != 1, "not_month_first")
        .otherwise("loaded")
    )

    def select_metrics(df: DataFrame, prefix: str, status: Column) -> DataFrame:
        return df.select(
            status.alias("fate"),
            trunc(snapshot_date, "month").alias("snapshot_month"),
            lit(1).alias(f"{prefix}_rows"),
            col("balance").alias(f"{prefix}_balance"),
        )

    metrics_df = select_metrics(cast_ledger(ledger), "source", load_status).unionByName(
        select_metrics(silver, "silver", lit("loaded")), allowMissingColumns=True
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in metrics_df.columns[2:]
    )
    return metrics_df.groupBy("fate", "snapshot_month").agg(*totals)


def find_missing_months(loans: DataFrame) -> DataFrame:
    """Return each range of missing months between consecutive snapshots of a loan."""
    months_df = (
        loans.filter(col("loan_id").isNotNull()).select(*LOAN_MONTH_KEY).distinct()
    )
    return (
        months_df.withColumn("previous", lag("snapshot_date").over(loan_window()))
        .select(
            "loan_id",
            add_months("previous", 1).alias("gap_start"),
            add_months("snapshot_date", -1).alias("gap_end"),
            (month_index("snapshot_date") - month_index("previous") - 1).alias(
                "months_missing"
            ),
        )
        .filter(col("months_missing") > 0)
    )


def find_rollforward_breaks(
    loan_months: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Return loan months whose arrears or balance do not roll forward from the prior month."""

    def previous(name: str) -> Column:
        return lag(name).over(loan_window())

    def differs(reported: str, expected: str) -> Column:
        return F.abs(col(reported) - col(expected)) > tolerance

    due, paid = col("due_amt"), col("paid_amt")
    expected_df = loan_months.withColumns(
        {
            "follows": is_month_after("snapshot_date", previous("snapshot_date")),
            "expected_overdue": previous("overdue_amt").cast("double") + due - paid,
            "expected_balance": previous("balance").cast("double") - paid,
        }
    )
    is_break = differs("overdue_amt", "expected_overdue") | differs(
        "balance", "expected_balance"
    )
    return expected_df.filter(col("follows") & is_break).select(
        *LOAN_MONTH_KEY,
        "overdue_amt",
        "expected_overdue",
        "balance",
        "expected_balance",
    )
