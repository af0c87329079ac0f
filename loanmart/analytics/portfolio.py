"""Portfolio-level bad rates and balances. Each report is pre-aggregated before the shuffle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    product,
    trunc,
    try_divide,
    when,
    year,
)

from loanmart.functions.delinquency import default_flag, dpd_bucket, is_bad
from loanmart.settings import BAD_DPD, COMPLETED_BEFORE, FINAL_INSTALLMENT

_AGING_AMOUNTS = {
    "total_balance": "balance",
    "total_overdue": "overdue_amt",
    "total_due": "due_amt",
    "total_paid": "paid_amt",
}


def completed_loans(
    loans: DataFrame, started_before: date = COMPLETED_BEFORE
) -> DataFrame:
    """Filter to loans that started early enough to have reached maturity."""
    return loans.filter(col("loan_start_date") < lit(started_before))


def bad_rate_by_mob(
    loans: DataFrame, dpd: int = BAD_DPD, started_before: date = COMPLETED_BEFORE
) -> DataFrame:
    """Compute the row-level bad rate of completed loans by month on book. Supports streaming."""
    return (
        completed_loans(loans, started_before).groupBy("mob").agg(*_bad_rate_aggs(dpd))
    )


def loans_at_installment(
    loans: DataFrame,
    installment: int = FINAL_INSTALLMENT,
    dpd: int = BAD_DPD,
    started_before: date = COMPLETED_BEFORE,
) -> DataFrame:
    """Return completed loans' rows at the given installment, good and bad, with a ``dpd_flag``."""
    installment_rows = completed_loans(loans, started_before).filter(
        col("installment_num") == installment
    )
    return installment_rows.withColumn("dpd_flag", default_flag(dpd))


def bad_rate_by_vintage(loans: DataFrame, dpd: int = BAD_DPD) -> DataFrame:
    """Compute bad rates per origination month and month on book, by count and by loan amount."""
    bad_balance = F.sum(when(is_bad(dpd), col("balance")).otherwise(0.0))
    bad_balance_rate = try_divide(bad_balance, F.sum("loan_amt"))
    return (
        loans.filter(col("loan_start_date").isNotNull())
        .groupBy(trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(*_bad_rate_aggs(dpd), bad_balance_rate.alias("bad_balance_rate"))
    )


def aging_report(loan_months: DataFrame) -> DataFrame:
    """Aggregate loans, balances and collections by date and DPD bucket, plus an ``all`` bucket."""
    by_bucket = loan_months.groupBy(
        "snapshot_date", dpd_bucket(col("dpd")).alias("bucket")
    ).agg(
        count("*").alias("loans"),
        *(
            F.sum(amount_col).alias(total_col)
            for total_col, amount_col in _AGING_AMOUNTS.items()
        ),
    )
    with_totals = (
        by_bucket.withColumn("dpd_bucket", explode(array("bucket", lit("all"))))
        .repartition("snapshot_date")
        .groupBy("snapshot_date", "dpd_bucket")
        .agg(
            *(
                F.sum(total_col).alias(total_col)
                for total_col in ["loans", *_AGING_AMOUNTS]
            )
        )
    )
    portfolio_balance = F.max(when(col("dpd_bucket") == "all", col("total_balance")))
    portfolio_balance = portfolio_balance.over(Window.partitionBy("snapshot_date"))
    return with_totals.withColumns(
        {
            "collection_rate": try_divide("total_paid", "total_due"),
            "balance_share": try_divide("total_balance", portfolio_balance),
        }
    )


def survival_by_start_year(loan_months: DataFrame, dpd: int = BAD_DPD) -> DataFrame:
    """Compute the Kaplan-Meier probability of no default by start year and month on book.

    A loan exits the risk set at its first default, or is censored at its last observed month on book.
    """
    loan_outcomes = loan_months.groupBy("loan_id").agg(
        year(F.min("loan_start_date")).alias("start_year"),
        F.min(when(is_bad(dpd), col("mob"))).alias("default_mob"),
        F.max("mob").alias("last_mob"),
    )
    exit_counts = (
        loan_outcomes.filter(col("start_year").isNotNull())
        .groupBy("start_year", coalesce("default_mob", "last_mob").alias("mob"))
        .agg(
            count("default_mob").alias("defaulted"),
            count_if(col("default_mob").isNull()).alias("censored"),
        )
    )
    year_window = Window.partitionBy("start_year")
    at_risk = F.sum(col("defaulted") + col("censored")).over(
        year_window.orderBy(desc("mob"))
    )
    survival = product(1 - col("defaulted") / col("at_risk")).over(
        year_window.orderBy("mob")
    )
    return exit_counts.select(
        "start_year", "mob", at_risk.alias("at_risk"), "defaulted", "censored"
    ).withColumn("survival", survival)


def _bad_rate_aggs(dpd: int) -> list[Column]:
    row_count = count("*")
    bad_count = count_if(is_bad(dpd))
    return [
        row_count.alias("loan_rows"),
        bad_count.alias("bad_rows"),
        (bad_count / row_count).alias("bad_rate"),
    ]
