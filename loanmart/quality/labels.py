"""Data quality checks for label completeness, stability and predictive power."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from loanmart.functions.dates import is_in_dates
from loanmart.operators.labels import to_labels
from loanmart.operators.loans import to_silver_loans
from loanmart.operators.snapshots import collect_distinct_dates
from loanmart.schemas import LOAN_MONTH_KEY
from loanmart.settings import (
    BAD_DPD,
    CANDIDATE_LABELS,
    DEFAULT_LABEL,
    FINAL_INSTALLMENT,
    LabelDefinition,
)

FINAL_OUTCOME = LabelDefinition(BAD_DPD, FINAL_INSTALLMENT)


def compute_label_totals(labels_df: DataFrame) -> DataFrame:
    """Return one row with the label and distinct customer counts, treating null as one customer."""
    customer_counts_df = labels_df.groupBy("customer_id").count()
    return customer_counts_df.agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("*").alias("distinct_customers"),
    )


def find_label_changes(
    labels_df: DataFrame,
    restated_ledger_df: DataFrame,
    dates: Sequence[date],
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Return the labels that loading a restated extract would add, remove or flip.

    Only months present in the extract can change, so only their labels are read.
    """
    restated_df = to_silver_loans(restated_ledger_df, dates)
    old_labels_df = labels_df.filter(
        is_in_dates("snapshot_date", collect_distinct_dates(restated_df))
    )
    combined_df = old_labels_df.withColumnRenamed("label", "old_label").unionByName(
        to_labels(restated_df, definition).withColumnRenamed("label", "new_label"),
        allowMissingColumns=True,
    )
    old_label = col("old_label")
    new_label = col("new_label")
    change_kind = when(old_label.isNull(), "added").when(new_label.isNull(), "removed")
    return (
        combined_df.filter(col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(F.max(old_label).alias("old_label"), F.max(new_label).alias("new_label"))
        .filter(~old_label.eqNullSafe(new_label))
        .withColumn("change_kind", change_kind.otherwise("flipped"))
    )


def find_unlabeled_loans(
    loans_df: DataFrame, first_month: date, as_of: date, mob: int = DEFAULT_LABEL.mob
) -> DataFrame:
    """Return loans with no silver row at the label's month on book by ``as_of``, with a reason.

    A loan's ``label_month`` is ``mob`` months after its latest reported start date. ``reason`` is
    evaluated independently for each loan and is the first match among:

    - ``ended_early``: the term is shorter than ``mob``, or the last row precedes the label month
      and shows the loan paid off. These loans are mostly good, so their absence biases the labels.
    - ``start_unknown``: no row has a valid start date.
    - ``seen_too_late``: the label month is before ``first_month``.
    - ``too_young``: the label month starts on or after ``as_of``.
    - ``month_missing``: the expected row is missing from the extract.
    """
    snapshot_date = col("snapshot_date")
    tenure = col("tenure")
    # A zero balance may be imputed, so a payoff also requires paying over 1.5 installments.
    is_paid_off = expr(
        "balance <= 0 AND overdue_amt <= 0 AND paid_amt * tenure > 1.5 * loan_amt"
    )

    def latest_non_null(value: Column) -> Column:
        return F.max(
            when(value.isNotNull(), struct(snapshot_date, value.alias("value")))
        )["value"]

    start_month = trunc(latest_non_null(col("loan_start_date")), "month")
    label_month = add_months(start_month, mob)
    last_snapshot_date = F.max(snapshot_date)
    is_short_term = latest_non_null(when(tenure > 0, tenure)) < mob
    ends_before_label_month = coalesce(
        last_snapshot_date < label_month, F.max("mob") < mob
    )
    reason = (
        when(
            is_short_term | ends_before_label_month & latest_non_null(is_paid_off),
            "ended_early",
        )
        .when(label_month.isNull(), "start_unknown")
        .when(label_month < lit(first_month), "seen_too_late")
        .when(label_month >= lit(as_of), "too_young")
        .otherwise("month_missing")
    )
    as_of_df = loans_df.filter(
        col("loan_id").isNotNull() & (snapshot_date <= lit(as_of))
    )
    loan_summary_df = as_of_df.groupBy("loan_id").agg(
        F.min("mob").alias("first_mob"),
        F.max("mob").alias("last_mob"),
        last_snapshot_date.alias("last_snapshot_date"),
        label_month.alias("label_month"),
        reason.alias("reason"),
        bool_or(col("mob") == mob).alias("is_labeled"),
    )
    return loan_summary_df.filter(~col("is_labeled")).drop("is_labeled")


def evaluate_label_definitions(
    loans_df: DataFrame,
    definitions: Sequence[LabelDefinition] = CANDIDATE_LABELS,
    outcome: LabelDefinition = FINAL_OUTCOME,
) -> DataFrame:
    """Compute each definition's precision and recall as a predictor of a loan's final ``outcome``.

    Only loans with rows at both the definition's and the outcome's month on book are included.
    If a loan has several rows for a month, the maximum days past due is used.
    """
    months = sorted({definition.mob for definition in [*definitions, outcome]})
    mob = col("mob")
    dpd = coalesce("dpd", lit(0))
    loan_dpd_df = (
        loans_df.filter(col("loan_id").isNotNull() & mob.isin(months))
        .groupBy("loan_id")
        .agg(
            *(F.max(when(mob == month, dpd)).alias(f"dpd_{month}") for month in months)
        )
    )

    def is_bad_loan(definition: LabelDefinition) -> Column:
        return col(f"dpd_{definition.mob}") >= definition.dpd

    early_labels = (struct(lit(d.name), is_bad_loan(d)) for d in definitions)
    predictions_df = loan_dpd_df.select(
        inline(array(*early_labels)).alias("label_def", "early"),
        is_bad_loan(outcome).alias("final"),
    )
    return (
        predictions_df.dropna()
        .groupBy("label_def")
        .agg(
            count("*").alias("loans"),
            count_if("early").alias("labeled_bad"),
            count_if("final").alias("finally_bad"),
            count_if(col("early") & col("final")).alias("caught"),
        )
        .withColumn("label_precision", try_divide("caught", "labeled_bad"))
        .withColumn("label_recall", try_divide("caught", "finally_bad"))
    )
