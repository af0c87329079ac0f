"""Monitor a deployed default model for score drift and predictive performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    trunc,
    when,
)

from loanmart.analytics.scorecard import compute_auc_ks
from loanmart.functions.delinquency import default_flag
from loanmart.operators.labels import with_features_as_of
from loanmart.operators.ranking import with_running_totals
from loanmart.runtime import run_concurrently
from loanmart.settings import DEFAULT_LABEL, LabelDefinition

MONITORING_START_DATE = date(2024, 7, 1)


def get_loans_at_origination(
    loan_months: DataFrame,
    versions: DataFrame,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Return each loan with its features as of origination and its label, if available.

    Loans whose first row has no start date are dropped.
    """
    is_labeled = col("mob") == definition.mob
    dated_label = struct("snapshot_date", default_flag(definition.dpd).alias("label"))
    loans = loan_months.groupBy("loan_id").agg(
        F.min(struct("snapshot_date", "customer_id", "loan_start_date")).alias("first"),
        F.min(when(is_labeled, dated_label))["label"].alias("label"),
    )
    loans = loans.select(
        "loan_id", "first.customer_id", "first.loan_start_date", "label"
    )
    return with_features_as_of(
        loans.dropna(subset="loan_start_date"), versions, "loan_start_date"
    )


def build_monthly_report(
    scores: DataFrame, monitored_from: date = MONITORING_START_DATE
) -> DataFrame:
    """Report loan counts, mean score, drift and AUC per start month from ``monitored_from`` on.

    ``score_shift`` is the Kolmogorov-Smirnov distance from the scores of all loans started before
    ``monitored_from``, and ``auc`` is computed on the month's labeled loans. Each is null if there
    are no loans to compare.
    """
    start_date = col("loan_start_date")
    month = when(start_date >= lit(monitored_from), trunc(start_date, "month"))
    loans = scores.select(month.alias("start_month"), "score", "label")
    monitored = loans.dropna(subset="start_month")
    totals = monitored.groupBy("start_month").agg(
        count("*").alias("loans"),
        count("label").alias("labeled_loans"),
        count_if(col("label") == 1).alias("bad_loans"),
        avg("score").alias("mean_score"),
    )
    drift, performance = run_concurrently(
        scores.sparkSession,
        lambda: _compute_score_drift(loans),
        lambda: compute_auc_ks(
            monitored.dropna(subset="label"), ["start_month"], "score"
        ),
    )
    with_drift = totals.join(drift, "start_month", "left")
    return with_drift.join(
        performance.select("start_month", "auc"), "start_month", "left"
    )


def _compute_score_drift(loans: DataFrame) -> DataFrame:
    """Compute each month's KS distance from the reference loans (those with null ``start_month``).

    The reference loans are ranked once for all months. The largest difference between the two
    CDFs occurs at, or just below, one of the month's own scores.
    """
    reference_count = when(col("start_month").isNull(), col("count")).otherwise(0)
    # Each score has at most one row per month, so the window partitions stay small.
    counts = (
        loans.groupBy("score", "start_month")
        .count()
        .withColumn("earlier", reference_count)
        .withColumn("earlier_ties", F.sum("earlier").over(Window.partitionBy("score")))
    )
    with_reference_totals = with_running_totals(
        counts, [], ["score", asc_nulls_last("start_month")], ["earlier"]
    )
    monitored = with_reference_totals.dropna(subset="start_month")
    ranked = with_running_totals(monitored, ["start_month"], ["score"], ["count"])

    def cdf_diff_sql(month_expr: str, reference_expr: str) -> str:
        return f"abs(({month_expr}) / count_total - try_divide({reference_expr}, earlier_total))"

    diff_below = cdf_diff_sql("count_before", "earlier_before")
    diff_at = cdf_diff_sql("count_before + count", "earlier_before + earlier_ties")
    return ranked.groupBy("start_month").agg(
        expr(f"max(greatest({diff_below}, {diff_at})) AS score_shift")
    )
