"""Customer-level aggregations of loan data.

A pooled dealer account can hold a large share of all loans. To avoid skew, loans are always
aggregated to one row per customer and month before any sort or join by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    when,
)

from loanmart.functions.dates import is_month_after
from loanmart.functions.delinquency import is_bad
from loanmart.operators.asof import as_of_join
from loanmart.operators.components import connected_components
from loanmart.operators.loans import loan_window
from loanmart.operators.skew import with_group_totals
from loanmart.runtime import materialize
from loanmart.schemas import CUSTOMER_KEY
from loanmart.settings import BAD_DPD

_NATIONAL_ID_PATTERN = r"\A\d{3}-\d{2}-\d{6}\z"


def monthly_exposure(loan_months: DataFrame, dpd: int = BAD_DPD) -> DataFrame:
    """Return loan counts, balance, arrears, worst DPD and balance change per customer and month."""
    exposure = (
        loan_months.filter(col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("*").alias("loans"),
            count_if(is_bad(dpd)).alias("bad_loans"),
            F.sum("balance").alias("total_balance"),
            F.sum(greatest("overdue_amt", lit(0.0))).alias("total_arrears"),
            F.max("dpd").alias("worst_dpd"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    is_consecutive = is_month_after(
        "snapshot_date", lag("snapshot_date").over(customer_window)
    )
    balance_change = col("total_balance") - lag("total_balance").over(customer_window)
    return exposure.withColumn("balance_change", when(is_consecutive, balance_change))


def top_customers_by_arrears(loan_months: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` customers by arrears, with their share of the monthly total."""
    arrears = (
        loan_months.filter((col("overdue_amt") > 0) & col("customer_id").isNotNull())
        .groupBy("snapshot_date", "customer_id")
        .agg(
            count("*").alias("overdue_loans"),
            F.sum("overdue_amt").alias("total_arrears"),
        )
    )
    arrears = materialize(arrears)
    # Aggregate the monthly total separately: computing it in the ranking window would disable
    # Spark's per-partition top-N pushdown and send a whole month to a single task.
    monthly_totals = arrears.groupBy("snapshot_date").agg(
        F.sum("total_arrears").alias("month_arrears")
    )
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc("total_arrears"), "customer_id"
    )
    return (
        arrears.withColumn("arrears_rank", row_number().over(rank_window))
        .filter(col("arrears_rank") <= top_n)
        .join(monthly_totals, "snapshot_date")
        .select(
            "snapshot_date",
            "arrears_rank",
            "customer_id",
            "overdue_loans",
            "total_arrears",
            (col("total_arrears") / col("month_arrears")).alias("arrears_share"),
        )
    )


def history_at_origination(loan_months: DataFrame, dpd: int = BAD_DPD) -> DataFrame:
    """Return, for each loan, the customer's loan performance before its origination.

    Avoids a self-join on loans. Each loan emits an event for the months in which it first appeared,
    was bad or changed its days past due. Running totals of those events give the customer's history
    at any date, which is attached to each loan with a single as-of join.
    """
    loan_customer_window = Window.partitionBy("loan_id", "customer_id").orderBy(
        "snapshot_date"
    )
    flagged = loan_months.select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        "dpd",
        (row_number().over(loan_window()) == 1).alias("opens_loan"),
        (row_number().over(loan_customer_window) == 1).alias("is_new"),
        (is_bad(dpd) & (count_if(is_bad(dpd)).over(loan_customer_window) == 1)).alias(
            "is_newly_bad"
        ),
        lag("dpd").over(loan_customer_window).alias("previous_dpd"),
    )
    is_event = col("is_new") | is_bad(dpd) | ~col("dpd").eqNullSafe(col("previous_dpd"))
    events = materialize(flagged.filter(is_event).drop("previous_dpd"))

    monthly_events = events.groupBy(*CUSTOMER_KEY).agg(
        count_if("is_new").alias("new_loans"),
        count_if("is_newly_bad").alias("newly_bad_loans"),
        F.max("dpd").alias("dpd"),
    )
    running_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    history = monthly_events.select(
        *CUSTOMER_KEY,
        F.sum("new_loans").over(running_window).alias("prior_loans"),
        F.sum("newly_bad_loans").over(running_window).alias("prior_bad_loans"),
        F.max(when(is_bad(dpd), col("snapshot_date")))
        .over(running_window)
        .alias("last_bad_date"),
        F.max("dpd").over(running_window).alias("worst_prior_dpd"),
    )
    loans = events.filter("opens_loan").select(
        "loan_id", "customer_id", "loan_start_date"
    )
    loans_with_history = as_of_join(
        loans,
        history,
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        strictly_before=True,
    )
    return loans_with_history.drop("snapshot_date").fillna(
        0, ["prior_loans", "prior_bad_loans"]
    )


def linked_customer_groups(attributes: DataFrame, labels: DataFrame) -> DataFrame:
    """Link customers by shared national ID; return each one's group id, size and bad label count."""
    customer_id = col("customer_id")
    customers = attributes.filter(customer_id.isNotNull())
    ssn_holders = (
        customers.filter(col("ssn").rlike(_NATIONAL_ID_PATTERN))
        .select("ssn", customer_id)
        .distinct()
    )
    # Linking each holder of an SSN to its smallest customer id connects them without a self-join.
    edges = (
        with_group_totals(ssn_holders, "ssn", {"first_holder": (F.min, customer_id)})
        .filter(customer_id != col("first_holder"))
        .select(col("first_holder").alias("a"), customer_id.alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")

    bad_labels = labels.groupBy(customer_id).agg(F.sum("label").alias("bad_labels"))
    members = (
        customers.select(customer_id)
        .distinct()
        .join(bad_labels, "customer_id", "left")
        .join(components, "customer_id", "left")
        .select(
            customer_id,
            coalesce("component", customer_id).alias("component"),
            coalesce("bad_labels", lit(0)).alias("bad_labels"),
        )
    )
    group_aggs = {
        "group_id": (F.min, customer_id),
        "group_size": (F.sum, lit(1)),
        "group_bad_labels": (F.sum, col("bad_labels")),
    }
    return with_group_totals(materialize(members), "component", group_aggs).select(
        customer_id, *group_aggs
    )
