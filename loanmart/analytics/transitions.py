"""Month-to-month transitions between delinquency states, and Markov chain forecasts from them.

Counting transitions is the expensive step. The rest is arithmetic on matrices of at most 7x7,
each stored in a single array column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from loanmart.functions.arrays import array_sum
from loanmart.functions.delinquency import DPD_BUCKETS, dpd_bucket
from loanmart.operators.loans import next_month_value


def monthly_roll_rates(loan_months: DataFrame) -> DataFrame:
    """Return the monthly loan count, balance and roll rate of each bucket-to-bucket transition."""
    transitions = (
        _with_bucket_transitions(loan_months)
        .filter(col("to_bucket").isNotNull())
        .withColumn("snapshot_date", add_months("snapshot_date", 1))
        .groupBy("snapshot_date", "from_bucket", "to_bucket")
        .agg(count("*").alias("loans"), F.sum("balance").alias("from_balance"))
    )
    from_bucket_total = F.sum("loans").over(
        Window.partitionBy("snapshot_date", "from_bucket")
    )
    return transitions.withColumn("roll_rate", col("loans") / from_bucket_total)


def bucket_forecast(loan_months: DataFrame, horizon_months: int = 6) -> DataFrame:
    """Project the latest month's loan counts per bucket using roll rates pooled over all months."""
    transition_counts = (
        _with_bucket_transitions(loan_months)
        .groupBy("snapshot_date", "from_bucket", "to_bucket")
        .count()
    )
    # Small enough to collect into one row: at most 42 entries per month.
    collected_counts = transition_counts.agg(
        collect_list(struct(*transition_counts.columns)).alias("cells"),
        F.max("snapshot_date").alias("latest"),
    )
    buckets = lit(list(DPD_BUCKETS))

    def count_transitions_from(src: Column) -> Column:
        return transform(
            buckets,
            lambda dst: _count_transitions(
                lambda c: (c.from_bucket == src) & (c.to_bucket == dst)
            ),
        )

    def count_latest_loans(bucket: Column) -> Column:
        return _count_transitions(
            lambda c: (c.from_bucket == bucket) & (c.snapshot_date == col("latest"))
        )

    def advance_one_month(distribution: Column) -> Column:
        def sum_inflows(_: Column, dst: Column) -> Column:
            return array_sum(
                zip_with(
                    distribution,
                    "chances",
                    lambda loan_count, row: loan_count * row[dst],
                )
            )

        return transform(distribution, sum_inflows)

    transition_probs = transform(
        "moves", lambda row, row_index: _normalize_weights(row, otherwise_at=row_index)
    )
    projections = aggregate(
        array_repeat(lit(0), horizon_months),
        array(transform(buckets, count_latest_loans)),
        lambda acc, _: array_append(acc, advance_one_month(element_at(acc, -1))),
    )
    return (
        collected_counts.withColumn("moves", transform(buckets, count_transitions_from))
        .withColumn("chances", transition_probs)
        .select(posexplode(projections).alias("months_ahead", "mix"))
        .select(
            "*",
            inline(arrays_zip(buckets, "mix")).alias("dpd_bucket", "expected_loans"),
        )
        .drop("mix")
    )


def default_probability_by_depth(
    loan_months: DataFrame, default_depth: int = 6
) -> DataFrame:
    """Compute the probability of reaching ``default_depth`` before cure, by term and arrears depth.

    Depth is the number of missed installments. The absorption probabilities are solved exactly by
    state elimination: each intermediate depth is removed in turn and its incoming transitions are
    redistributed to its successors. No step subtracts, so an unreachable default gives exactly 0.
    """
    depth = least(greatest("installments_missed", lit(0)), lit(default_depth))
    transition_counts = (
        loan_months.withColumn("depth", when(col("dpd").isNotNull(), depth))
        .withColumn("next_depth", next_month_value("depth"))
        .filter(
            col("depth").between(1, default_depth - 1) & col("next_depth").isNotNull()
        )
        .groupBy("tenure", "depth", "next_depth")
        .count()
    )
    # Small enough to collect: fewer than default_depth ** 2 entries per term.
    counts_by_tenure = transition_counts.groupBy("tenure").agg(
        collect_list(struct(*transition_counts.columns)).alias("cells")
    )
    depths = lit(list(range(default_depth + 1)))

    def count_transitions_from(src: Column) -> Column:
        return transform(
            depths,
            lambda dst: _count_transitions(
                lambda c: (c.depth == src) & (c.next_depth == dst)
            ),
        )

    absorption_probs = aggregate(
        F.slice(depths, 2, default_depth - 1), col("matrix"), _eliminate_state
    )
    return (
        counts_by_tenure.withColumn("matrix", transform(depths, count_transitions_from))
        .withColumn("outcomes", absorption_probs)
        .select("*", posexplode(transform("matrix", array_sum)).alias("depth", "moves"))
        .filter(col("moves") > 0)
        .select(
            "tenure",
            "depth",
            col("moves").cast("long"),
            col("outcomes")[col("depth")][default_depth].alias("default_chance"),
        )
    )


def _with_bucket_transitions(loan_months: DataFrame) -> DataFrame:
    bucketed = loan_months.withColumn("from_bucket", dpd_bucket(col("dpd")))
    return bucketed.withColumn("to_bucket", next_month_value("from_bucket"))


def _eliminate_state(matrix: Column, state: Column) -> Column:
    """Set the state's row to its exit probabilities and redistribute incoming transitions by them.

    A state with no exits is absorbing and never defaults, so it is treated as moving to depth 0.
    """

    def mask_state(row: Column) -> Column:
        return transform(
            row, lambda weight, dst: when(dst == state, 0.0).otherwise(weight)
        )

    exit_probs = _normalize_weights(mask_state(matrix[state]), otherwise_at=lit(0))

    def redistribute_row(row: Column, src: Column) -> Column:
        updated_row = zip_with(
            mask_state(row), exit_probs, lambda weight, prob: weight + row[state] * prob
        )
        return when(src == state, exit_probs).otherwise(updated_row)

    return transform(matrix, redistribute_row)


def _normalize_weights(weights: Column, otherwise_at: Column) -> Column:
    """Normalize weights to sum to 1; if all are 0, put all the mass at index ``otherwise_at``."""

    def normalize(weight: Column, index: Column) -> Column:
        fallback = (index == otherwise_at).cast("double")
        return coalesce(try_divide(weight, array_sum(weights)), fallback)

    return transform(weights, normalize)


def _count_transitions(predicate: Callable[[Column], Column]) -> Column:
    return array_sum(F.filter("cells", predicate)["count"])
