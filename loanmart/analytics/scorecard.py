"""Scorecard analysis of how features at origination predict default, based on labeled features."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    regexp_replace,
    split,
    translate,
    trim,
    try_divide,
    when,
)

from loanmart.functions.encoding import ordinal_decode
from loanmart.operators.customers import CREDIT_MIX_LEVELS, SPENDING_LEVELS
from loanmart.operators.feature_values import (
    unpivot_features,
    fill_missing_features,
    with_feature_names,
)
from loanmart.operators.ranking import with_running_totals

AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 100))


def bad_rate_cube(labeled_features: DataFrame) -> DataFrame:
    """Compute bad rates by age band, credit mix and spending level, with subtotals as ``all``."""
    age_bands = (
        when(col("age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    )
    segments = {
        "age_band": coalesce(*age_bands, lit("unknown")),
        "credit_mix": ordinal_decode(col("credit_mix_scale"), CREDIT_MIX_LEVELS),
        "spending": ordinal_decode(col("spending_scale"), SPENDING_LEVELS),
    }
    # The cube expands each row eightfold, so pre-aggregate the loans to the finest grain first.
    segment_counts = (
        labeled_features.withColumns(segments)
        .groupBy(*segments)
        .agg(*_loan_count_aggs())
    )
    return (
        segment_counts.cube(*segments)
        .agg(*_bad_rate_aggs())
        .fillna("all", list(segments))
    )


def bad_rate_by_listed_loan(
    labeled_features: DataFrame, financials: DataFrame
) -> DataFrame:
    """Compute bad rates by the other loan types listed on each loan's source financial record.

    A loan is counted once per listed type, or under null if none was listed.
    """
    join_keys = ["customer_id", "feature_date"]
    ascii_lowered = translate(
        "type_of_loan", string.ascii_uppercase, string.ascii_lowercase
    )
    items = split(ascii_lowered, ",")
    loan_types = (
        financials.withColumnRenamed("snapshot_date", "feature_date")
        .select(*join_keys, explode(items).alias("item"))
        .select(
            *join_keys,
            trim(regexp_replace(trim("item"), r"\Aand ", "")).alias("loan_type"),
        )
        .filter(col("loan_type") != "")
        .distinct()
    )
    loan_counts = labeled_features.groupBy(*join_keys).agg(*_loan_count_aggs())
    return (
        loan_counts.join(loan_types, join_keys, "left")
        .groupBy("loan_type")
        .agg(*_bad_rate_aggs())
    )


def weight_of_evidence(labeled_features: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the weight of evidence per quantile bin and the information value per feature.

    Tied values share a bin, and nulls are assigned to bin -1.
    """
    value = col("value")
    feature_window = Window.partitionBy("feature_no")
    non_null_count = when(value.isNotNull(), col("good") + col("bad")).otherwise(0)
    counts = _count_outcomes(
        unpivot_features(labeled_features, "label"), "feature_no", "value"
    )
    counts = counts.withColumn("present", non_null_count)
    ranked = with_running_totals(counts, ["feature_no"], ["value"], ["present"])
    # Cut point k is below a value if and only if at least k / num_bins of all values precede it.
    cuts_below = when(
        value.isNotNull(), expr(f"present_before * {num_bins} DIV present_total")
    )
    binned = ranked.groupBy("feature_no", cuts_below.alias("cuts_below")).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum("good").alias("good_loans"),
        F.sum("bad").alias("bad_loans"),
    )

    def smoothed_share(count_col: str) -> Column:
        return try_divide(col(count_col) + 0.5, F.sum(count_col).over(feature_window))

    good_share = col("good_share")
    bad_share = col("bad_share")
    shares = {
        "good_share": smoothed_share("good_loans"),
        "bad_share": smoothed_share("bad_loans"),
    }
    bin_no = F.count("cuts_below").over(feature_window.orderBy("cuts_below")) - 1
    woe_table = binned.withColumns(shares).select(
        "feature_no",
        bin_no.cast("int").alias("bin_no"),
        "min_value",
        "max_value",
        "good_loans",
        "bad_loans",
        log(good_share / bad_share).alias("woe"),
        F.sum((good_share - bad_share) * log(good_share / bad_share))
        .over(feature_window)
        .alias("information_value"),
    )
    return with_feature_names(woe_table)


def feature_auc_ks(labeled_features: DataFrame) -> DataFrame:
    """Compute each feature's exact AUC and Kolmogorov-Smirnov statistic over its non-null values."""
    metrics = compute_auc_ks(
        unpivot_features(labeled_features, "label"), ["feature_no"], "value"
    )
    return with_feature_names(
        fill_missing_features(metrics).fillna(0, ["good_loans", "bad_loans"])
    )


def compute_auc_ks(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the exact ``auc`` and ``ks`` of a score against ``label`` for each group.

    Both are derived from cumulative counts over the distinct scores, with no pairwise comparison.
    """
    counts = _count_outcomes(
        df.filter(col(score_col).isNotNull()), *group_cols, score_col
    )
    ranked = with_running_totals(counts, group_cols, [score_col], ["good", "bad"])

    def share_of_total(count: Column, outcome: str) -> Column:
        return try_divide(count, f"{outcome}_total")

    good = col("good")
    bad = col("bad")
    good_before = col("good_before")
    cdf_diff = share_of_total(col("bad_before") + bad, "bad") - share_of_total(
        good_before + good, "good"
    )
    return ranked.groupBy(*group_cols).agg(
        F.sum(good).alias("good_loans"),
        F.sum(bad).alias("bad_loans"),
        F.sum(
            share_of_total(bad, "bad") * share_of_total(good_before + good / 2, "good")
        ).alias("auc"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )


def _count_outcomes(df: DataFrame, *group_cols: str) -> DataFrame:
    label = col("label")
    return df.groupBy(*group_cols).agg(
        F.sum(1 - label).alias("good"), F.sum(label).alias("bad")
    )


def _loan_count_aggs() -> list[Column]:
    return [F.count("*").alias("loans"), F.sum("label").alias("bad_loans")]


def _bad_rate_aggs() -> list[Column]:
    loan_count = F.sum("loans")
    bad_count = F.sum("bad_loans")
    return [
        loan_count.alias("loans"),
        bad_count.alias("bad_loans"),
        (bad_count / loan_count).alias("bad_rate"),
    ]
