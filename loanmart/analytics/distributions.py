"""Exact statistics of each feature's distribution.

No feature is sorted in a single task: values are first aggregated into counts, which are then
ranked with ``operators.ranking``. Broadcast tables have only one row per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    trunc,
    try_divide,
    when,
    zip_with,
)

from loanmart.operators.feature_values import (
    unpivot_features,
    fill_missing_features,
    with_feature_names,
)
from loanmart.operators.ranking import (
    exact_quantiles,
    contains_quantile,
    with_running_totals,
)
from loanmart.schemas import CUSTOMER_KEY

# Lower bound on a bin's share, so that an empty bin has a finite logarithm.
_MIN_BIN_SHARE = 0.0001


def profile_features(features: DataFrame) -> DataFrame:
    """Return each feature's null, zero and distinct counts, range, mean, stddev and median."""
    value = col("value")
    row_count = col("count")
    non_null_count = col("present")
    value_counts = unpivot_features(features).groupBy("feature_no", "value").count()
    weighted = value_counts.withColumns(
        {
            "present": when(value.isNotNull(), row_count).otherwise(0),
            "mass": value * row_count,
        }
    )
    ranked = with_running_totals(
        weighted, ["feature_no"], ["value"], ["present", "mass"]
    )

    mean = try_divide("mass_total", "present_total")
    sum_squares = F.sum(row_count * (value - mean) * (value - mean))
    count_aggs = {
        "null_count": F.sum(row_count - non_null_count),
        "value_count": F.sum(non_null_count),
        "zero_count": F.sum(when(value == 0, row_count)),
        "distinct_count": count(value),
    }
    statistics = ranked.groupBy("feature_no").agg(
        *(agg.alias(name) for name, agg in count_aggs.items()),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(sum_squares, F.sum(non_null_count) - 1)).alias("stddev_value"),
        F.max(when(contains_quantile("present", 1, 2), value)).alias("median_value"),
    )
    return with_feature_names(
        fill_missing_features(statistics).fillna(0, list(count_aggs))
    )


def outlier_fences(features: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return Tukey fences, ``iqr_multiplier`` IQRs beyond the quartiles, where IQR is nonzero."""
    q1, q3 = col("cuts")[0], col("cuts")[2]
    return (
        exact_quantiles(unpivot_features(features), ["feature_no"], "value", parts=4)
        .filter(q1 != q3)
        .select(
            "feature_no",
            (q1 - iqr_multiplier * (q3 - q1)).alias("lower_fence"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"),
        )
    )


def find_outliers(dated_features: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return the values that fall outside their feature's ``outlier_fences``."""
    values = unpivot_features(dated_features, *CUSTOMER_KEY)
    fences = outlier_fences(dated_features, iqr_multiplier)
    outliers = values.join(broadcast(fences), "feature_no").filter(
        (col("value") < col("lower_fence")) | (col("value") > col("upper_fence"))
    )
    return with_feature_names(outliers).select(
        *CUSTOMER_KEY,
        "feature",
        col("value").alias("feature_value"),
        "lower_fence",
        "upper_fence",
    )


def quarterly_drift(
    dated_features: DataFrame, baseline_year: int = 2023, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) per quarter after a baseline year."""
    year = F.year("snapshot_date")
    baseline = unpivot_features(dated_features.filter(year == baseline_year))
    bin_edges = exact_quantiles(baseline, ["feature_no"], "value", parts=num_bins)

    # Baseline rows have a null quarter. Duplicate bin edges only add empty bins.
    quarter = when(year > baseline_year, trunc("snapshot_date", "quarter"))
    above_edge_flags = (col("value") > col("cuts")[k] for k in range(num_bins - 1))
    bin_index = sum(when(is_above, 1).otherwise(0) for is_above in above_edge_flags)
    binned = (
        unpivot_features(
            dated_features.filter(year >= baseline_year), quarter.alias("quarter_start")
        )
        .join(broadcast(bin_edges), "feature_no", "left")
        .withColumn("bin", when(col("value").isNull(), num_bins).otherwise(bin_index))
    )
    bin_shares = (
        greatest(count_if(col("bin") == bin_no) / count("*"), lit(_MIN_BIN_SHARE))
        for bin_no in range(num_bins + 1)
    )
    histograms = binned.groupBy("feature_no", "quarter_start").agg(
        count("*").alias("records"), array(*bin_shares).alias("actual")
    )

    def psi_term(actual: Column, expected: Column) -> Column:
        return (actual - expected) * log(actual / expected)

    is_baseline = col("quarter_start").isNull()
    expected = F.max(when(is_baseline, col("actual"))).over(
        Window.partitionBy("feature_no")
    )
    psi = aggregate(
        zip_with("actual", "expected", psi_term), lit(0.0), lambda acc, x: acc + x
    )
    return with_feature_names(
        histograms.withColumn("expected", expected)
        .filter(~is_baseline)
        .select("feature_no", "quarter_start", "records", psi.alias("psi"))
    )
