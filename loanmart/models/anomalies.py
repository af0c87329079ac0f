"""Detect records whose values are individually plausible but inconsistent with each other.

Two correlated features are usually close after standardization: with correlation ``r``, their
difference has a standard deviation of ``sqrt(2 * (1 - |r|))``. A record's anomaly score is its
largest pairwise difference in those units, so a modest salary is anomalous only alongside a very
high income. Pairwise scoring identifies the two values to review and skips missing values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    transform,
    try_divide,
    when,
)

from loanmart.analytics.correlation import pairwise_correlations
from loanmart.analytics.distributions import outlier_fences
from loanmart.functions.arrays import as_array
from loanmart.models.standardize import Standardizer
from loanmart.operators.customers import FINANCIAL_RULES
from loanmart.operators.feature_values import feature_names_array, unpivot_features
from loanmart.operators.ranking import exact_quantiles
from loanmart.runtime import run_concurrently
from loanmart.schemas import CUSTOMER_KEY, FEATURES, FINANCIAL_NUMERIC_COLUMNS

# Compare reported quantities only: encoded and ratio features would be redundant.
COMPARED_FEATURES = ["age", *FINANCIAL_NUMERIC_COLUMNS, "credit_history_months"]
# Cleaning maps missing, placeholder or negative values of these to 0, so a 0 may be imputed.
_IMPUTABLE_FEATURES = ["credit_history_months"] + [
    name
    for name, rule in FINANCIAL_RULES.items()
    if rule.zero_filled or rule.clamped or rule.underscores_become == "0"
]

# Keeps the standard deviation of the difference above rounding noise for near-identical features.
_MAX_CORRELATION = 0.999
_FEATURE_INDEX = {name: i for i, name in enumerate(FEATURES)}


def anomaly_scores(
    dated_features: DataFrame,
    min_correlation: float = 0.3,
    review_threshold: float = 4.0,
) -> DataFrame:
    """Score each record and report its most inconsistent pair of features.

    The score is 0 if no correlated pair has two plausible values. A credit history longer than the
    customer's age is impossible, so it is always flagged for review regardless of correlation.
    """
    plausible = nullify_implausible_values(dated_features)
    scaled = plausible.withColumn(
        "scaled", Standardizer.fit(plausible).values(unknown=None)
    )
    pairs = _correlated_pairs(scaled, min_correlation)
    z = col("scaled")
    pair_scores = transform(
        pairs, lambda p: F.abs(z[p.a] - p.sign * z[p.b]) / p.usual_gap
    )
    history_to_age_ratio = try_divide("credit_history_months", 12 * (col("age") + 1.0))
    pair_scores = array_append(
        pair_scores,
        when(history_to_age_ratio > 1, review_threshold * history_to_age_ratio),
    )
    pairs = concat(pairs, _pair_array([("age", "credit_history_months", 1.0, 1.0)]))
    score_columns = {
        "anomaly_score": coalesce(array_max("gaps"), lit(0.0)),
        "worst": get(pairs, array_position("gaps", array_max("gaps")).cast("int") - 1),
    }
    scored = scaled.withColumns(
        {"gaps": pair_scores, "values": as_array(FEATURES)}
    ).withColumns(score_columns)
    return scored.select(
        *CUSTOMER_KEY,
        "anomaly_score",
        (col("anomaly_score") >= review_threshold).alias("needs_review"),
        get(feature_names_array(), "worst.a").alias("feature_a"),
        get("values", "worst.a").alias("value_a"),
        get(feature_names_array(), "worst.b").alias("feature_b"),
        get("values", "worst.b").alias("value_b"),
    )


def nullify_implausible_values(
    features: DataFrame, fence_multiplier: float = 1.5
) -> DataFrame:
    """Replace possibly imputed zeros and univariate outliers with null.

    Each tail has its own fence on a log scale, beyond its outer decile by ``fence_multiplier``
    times that decile's distance from the median. Values in the outlier report are also nulled.
    """
    reported = features.withColumns(
        {name: when(col(name) != 0, col(name)) for name in _IMPUTABLE_FEATURES}
    )
    deciles, fences = run_concurrently(
        features.sparkSession,
        lambda: exact_quantiles(
            unpivot_features(reported), ["feature_no"], "value", 10
        ).collect(),
        lambda: outlier_fences(features).collect(),
    )
    names = list(FEATURES)
    is_plausible = dict.fromkeys(FEATURES, lit(True))
    for feature_no, lower, upper in fences:
        is_plausible[names[feature_no]] &= col(names[feature_no]).between(lower, upper)
    for feature_no, cut_points in deciles:
        name, (p10, median, p90) = names[feature_no], map(math.asinh, cut_points[::4])
        if p10 < median:
            is_plausible[name] &= asinh(name) >= p10 - fence_multiplier * (median - p10)
        if median < p90:
            is_plausible[name] &= asinh(name) <= p90 + fence_multiplier * (p90 - median)
    return reported.withColumns(
        {name: when(is_plausible[name], col(name)) for name in COMPARED_FEATURES}
    )


def _correlated_pairs(scaled: DataFrame, min_correlation: float) -> Column:
    """Return a literal array of correlated pairs: feature indices, sign and difference stddev."""
    scaled_features = scaled.select(
        *(col("scaled")[_FEATURE_INDEX[name]].alias(name) for name in COMPARED_FEATURES)
    )
    correlations = pairwise_correlations(scaled_features, COMPARED_FEATURES)
    correlated = correlations.filter(F.abs("correlation") >= min_correlation)
    return _pair_array(
        (a, b, math.copysign(1, r), math.sqrt(2 * (1 - min(abs(r), _MAX_CORRELATION))))
        for a, b, _, r in sorted(correlated.collect())
    )


def _pair_array(pairs: Iterable[tuple[str, str, float, float]]) -> Column:
    struct_literals = (
        f"({_FEATURE_INDEX[a]}, {_FEATURE_INDEX[b]}, {sign}D, {stddev}D)"
        for a, b, sign, stddev in pairs
    )
    fields = "a: int, b: int, sign: double, usual_gap: double"
    return expr(f"array({', '.join(struct_literals)})").cast(f"array<struct<{fields}>>")
