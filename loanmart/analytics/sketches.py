"""Approximate aggregates from fixed-size sketches, using a single pass and minimal shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    trunc,
)

from loanmart.functions.arrays import literal_array
from loanmart.operators.feature_values import (
    unpivot_features,
    fill_missing_features,
    with_feature_names,
)
from loanmart.operators.skew import find_frequent_values, partition_salt

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2 ** 14 HyperLogLog registers: about 8 kB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of at most 0.1%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_000


def monthly_id_sketches(loans: DataFrame) -> DataFrame:
    """Return each month's row count and mergeable HLL sketches of the customer and loan ids."""
    return loans.groupBy(trunc("snapshot_date", "month").alias("month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
        hll_sketch_agg("loan_id", _HLL_PRECISION).alias("loans"),
    )


def distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and loans by month, year and overall (``all``)."""

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)

    aggs = [
        F.sum("row_count").alias("row_count"),
        estimate_distinct("customers"),
        estimate_distinct("loans"),
    ]
    period_names = array(date_format("month", "yyyy-MM"), date_format("month", "yyyy"))
    by_period = sketches.withColumn("period_name", explode(period_names)).groupBy(
        "period_name"
    )
    overall = sketches.agg(lit("all").alias("period_name"), *aggs)
    return by_period.agg(*aggs).unionByName(overall).fillna(0)


def feature_percentiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of every feature; each estimate is an observed value."""
    fractions = literal_array(percentile / 100 for percentile in percentiles)
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), fractions
    )
    summaries = (
        unpivot_features(features)
        .filter(col("value").isNotNull())
        .groupBy("feature_no", partition_salt())
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("feature_no")
        .agg(F.sum("value_count").alias("value_count"), estimates.alias("estimates"))
    )
    return with_feature_names(
        fill_missing_features(summaries)
        .fillna(0, ["value_count"])
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select(
            "feature_no",
            "pct",
            "value_count",
            get("estimates", "index").alias("estimate"),
        )
    )


def heavy_hitter_customers(loans: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all customers with at least ``min_share`` of the rows; may include some just below."""
    return find_frequent_values(loans, "customer_id", 0.9 * min_share)
