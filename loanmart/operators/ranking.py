"""Exact running totals and quantiles over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from loanmart.runtime import materialize, get_shuffle_partitions

# Histogram buckets per natural-log unit. The full range of doubles needs under 400,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of each of ``sum_cols`` over the group's preceding rows and over the whole group.

    The sums are added as ``<column>_before`` and ``<column>_total``. Intended for a few very large
    groups or ungrouped data; ``order_by`` must have no ties. A plain window would sort each group
    in one task. Instead, the rows are range-partitioned, each partition is summed independently,
    and only the partition totals are accumulated across the group.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_keys = [*group_cols, "_slice"]
    range_partitioned = df.repartitionByRange(*group_cols, *order_by)
    # Range boundaries are sampled, so materialize to give both branches the same partition IDs.
    partitioned = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = _with_window_running_totals(
        partition_sums, group_cols, "_slice", sum_cols
    ).drop(*sum_cols)
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + _sum_preceding(name, partition_keys, order_by)
        for name in sum_cols
    }
    # Safe to broadcast: the offsets have no more rows than there are partitions plus groups.
    with_offsets = partitioned.repartitionById(num_partitions, "_slice").join(
        broadcast(offsets), partition_keys
    )
    return with_offsets.withColumns(prefix_sums).drop("_slice")


def contains_quantile(count_col: str, k: int, parts: int) -> Column:
    """Check whether a ``with_running_totals`` row of counts covers rank ``ceil(n * k / parts)``."""
    target_rank = f"({count_col}_total * {k} + {parts - 1}) DIV {parts}"
    return expr(f"{target_rank} - {count_col}_before BETWEEN 1 AND {count_col}")


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Return ``cuts`` per group: the ``parts - 1`` non-null values at ranks ``ceil(n * k / parts)``.

    Intended for a few very large groups. The input is scanned twice, with minimal shuffling. A
    log-scale histogram locates the buckets containing the quantiles, and only the distinct values
    in those buckets are ranked.
    """
    value = col(value_col)
    bucket_keys = [*group_cols, "_bucket"]
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = df.filter(value.isNotNull()).select(
        *group_cols, value_col, bucket.alias("_bucket")
    )
    quantile_conditions = [
        contains_quantile("count", k, parts) for k in range(1, parts)
    ]

    histogram = bucketed.groupBy(*bucket_keys).count()
    # Safe to broadcast: at most one row per group and quantile.
    quantile_buckets = (
        _with_window_running_totals(histogram, group_cols, "_bucket", ["count"])
        .filter(reduce(or_, quantile_conditions))
        .selectExpr(*bucket_keys, "count_before AS _below", "count_total AS _all")
    )
    value_counts = (
        bucketed.join(broadcast(quantile_buckets), bucket_keys)
        .groupBy(*quantile_buckets.columns, value_col)
        .count()
    )
    ranked = with_running_totals(
        value_counts, bucket_keys, [value_col], ["count"]
    ).withColumns(
        {
            "count_before": col("_below") + col("count_before"),
            "count_total": col("_all"),
        }
    )
    quantiles = array(
        *(F.max(when(condition, value)) for condition in quantile_conditions)
    )
    return ranked.groupBy(*group_cols).agg(quantiles.alias("cuts"))


def _with_window_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute ``with_running_totals`` using plain window functions, for groups of bounded size."""
    prefix_sums = {
        f"{name}_before": _sum_preceding(name, group_cols, [order_col])
        for name in sum_cols
    }
    totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*group_cols))
        for name in sum_cols
    }
    return df.withColumns(prefix_sums | totals)


def _sum_preceding(
    column: str, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))
