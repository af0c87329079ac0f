"""Pearson correlations of all column pairs, each over the rows where both values are non-null."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when

_MOMENTS_SCHEMA = (
    "feature_a string, feature_b string, n double, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double, "
    "min_a double, min_b double, max_a double, max_b double"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair; ``correlation`` is null if either column is constant.

    Each partition is reduced to one row of moments per pair using matrix products, which is much
    cheaper than hundreds of ``corr`` aggregates. Only those moments are shuffled. They are centered
    on their own means, so outliers and large offsets do not cause a loss of precision.
    """
    column_names = sorted(columns)
    values = df.select(*(col(name).cast("double") for name in column_names))
    # An empty input has no partitions; one all-null row ensures that every pair is emitted.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        *(lit(None) for _ in column_names)
    )
    partial_moments = values.union(null_row).mapInArrow(
        _make_moments_reducer(column_names), _MOMENTS_SCHEMA
    )

    n = col("n")
    pair_window = Window.partitionBy("feature_a", "feature_b")

    def offset_from_global_mean(mean_col: str) -> Column:
        return col(mean_col) - try_divide(
            F.sum(n * col(mean_col)).over(pair_window), F.sum(n).over(pair_window)
        )

    offset_a = col("offset_a")
    offset_b = col("offset_b")
    norm_a = sqrt(F.sum(col("squares_a") + n * offset_a * offset_a))
    norm_b = sqrt(F.sum(col("squares_b") + n * offset_b * offset_b))
    correlation = try_divide(
        F.sum(col("products") + n * offset_a * offset_b), norm_a * norm_b
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    return (
        partial_moments.withColumns(
            {
                "offset_a": offset_from_global_mean("mean_a"),
                "offset_b": offset_from_global_mean("mean_b"),
            }
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            F.sum(n).cast("long").alias("pair_rows"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


def _make_moments_reducer(column_names: list[str]) -> Callable[[Iterator], Iterator]:
    """Build the ``mapInArrow`` function that reduces a partition to pairwise moments.

    It is a closure so that executors do not need this package installed.
    """
    num_cols = len(column_names)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] describes column a over the rows where both a and b are non-null.
        n, mean, sum_squares, sum_products = np.zeros((4, num_cols, num_cols))
        mins = np.full((num_cols, num_cols), np.inf)
        maxs = np.full((num_cols, num_cols), -np.inf)

        def update_moments(block: np.ndarray, non_null_cols: np.ndarray) -> None:
            idx = np.ix_(non_null_cols, non_null_cols)
            block_mean = block.mean(axis=0)
            centered = block - block_mean
            scatter = centered.T @ centered
            delta = block_mean[:, None] - mean[idx]
            weight = len(block) / (n[idx] + len(block))
            sum_squares[idx] += (
                np.diag(scatter)[:, None] + delta * delta * n[idx] * weight
            )
            sum_products[idx] += scatter + delta * delta.T * n[idx] * weight
            mean[idx] += delta * weight
            n[idx] += len(block)
            mins[idx] = np.minimum(mins[idx], block.min(axis=0)[:, None])
            maxs[idx] = np.maximum(maxs[idx], block.max(axis=0)[:, None])

        for batch in filter(len, batches):
            values = np.column_stack(
                [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            )
            # Group rows by null mask, so each block has no nulls in its remaining columns.
            null_masks = np.packbits(np.isnan(values), axis=1)
            sort_order = np.lexsort(null_masks.T)
            block_starts = (
                np.flatnonzero(np.diff(null_masks[sort_order], axis=0).any(axis=1)) + 1
            )
            for block in np.split(values[sort_order], block_starts):
                non_null_cols = np.flatnonzero(~np.isnan(block[0]))
                update_moments(block[:, non_null_cols], non_null_cols)

        a, b = np.triu_indices(num_cols, k=1)
        yield pa.RecordBatch.from_pydict(
            {
                "feature_a": [column_names[i] for i in a],
                "feature_b": [column_names[i] for i in b],
                "n": n[a, b],
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": sum_squares[a, b],
                "squares_b": sum_squares[b, a],
                "products": sum_products[a, b],
                "min_a": mins[a, b],
                "min_b": mins[b, a],
                "max_a": maxs[a, b],
                "max_b": maxs[b, a],
            }
        )

    return reduce_partition
