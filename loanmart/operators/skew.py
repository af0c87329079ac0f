"""Salted joins and group aggregations for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loanmart.runtime import materialize, get_shuffle_partitions
from loanmart.schemas import quoted

# Maximum number of salt values, and therefore tasks, per key.
NUM_SALTS = 1024
# Counters in a frequent-items sketch. The estimation error is under 0.03% of the total row count.
SKETCH_COUNTERS = 12_000
# A join key is hot if it produces more output rows than this, regardless of its share of the input.
PAIRS_PER_SALT = 10_000


def hash_salt(*columns: Column | str, lanes: Column | int = NUM_SALTS) -> Column:
    """Return a deterministic salt in ``[0, lanes)``, so retried tasks partition rows identically."""
    return pmod(xxhash64(*columns), lit(lanes)).cast("int")


def partition_salt() -> Column:
    """Return a salt shared by all rows of an input partition.

    Grouping by it first merges the per-partition sketches across many tasks instead of one.
    """
    return (spark_partition_id() % NUM_SALTS).alias("_lane")


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a column's non-null rows.

    A single pass builds a fixed-size sketch per partition, so the raw values are not shuffled.
    Returns each value with its ``estimated_rows`` and the exact ``total_rows``.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = max(top_k, SKETCH_COUNTERS)
    sketch = expr(f"approx_top_k_accumulate({quoted(column)}, {num_counters})")
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*group_cols, partition_salt())
        .agg(sketch.alias("sketch"), count("*").alias("total_rows"))
        # Add a constant key: a global aggregate would try to combine zero sketches on an empty partition.
        .groupBy(*group_cols, lit(True))
        .agg(frequent_items.alias("frequent"), F.sum("total_rows").alias("total_rows"))
        .select(
            *group_cols,
            inline("frequent").alias(column, "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= col("total_rows") * min_share)
    )


@dataclass(frozen=True)
class JoinStats:
    """Row counts for both sides of a join, and materialized salt counts for its hot keys, if any."""

    left_rows: int
    right_rows: int
    hot_keys: DataFrame | None


def compute_join_stats(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_salt: int = PAIRS_PER_SALT,
) -> JoinStats:
    """Find hot keys from exact per-key pair counts, in one pass over both sides' join keys."""
    key_hash = xxhash64(*keys)
    has_key = reduce(and_, (col(name).isNotNull() for name in keys))
    tagged_keys = left.select(key_hash, lit(True), lit(False)).union(
        right.select(key_hash, lit(False), has_key)
    )
    key_counts = (
        tagged_keys.toDF("_key", "is_left", "is_partner")
        .groupBy("_key")
        .agg(
            count_if("is_left").alias("on_left"),
            count_if(~col("is_left")).alias("on_right"),
            count_if("is_partner").alias("partners"),
        )
    )
    left_count = col("on_left")
    match_count = col("partners")
    num_pairs = greatest(left_count, lit(1.0)) * greatest(match_count, lit(1.0))
    # Using far more salts than partitions would only increase replication.
    max_salts = min(NUM_SALTS, 16 * get_shuffle_partitions(left.sparkSession))
    num_salts = least(ceil(num_pairs / pairs_per_salt), lit(max_salts)).cast("int")
    salt_spec = struct(
        "_key",
        num_salts.alias("_lanes"),
        (left_count >= match_count).alias("_deal_left"),
    )
    # All non-hot keys are aggregated into a single row.
    summary = materialize(
        key_counts.groupBy(when(num_salts > 1, salt_spec).alias("hot")).agg(
            F.sum("on_left").alias("on_left"), F.sum("on_right").alias("on_right")
        )
    )
    left_rows, right_rows, num_hot_keys = summary.agg(
        F.sum("on_left"), F.sum("on_right"), count("hot")
    ).first()
    hot_keys = summary.select("hot.*").dropna() if num_hot_keys else None
    return JoinStats(left_rows or 0, right_rows or 0, hot_keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    pairs_per_salt: int = PAIRS_PER_SALT,
    sizes: JoinStats | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` with hot keys salted; inner and left joins only.

    AQE splits neither the right side of a left join nor a key with few input rows but a very large
    fan-out. Join statistics are therefore computed first, unless supplied in ``sizes``. For each
    hot key, the side with more rows is salted and the other side is replicated for every salt
    value. Without hot keys this falls back to a plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be spread, not {how}")
    keys = list(keys)
    hot_keys = (sizes or compute_join_stats(left, right, keys, pairs_per_salt)).hot_keys
    if hot_keys is None:
        return left.join(right, keys, how)

    left = _repartition_with_salt(left, keys, hot_keys, is_dealt=col("_deal_left"))
    right = _repartition_with_salt(
        right, keys, hot_keys, is_dealt=~col("_deal_left")
    ).drop("_deal_left")
    joined = left.join(right.withColumn("_matched", lit(True)), [*keys, "_lane"], how)
    # A replicated left row always matches on at least one salt, so drop its unmatched replicas.
    should_keep = coalesce("_matched", "_deal_left", lit(True))
    return joined.filter(should_keep).drop("_lane", "_matched", "_deal_left")


def with_group_totals(
    df: DataFrame,
    key: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    ``aggregations`` maps each new column to ``(F.sum, F.min or F.max, value)``. Partial aggregates
    are computed per key and salt, then combined per key. Rows must be distinct, with non-null keys.
    """
    salted = df.withColumn("_lane", hash_salt(*df.columns))
    partial_aggs = salted.groupBy(key, "_lane").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(col(name)).over(key_window)
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_lane"]).drop(
        "_lane"
    )


def _repartition_with_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, is_dealt: Column
) -> DataFrame:
    # The partition ID separates exact duplicate rows and is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *map(quoted, df.columns))
    # Spark broadcasts the materialized hot keys if they are few; otherwise AQE splits this join.
    tagged = df.withColumns({"_key": xxhash64(*keys), "_salt": row_hash}).join(
        hot_keys, "_key", "left"
    )
    salts = (
        when(is_dealt, array(hash_salt("_salt", lanes=col("_lanes"))))
        .when(~is_dealt, sequence(lit(0), col("_lanes") - 1))
        .otherwise(array(lit(0)))
    )
    salted = tagged.withColumn("_lane", explode(salts)).drop("_key", "_salt", "_lanes")
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    return salted.repartition(get_shuffle_partitions(df.sparkSession), *keys, "_lane")
