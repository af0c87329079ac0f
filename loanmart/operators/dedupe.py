"""Deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

# Ordering columns for feed messages with the same key; the greater message is the newer one.
MESSAGE_ORDER = ["sent_at", "message_id"]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the limit both before and after the shuffle, so even a hot key shuffles at most
    one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_cols`` descending with nulls last."""
    return first_per_key(df, keys, [desc(name) for name in order_cols])


def get_newer_messages(
    messages: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest message per key, unless it or a newer message was already applied."""
    applied = existing.filter(col("message_id").isNotNull()).select(
        *keys, *MESSAGE_ORDER
    )
    candidates = messages.withColumn("_applied", lit(False)).unionByName(
        applied.withColumn("_applied", lit(True)), allowMissingColumns=True
    )
    latest = greatest_per_key(candidates, keys, [*MESSAGE_ORDER, "_applied"])
    return latest.filter(~col("_applied")).drop("_applied")


def upsert_by_key(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Return ``updates`` plus the existing rows whose key is not in ``replaced``.

    ``replaced`` defaults to ``updates``. The existing rows are on the side of the anti join that
    AQE can split, which handles skew in their keys.
    """
    replaced_keys = (updates if replaced is None else replaced).select(*keys)
    unchanged = existing.join(replaced_keys, list(keys), "left_anti")
    return updates.unionByName(unchanged, allowMissingColumns=True)
