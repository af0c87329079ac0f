"""Cluster a table by key so that looking up a few keys does not require a full scan.

Rows are sorted by the hash bucket of their key. Parquet statistics, dictionaries and page indexes
then allow readers to skip data that contains none of the requested buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmart.operators.skew import hash_salt

BUCKET_COLUMN = "key_bucket"
_NUM_BUCKETS = 8192


def cluster_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash bucket column, then repartition and sort by it in preparation for writing."""
    bucketed_df = df.withColumn(BUCKET_COLUMN, hash_salt(*keys, lanes=_NUM_BUCKETS))
    return bucketed_df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
        BUCKET_COLUMN
    )


def lookup_by_keys(
    stored_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key appears in ``lookup_df``.

    ``stored_df`` must have been written using ``cluster_by_key``. ``lookup_df`` is read twice.
    """
    lookup_df = lookup_df.select(*keys)
    buckets = (
        lookup_df.select(hash_salt(*keys, lanes=_NUM_BUCKETS)).distinct().collect()
    )
    bucket_list = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
    candidates_df = stored_df.filter(f"{BUCKET_COLUMN} IN ({bucket_list})").drop(
        BUCKET_COLUMN
    )
    return candidates_df.join(lookup_df.distinct(), list(keys), "left_semi")
