"""Unpivot feature columns to long format, so that one aggregation covers all features.

Features are identified by their index in ``schemas.FEATURES``, which is cheaper to hash, sort and
shuffle than their names; ``with_feature_names`` restores the names at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, get, posexplode

from loanmart.functions.arrays import as_array, name_array
from loanmart.schemas import FEATURES


def feature_names_array() -> Column:
    """Return the feature column names as an array literal."""
    return name_array(FEATURES)


def unpivot_features(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Return one ``feature_no`` and ``value`` row per input row and feature, including nulls."""
    return df.select(
        *id_cols, posexplode(as_array(FEATURES)).alias("feature_no", "value")
    )


def fill_missing_features(per_feature: DataFrame) -> DataFrame:
    """Add a row of nulls for each feature missing from a table with one row per feature."""
    indices = per_feature.sparkSession.range(len(FEATURES), numPartitions=1)
    all_features = indices.select(col("id").cast("int").alias("feature_no"))
    return all_features.join(broadcast(per_feature), "feature_no", "left")


def with_feature_names(df: DataFrame) -> DataFrame:
    """Replace ``feature_no`` with the ``feature`` name, preserving column order."""
    named = df.withColumn("feature_no", get(feature_names_array(), "feature_no"))
    return named.withColumnRenamed("feature_no", "feature")
