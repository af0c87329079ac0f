"""Segment customers by financial profile using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, sqrt

from loanmart.functions.arrays import literal_array, squared_distance
from loanmart.models.standardize import SCALER_FIELDS, Standardizer
from loanmart.models.training import SEED, parameter_table, training_set
from loanmart.runtime import run_concurrently, write_and_reload
from loanmart.schemas import FEATURES

_MODEL_SCHEMA = pa.schema([*SCALER_FIELDS, ("segment_centers", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model with one cluster center per segment, in standardized feature space."""

    standardizer: Standardizer
    centers: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int = 6) -> Segmentation | None:
        """Cluster a DataFrame with one row per customer. Return None if it is empty."""
        row_count, standardizer = run_concurrently(
            customers.sparkSession, customers.count, lambda: Standardizer.fit(customers)
        )
        if not row_count:
            return None
        with training_set(
            customers, row_count, ["customer_id"], standardizer.values()
        ) as vectors:
            # The block solver fails when there are fewer distinct customers than segments.
            model = KMeans(
                k=num_segments, seed=SEED, maxIter=30, tol=0.01, solver="row"
            ).fit(vectors)
        return cls(standardizer, [center.tolist() for center in model.clusterCenters()])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        records = {
            record["feature"]: record for record in spark.read.parquet(path).collect()
        }
        centers = zip(
            *(records[name]["segment_centers"] for name in FEATURES), strict=True
        )
        return cls(
            Standardizer.from_records(records.values()), [list(c) for c in centers]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save one row per feature with its scaling parameters and its value in each center."""
        records = [
            record | {"segment_centers": [center[i] for center in self.centers]}
            for i, record in enumerate(self.standardizer.records())
        ]
        write_and_reload(parameter_table(spark, records, _MODEL_SCHEMA), path)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest center, and the ``distance`` to it."""
        min_squared_distance = array_min("_squares")
        segment = array_position("_squares", min_squared_distance).cast("int") - 1
        squared_distances = array(
            *(squared_distance("_z", literal_array(center)) for center in self.centers)
        )
        return (
            customers.withColumn("_z", self.standardizer.values())
            .withColumn("_squares", squared_distances)
            .withColumns({"segment": segment, "distance": sqrt(min_squared_distance)})
            .drop("_z", "_squares")
        )
