"""Standardize features after a signed log transform that limits the influence of outliers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    log1p,
    signum,
    stddev_pop,
    transform,
    when,
)

from loanmart.functions.arrays import as_array, literal_array
from loanmart.operators.feature_values import unpivot_features
from loanmart.schemas import FEATURES

SCALER_FIELDS = [
    ("feature", pa.string()),
    ("center", pa.float64()),
    ("spread", pa.float64()),
]


def signed_log(x: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, or null if ``x`` is infinite."""
    return when(F.abs(x) < math.inf, signum(x) * log1p(F.abs(x)))


@dataclass(frozen=True)
class Standardizer:
    """Maps each feature ``x`` to ``(signed_log(x) - center) / spread``.

    Centers and spreads follow the order of ``schemas.FEATURES``, and are None for features that
    had no values during fitting.
    """

    centers: Sequence[float | None]
    spreads: Sequence[float | None]

    @classmethod
    def fit(cls, df: DataFrame) -> Standardizer:
        """Compute each transformed feature's mean and population standard deviation in one pass."""
        # Merging partial aggregates can give a constant feature a tiny nonzero standard deviation.
        stddev = when(F.min("x") == F.max("x"), 0.0).otherwise(stddev_pop("x"))
        log_values = unpivot_features(df).withColumn("x", signed_log(col("value")))
        centers = [None] * len(FEATURES)
        spreads = [None] * len(FEATURES)
        for feature_no, *moments in (
            log_values.groupBy("feature_no").agg(avg("x"), stddev).collect()
        ):
            centers[feature_no], spreads[feature_no] = moments
        return cls(centers, spreads)

    @classmethod
    def from_records(cls, records: Iterable[Mapping]) -> Standardizer:
        by_name = {record["feature"]: record for record in records}
        ordered = [by_name[name] for name in FEATURES]
        return cls([r["center"] for r in ordered], [r["spread"] for r in ordered])

    def records(self) -> list[dict]:
        return [
            {"feature": name, "center": center, "spread": spread}
            for name, center, spread in zip(
                FEATURES, self.centers, self.spreads, strict=True
            )
        ]

    def values(self, unknown: float | None = 0.0) -> Column:
        """Return the standardized features as an array column.

        Null and infinite values map to ``unknown``, as do features with zero variance at fit time.
        """
        centers = literal_array(self.centers)
        spreads = literal_array(s or None for s in self.spreads)
        return transform(
            as_array(FEATURES),
            lambda x, i: coalesce(
                (signed_log(x) - centers[i]) / spreads[i], lit(unknown)
            ),
        )
