"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts))


def generate_text(
    seed: int, words: int = 120, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def collect_ordered_by_id(
    df: DataFrame, column: str, id_column: str = "doc_id"
) -> list:
    """Collect the values of a column, ordered by ID."""
    return [
        row[1]
        for row in sorted(
            df.select(id_column, column).collect(), key=lambda row: row[0]
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
