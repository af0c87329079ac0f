"""Shared helpers for the corpus operators: size-bounded Arrow UDFs and skew-safe lookup joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanmart.runtime import (
    apply_defaults,
    materialize,
    get_shuffle_partitions,
    repartition_if_underparallelized,
)

BROADCAST_BYTES = 8 << 20
_HASH_TABLE_BYTES_PER_ROW = 48
# Maximum number of 64-bit words (one per row) in the broadcast bitmap of duplicate text hashes.
BITMAP_WORDS = 1 << 18


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit."""
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)})


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a vectorized UDF that processes each row once.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating it into filters.
    """

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    limit_arrow_batch_bytes(SparkSession.active())
    return arrow_udf(apply_to_batch, return_type).asNondeterministic()


def value_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-at-a-time function, such as a document parser, as a ``batch_udf``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return batch_udf(apply_to_rows, return_type)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def skew_safe_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per key, tolerating skewed join keys.

    The join is null-safe. The lookup table is materialized and broadcast if its estimated size is
    at most ``BROADCAST_BYTES``. Otherwise, ``rows`` is salted with a hash of the ``spread_by``
    column and each lookup row is replicated only to the salt values that occur for its key.
    """
    lookup_df = materialize(lookup_df)
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_TABLE_BYTES_PER_ROW
    estimated_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    rows = rows.withColumn("_key", struct(*keys))
    lookup_df = lookup_df.withColumn("_key", struct(*keys)).drop(*keys)
    if estimated_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), "_key", "left").drop("_key")
    num_salts = get_shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("_lane", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup_df = rows.select("_key", "_lane").distinct().join(lookup_df, "_key")
    return rows.join(salted_lookup_df, ["_key", "_lane"], "left").drop("_key", "_lane")


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the distinct ``text`` values (null as empty), shuffling only possible duplicates.

    Hashes that occur more than once are recorded in a fixed-size bitmap. A false positive is
    shuffled unnecessarily but never changes the result. Duplicates are combined map-side before
    the shuffle.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    word_index = pmod(shiftright("hash", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    duplicate_hashes = (
        texts.groupBy(xxhash64("text").alias("hash")).count().where("count > 1")
    )
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("marks")
        )
    )
    hashed_df = repartition_if_underparallelized(texts).withColumn(
        "hash", xxhash64("text")
    )
    joined_df = hashed_df.withColumn("word", word_index).join(
        broadcast(bitmap), "word", "left"
    )
    is_unique = coalesce(col("marks").bitwiseAND(bit_mask), lit(0)) == 0
    unique_df, candidates_df = (
        joined_df.where(condition).select("text")
        for condition in (is_unique, ~is_unique)
    )
    return unique_df.union(candidates_df.distinct())
