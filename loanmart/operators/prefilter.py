"""Prefilter rows with a Bloom filter, so that rows that cannot match skip the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

# Maximum filter size in 64-bit words. Expect a false positive rate of about 5% with ten million
# keys and about 40% with thirty million.
_BLOOM_FILTER_WORDS = 2**20
# Three-bit mask for a key, derived from hash bits that are not used for the word index.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key might be in ``lookup`` and rows whose key definitely is not.

    All rows with the same key go to the same output. The first output may contain false positives,
    so an exact match must follow. Only a Bloom filter of bounded size is broadcast: more lookup
    keys raise the false positive rate but never cause false negatives.
    """
    # Cast the keys to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(
        *(col(key).cast(field.dataType) for key, field in zip(keys, key_schema))
    )
    word_index = pmod("_hash", lit(num_words))
    mask = expr(_BLOOM_MASK_SQL)
    bloom_filter = (
        lookup.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    temp_cols = ("_hash", "_word", "_bits")
    return probed.filter(might_match).drop(*temp_cols), probed.filter(
        ~might_match
    ).drop(*temp_cols)
