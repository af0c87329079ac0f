"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

For Hamming radius r, every bit position gets a non-zero code of r + 1 bits, and every non-zero code
v defines a mask: the positions whose code shares an odd number of set bits with v. Any r codes are
orthogonal to some v, so two fingerprints within the radius match under that mask and there are no
false negatives. See Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search. Oversized
buckets are split recursively on their unmasked bits, which more than halves the number of those
bits each time, until every bucket is small enough. Buckets emit spanning edges, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit

from loanmart.llm.common import (
    limit_arrow_batch_bytes,
    skew_safe_left_join,
    sanitize_text,
    value_udf,
)
from loanmart.operators.components import connected_components
from loanmart.runtime import materialize, repartition_if_underparallelized

HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the smallest key in its group).

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    ``radius``. Null texts and texts without words have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved. Null keys are skipped when choosing the component id, so it
    is null only if all keys in the group are. Other columns are ignored, and empty input gives an
    empty result.
    """
    texts = repartition_if_underparallelized(
        docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    )
    fingerprint_udf = value_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize(
        texts.select(
            "id", fingerprint_udf(col("text").cast("binary")).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("first"), count("*").alias("copies")
        )
    )

    components = connected_components(spanning_edges(distinct_fingerprints, radius))
    linked = materialize(
        distinct_fingerprints.join(components, col("fingerprint") == col("node"))
    )
    component_ids = linked.groupBy("component").agg(F.min("first").alias("name"))
    near_duplicates = skew_safe_left_join(
        linked, component_ids, ["component"], spread_by="fingerprint"
    )
    exact_duplicates = distinct_fingerprints.filter("copies > 1").join(
        linked, "fingerprint", "left_anti"
    )
    groups = near_duplicates.select("fingerprint", "name").union(
        exact_duplicates.select("fingerprint", "first")
    )
    return skew_safe_left_join(
        fingerprints, groups, ["fingerprint"], spread_by="id"
    ).select(
        col("id").alias(key),
        "fingerprint",
        coalesce("name", "id").alias("component_id"),
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` free bits are unset in one."""
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Single-bit codes come first, so every mask gains a bit while more than ``radius`` are free.
    codes = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_codes = [(bit, codes[i % len(codes)]) for i, bit in enumerate(free_bits)]
    extensions = (
        sum(1 << bit for bit, code in bit_codes if (code & v).bit_count() % 2)
        for v in codes
    )
    return sorted(
        {base_mask | (extension - (extension >> 63 << 64)) for extension in extensions}
    )


def spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate components of distinct fingerprints.

    ``max_bucket_size`` limits how many values are compared pairwise and never affects the result.
    """
    limit_arrow_batch_bytes(distinct_fingerprints.sparkSession)
    max_bucket_size = max(max_bucket_size, 1 << radius)
    oversized = distinct_fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    )
    masks, small_bucket_dfs = [0], []
    while masks:
        members = _candidate_buckets(oversized, masks, radius)
        small_bucket_dfs.append(members.filter(col("count") <= max_bucket_size))
        oversized = members.filter(col("count") > max_bucket_size)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    buckets = reduce(DataFrame.union, small_bucket_dfs).groupBy("mask", "bits")
    member_lists = buckets.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return member_lists.mapInArrow(
        partial(_link_buckets, radius=radius), "a long, b long"
    ).distinct()


def _candidate_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Bucket fingerprints by each refinement of their mask and drop singleton buckets."""
    refinements_sql = ", ".join(
        f"{mask}L, array({', '.join(f'{refined_mask}L' for refined_mask in covering_masks(radius, mask))})"
        for mask in masks
    )
    entries = fingerprints.select(
        "fingerprint", expr(f"explode(map({refinements_sql})[mask]) AS mask")
    )
    entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    collisions = materialize(
        entries.groupBy("mask", "bits").count().filter("count > 1")
    )
    return materialize(entries.join(collisions, ["mask", "bits"]))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest in its connected component, per batch of buckets."""
    for batch in batches:
        values = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        nodes, node_indices = np.unique(values, return_inverse=True)
        roots = np.arange(len(nodes))
        positions = np.arange(len(values))
        for offset in range(1, bucket_sizes.max(initial=0)):
            positions = positions[positions + offset < bucket_end[positions]]
            differing_bits = (values[positions] ^ values[positions + offset]).view(
                np.uint64
            )
            matches = positions[np.bitwise_count(differing_bits) <= radius]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's union-find root after adding the edges from ``src`` to ``dst``."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
