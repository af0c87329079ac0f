"""Exact top-k search by integer inner product, with a KD-tree per shard.

Each tree splits its rows at the median of their widest dimension and stores a tight bounding box
per node. The box corner in the query's direction gives an upper bound on the score of any row in
the box. Nodes are visited best-first by that bound, and pruned for a query once the bound cannot
beat its current kth best result. That threshold carries over across leaves and shards.

Pruning is effective on clustered or low-dimensional data, but weak on uniform high-dimensional
vectors. Similar queries therefore traverse the tree in batches, with one matrix product per leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, pmod, sequence, transform, xxhash64

from loanmart.llm import vectors
from loanmart.llm.vectors import LOWEST_INTEGER, TopKAccumulator
from loanmart.runtime import materialize

_LEAF_ROWS = 128
_QUERIES_PER_TRAVERSAL = 128


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    shard_rows: int | None = None,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top k rows by inner product: ``query_id``, ``rank``, key and ``score``.

    Each component x is first quantized to ``floor(scale * x)``. A query never matches the row with
    its own key, and returns all rows if there are fewer than k. Ties go to the smaller key.
    ``shard_rows`` bounds per-task memory and does not affect the result.

    Rows with a null key, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by key. Shorter vectors are zero-padded. Scores are clamped to the 64-bit range.
    Other columns are ignored, and an empty table gives an empty result.
    """
    quantized = transform("vector", lambda x: floor(x * scale))
    corpus, queries = (
        materialize(
            vectors.finite_vectors(df, key_col, vector_col).withColumn(
                "vector", quantized
            )
        )
        for df in (corpus, queries)
    )
    row_count, dimension = vectors.count_and_dimension(corpus)
    shard_rows = shard_rows or math.ceil(vectors.CELL_VALUES / dimension)
    num_shards = max(
        math.ceil(row_count / shard_rows),
        corpus.sparkSession.sparkContext.defaultParallelism,
    )
    corpus = corpus.withColumn("shard", pmod(xxhash64("id"), lit(num_shards)))

    def route_to_shards(start: int, stop: int) -> Column:
        """Assign shards round-robin from a per-query offset, so every wave uses every shard."""
        offset = pmod(xxhash64("query_id"), lit(num_shards))
        return transform(
            sequence(offset + start, offset + stop - 1), lambda n: n % num_shards
        )

    top_k_df = vectors.search_in_waves(
        corpus, queries, route_to_shards, num_shards, search, k, dimension, shard_rows
    )
    return top_k_df.withColumnRenamed("id", key_col)


class Node:
    """A KD-tree node holding row indices, their bounding box and, unless a leaf, two children."""

    def __init__(self, points: np.ndarray, positions: np.ndarray, leaf_size: int):
        node_points = points[positions]
        high = node_points.max(axis=0)
        low = node_points.min(axis=0)
        self.positions = positions
        self.corners = np.concatenate([high, low])
        self.halves = []
        if len(positions) > leaf_size:
            split_dim = np.argmax(high.astype(float) - low)
            order = np.argsort(node_points[:, split_dim], kind="stable")
            halves = np.array_split(positions[order], 2)
            self.halves = [Node(points, np.sort(half), leaf_size) for half in halves]

    def leaves(self) -> Iterator[Node]:
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()


def search(
    ids: np.ndarray, points: np.ndarray, queries: np.ndarray, board: TopKAccumulator
) -> int:
    """Search a shard sorted by id, update the top-k in ``board`` and return the scored pair count."""
    root = Node(points, np.arange(len(points)), _LEAF_ROWS)
    # Multiplying these by a node's corners gives the upper bound on scores in its bounding box.
    bound_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    max_abs_score = (
        np.abs(bound_weights.astype(float)) @ _max_abs_bounds(root.corners)
    ).max()
    inner_products = (
        _float_inner_products if max_abs_score < 2.0**52 else _bigint_inner_products
    )
    num_scored = 0

    for query_batch in Node(
        queries, np.arange(len(queries)), _QUERIES_PER_TRAVERSAL
    ).leaves():
        initial_bounds = np.full(len(query_batch.positions), -LOWEST_INTEGER)
        frontier = [(0, ids[0], root, query_batch.positions, initial_bounds)]
        while frontier:
            _, min_id, node, active_queries, bounds = heapq.heappop(frontier)
            active_queries = active_queries[
                board.beats_kth(active_queries, bounds, min_id)
            ]
            if not len(active_queries):
                continue
            for child in node.halves:
                bounds = inner_products(bound_weights[active_queries], child.corners)
                priority = -bounds.mean(), ids[child.positions[0]]
                heapq.heappush(frontier, (*priority, child, active_queries, bounds))
            if not node.halves:
                leaf_ids = ids[node.positions]
                scores = inner_products(
                    queries[active_queries], points[node.positions].T
                )
                query_idx, row_idx = np.nonzero(
                    board.beats_kth(active_queries[:, None], scores, leaf_ids)
                )
                if len(row_idx):
                    board.offer(
                        active_queries[query_idx],
                        scores[query_idx, row_idx],
                        leaf_ids[row_idx],
                    )
                num_scored += scores.size
    return num_scored


def _max_abs_bounds(corners: np.ndarray) -> np.ndarray:
    """Return ``corners`` with both bounds of each dimension set to its maximum absolute value."""
    return np.tile(np.abs(corners.astype(float)).reshape(2, -1).max(axis=0), 2)


def _float_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in float64, which is much faster and exact for integers below 2**53."""
    return (left.astype(float) @ right.astype(float)).astype(np.int64)


def _bigint_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    exact_products = left.astype(object) @ right.astype(object)
    return np.clip(exact_products, LOWEST_INTEGER, -LOWEST_INTEGER).astype(np.int64)
