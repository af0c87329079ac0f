"""Shared vector search utilities: search size-bounded shards with blocks of queries, in waves.

Each query has a route, the ordered list of shards to probe. After each wave of probes, its kth best
hit so far becomes a lower bound (the floor), so later shards prune more and return only better
hits. A task holds one shard and one block of queries; neither side is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from loanmart.llm.common import skew_safe_left_join
from loanmart.operators.dedupe import first_per_key
from loanmart.runtime import materialize

# Number of vector components per shard and per query block: 16 MB as doubles.
CELL_VALUES = 1 << 21
LOWEST_INTEGER = -np.iinfo(np.int64).max
_NO_ID = np.iinfo(np.int64).max
_WAVE_GROWTH = 8


class TopKAccumulator:
    """Tracks each query's top k hits above its floor, by descending score and then ascending id."""

    def __init__(self, queries: pa.Table, k: int):
        min_score = (
            LOWEST_INTEGER if pa.types.is_integer(queries["floor"].type) else -np.inf
        )
        self.k = k
        self.query_ids = queries["query_id"].to_numpy()
        self._floor = queries["floor"].fill_null(min_score).to_numpy()[:, None]
        self._floor_id = queries["floor_id"].fill_null(_NO_ID).to_numpy()[:, None]
        # Empty slots hold the floor as a sentinel.
        self.scores, self.ids = self._floor.repeat(k, axis=1), self._floor_id.repeat(
            k, axis=1
        )

    def beats_kth(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[queries, -1]
        kth_id = self.ids[queries, -1]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate hits, given as three parallel arrays, skipping self-matches."""
        not_self = ids != self.query_ids[queries]
        affected = np.unique(queries[not_self])
        queries = np.concatenate([queries[not_self], affected.repeat(self.k)])
        scores = np.concatenate([scores[not_self], self.scores[affected].ravel()])
        ids = np.concatenate([ids[not_self], self.ids[affected].ravel()])
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self.k)
        ]
        self.scores[affected], self.ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )

    def hits(self) -> pa.Table:
        is_hit = (self.scores != self._floor) | (self.ids != self._floor_id)
        query_ids = self.query_ids.repeat(is_hit.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "id": self.ids[is_hit],
                "score": self.scores[is_hit],
            }
        )


# Takes a shard's ids and vectors, a block's query vectors and the accumulator to update.
ShardSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, TopKAccumulator], None]


def finite_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``id`` and ``vector`` (doubles) from rows with an id and only finite components.

    Rows are deduplicated by id, keeping the smallest vector.
    """
    typed_df = rows.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return first_per_key(
        typed_df.filter(col("id").isNotNull() & is_finite), ["id"], ["vector"]
    )


def count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    count, max_dimension = rows.agg(F.count("*"), F.max(size("vector"))).first()
    return count, max_dimension or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncating or zero-padding each to ``dimension``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == dimension).all():
        return values.reshape(-1, dimension)
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    for row, vector in zip(matrix, np.split(values, np.cumsum(lengths))):
        row[: len(vector)] = vector[:dimension]
    return matrix


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top k hits with their ``rank``; Spark also limits before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def search_in_waves(
    shards: DataFrame,
    queries: DataFrame,
    route: Callable[[int, int], Column],
    steps: int,
    search: ShardSearch,
    k: int,
    dimension: int,
    cell_rows: int,
) -> DataFrame:
    """Search ``shards`` (shard, id, vector) for the top k hits of ``queries`` (id, vector).

    ``route(start, stop)`` returns the shards that a query probes in that range of its ``steps``.
    The result has the same schema as ``rank_top_k``.
    """
    score_type = shards.schema["vector"].dataType.elementType.simpleString()

    def search_cell(rows: pa.Table, query_block: pa.Table) -> pa.Table:
        accumulator = TopKAccumulator(query_block, k)
        if rows.num_rows and query_block.num_rows:
            rows = rows.sort_by("id")
            shard_vectors, query_vectors = (
                to_matrix(table["vector"], dimension) for table in (rows, query_block)
            )
            search(rows["id"].to_numpy(), shard_vectors, query_vectors, accumulator)
        return accumulator.hits()

    queries = queries.withColumnRenamed("id", "query_id")
    null_floor_cols = {
        "floor": lit(None).cast(score_type),
        "floor_id": lit(None).cast("long"),
    }
    queries_with_floor = queries.withColumns(null_floor_cols)
    top_hits = None
    start = 0
    stop = 1
    while True:
        probes = queries_with_floor.select(
            "query_id",
            "vector",
            *null_floor_cols,
            explode(route(start, stop)).alias("shard"),
        )
        hits = _pair_shards_with_queries(shards, probes, cell_rows).applyInArrow(
            search_cell, f"query_id long, id long, score {score_type}"
        )
        top_hits = rank_top_k(
            hits if top_hits is None else hits.unionByName(top_hits.drop("rank")), k
        )
        if stop >= steps:
            return top_hits
        top_hits = materialize(top_hits)
        start = stop
        stop = min(stop * _WAVE_GROWTH, steps)
        floors = top_hits.filter(col("rank") == k).selectExpr(
            "query_id", "score AS floor", "id AS floor_id"
        )
        queries_with_floor = queries.join(floors, "query_id", "left")


def _pair_shards_with_queries(shards: DataFrame, probes: DataFrame, cell_rows: int):
    """Cogroup each probed shard with its queries, salted into blocks of about ``cell_rows``."""
    block_counts = probes.groupBy("shard").agg(
        ceil(F.count("*") / cell_rows).alias("blocks")
    )
    block_counts = materialize(block_counts)
    salted_probes = skew_safe_left_join(
        probes, block_counts, ["shard"], spread_by="query_id"
    ).withColumn("block", pmod(xxhash64("shard", "query_id"), col("blocks")))
    replicated_shards = shards.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return replicated_shards.groupBy("shard", "block").cogroup(
        salted_probes.groupBy("shard", "block")
    )
