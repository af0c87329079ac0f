"""Approximate nearest neighbour search by inner product, over learned partitions.

A router, fitted on a bounded sample, assigns each row to one partition and routes each query to
its most probable partitions, whose rows are reranked exactly. The number of probes is calibrated
to reach the target recall on a sample of queries, using brute-force search as ground truth.
Duplicate vectors that cannot reach the top k are pruned. Each partition is split into bounded
shards, and the queries routed to it into blocks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from loanmart.llm import vectors
from loanmart.llm.common import batch_udf
from loanmart.llm.partition_router import Router, fit_router
from loanmart.llm.vectors import TopKAccumulator, to_matrix
from loanmart.runtime import materialize

log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_PARTITION = 32
_SCORES_PER_BATCH = 1 << 21
# The router cannot separate near-duplicates, so split partitions over this multiple of mean size.
_SKEW_FACTOR = 2


@dataclass(frozen=True)
class Index:
    """Materialized ``rows`` (id, vector, part), their partition router and the partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.router.weights)


def build_index(
    df: DataFrame,
    sample_rows: int = 16_384,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Index:
    """Build an index, partitioning rows with a router fitted on at most ``sample_rows`` of them.

    There are about sqrt(n) partitions, capped so that the sample has 32 rows per partition. Rows
    with a null key, a null or zero vector, or a null or non-finite component are dropped. Rows are
    deduplicated by key, and shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_df = materialize(_filter_valid_vectors(df, key, vector))
    count, dimension = vectors.count_and_dimension(valid_df)
    sample = to_matrix(
        _sample_by_hash(valid_df, sample_rows, count)["vector"], dimension
    )
    num_partitions = min(math.isqrt(count), sample_rows // _SAMPLE_ROWS_PER_PARTITION)
    router = fit_router(sample, num_partitions, seed)

    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(to_matrix(batch, dimension)).argmax(axis=1), pa.int32()
        )

    return _materialize_index(
        valid_df.withColumn("part", batch_udf(assign_partition, "int")("vector")),
        router,
    )


def find_nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    calibration_size: int = 512,
    shard_rows: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top k: ``query_id``, ``rank``, the key and exact ``score``.

    The number of partitions probed is calibrated to reach ``recall`` on up to ``calibration_size``
    queries. A query probes more if those partitions have too few rows, so it returns all rows if
    there are fewer than k. The row with the query's own key is excluded, and ties go to the smaller
    key. Queries are validated and deduplicated like the rows in ``build_index``. The result is
    empty if there are no rows or no queries.
    """
    index = _prune_duplicate_vectors(index, k)
    queries = materialize(_filter_valid_vectors(queries, key, vector))
    recall_curve = recall_by_probes(
        index, _sample_by_hash(queries, calibration_size, queries.count()), k
    )
    num_probes = min(int(np.searchsorted(recall_curve, recall)) + 1, len(recall_curve))
    log.info(
        "%d of %d partitions give recall %.3f",
        num_probes,
        len(recall_curve),
        recall_curve[num_probes - 1],
    )

    router = index.router
    sizes = index.sizes
    dimension = index.dimension

    def select_partitions(batch: pa.Array) -> pa.Array:
        routes = router.routes(to_matrix(batch, dimension))
        probe_counts = np.maximum(
            (np.cumsum(sizes[routes], axis=1) <= k).sum(axis=1) + 1, num_probes
        )
        return pa.array(
            [route[:n] for route, n in zip(routes, probe_counts)], pa.list_(pa.int32())
        )

    routed_df = materialize(
        queries.withColumn(
            "parts", batch_udf(select_partitions, "array<int>")("vector")
        )
    )
    max_probes = routed_df.agg(F.max(F.size("parts"))).first()[0] or 1

    shard_rows = shard_rows or math.ceil(vectors.CELL_VALUES / dimension)
    shard_offsets = lit(np.cumsum([0, *shards_per_partition(sizes, shard_rows)]))
    shard_start = shard_offsets[col("part")]
    shard_stop = shard_offsets[col("part") + 1]
    shard_id = shard_start + pmod(xxhash64("id"), shard_stop - shard_start)

    def get_probe_shards(start: int, stop: int) -> Column:
        partitions = F.slice("parts", start + 1, stop - start)
        return flatten(
            transform(
                partitions,
                lambda p: sequence(shard_offsets[p], shard_offsets[p + 1] - 1),
            )
        )

    sharded_df = index.rows.select("id", "vector", shard_id.alias("shard"))
    top_k_df = vectors.search_in_waves(
        sharded_df,
        routed_df,
        get_probe_shards,
        max_probes,
        rerank,
        k,
        dimension,
        shard_rows,
    )
    return top_k_df.withColumnRenamed("id", key)


def shards_per_partition(sizes: np.ndarray, shard_rows: int) -> np.ndarray:
    """Return each partition's shard count, chosen so shards fit in a task and avoid stragglers."""
    return sizes // min(shard_rows, math.floor(_SKEW_FACTOR * sizes.mean()) + 1) + 1


def recall_by_probes(index: Index, query_sample: pa.Table, k: int) -> np.ndarray:
    """Measure the recall of sample queries (id, vector) against brute force at 1, 2, ... probes."""
    dimension = index.dimension
    query_matrix = to_matrix(query_sample["vector"], dimension)
    floor_types = {"floor": pa.float64(), "floor_id": pa.int64()}
    query_block = pa.table(
        {"query_id": query_sample["id"]}
        | {
            name: pa.nulls(len(query_sample), dtype)
            for name, dtype in floor_types.items()
        }
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = TopKAccumulator(query_block, k)
        for batch in batches:
            batch = batch.sort_by("id")
            rerank(
                batch["id"].to_numpy(),
                to_matrix(batch["vector"], dimension),
                query_matrix,
                accumulator,
            )
        yield from accumulator.hits().to_batches()

    hits_df = index.rows.drop("part").mapInArrow(
        brute_force_search, "query_id long, id long, score double"
    )
    # Small enough to broadcast: at most k rows per sample query.
    ground_truth_df = broadcast(materialize(vectors.rank_top_k(hits_df, k)))
    true_neighbours = (
        index.rows.join(ground_truth_df, "id").select("query_id", "part").collect()
    )
    if not true_neighbours:
        return np.ones(len(index.sizes))
    ranks_by_query = dict(
        zip(
            query_sample["id"].to_pylist(),
            np.argsort(index.router.routes(query_matrix), axis=1),
        )
    )
    probe_ranks = [
        ranks_by_query[query_id][partition] for query_id, partition in true_neighbours
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=len(index.sizes))) / len(
        probe_ranks
    )


def rerank(
    ids: np.ndarray, points: np.ndarray, queries: np.ndarray, board: TopKAccumulator
) -> None:
    """Score a shard's rows, sorted by id, and add the best to the top-k accumulator ``board``.

    Rounding error in a matrix product depends on row position, so it is only used to select
    candidates. Final scores are summed left to right, so equal vectors score equally in every task.
    """
    tolerance = 4 * np.finfo(float).eps * points.shape[1] * np.abs(points).max(axis=0)
    cutoff_rank = min(board.k + 1, len(ids))
    batch_size = math.ceil(_SCORES_PER_BATCH / len(ids))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        approx_scores = queries[batch] @ points.T
        threshold = np.maximum(
            np.partition(approx_scores, -cutoff_rank, axis=1)[:, -cutoff_rank],
            board.scores[batch, -1],
        )
        query_idx, point_idx = np.nonzero(
            approx_scores >= (threshold - np.abs(queries[batch]) @ tolerance)[:, None]
        )
        scores = np.zeros(len(point_idx))
        for query_component, point_component in zip(queries[batch].T, points.T):
            scores += query_component[query_idx] * point_component[point_idx]
        board.offer(start + query_idx, scores, ids[point_idx])


def _materialize_index(assigned_df: DataFrame, router: Router) -> Index:
    assigned_df = materialize(assigned_df)
    sizes = np.zeros(len(router.bias), np.int64)
    for partition, size in assigned_df.groupBy("part").count().collect():
        sizes[partition] = size
    return Index(assigned_df, router, sizes)


def _prune_duplicate_vectors(index: Index, k: int) -> Index:
    """Keep only the first k + 1 duplicates of each vector, ordered by id.

    Later duplicates can never reach the top k, even if one of those kept is the query's own row.
    Spark also applies the limit before the shuffle, so a hot vector does not cause skew.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("part", "vector").orderBy("id")
    )
    ranked_df = index.rows.withColumn("copy", duplicate_rank)
    return _materialize_index(
        ranked_df.filter(col("copy") <= k + 1).drop("copy"), index.router
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return vectors.finite_vectors(
        df.filter(exists(vector, lambda x: x != 0)), key, vector
    )


def _sample_by_hash(df: DataFrame, limit: int, row_count: int) -> pa.Table:
    """Collect the ``limit`` rows with the lowest hashes, pre-filtering to reduce data transfer."""
    hash_bucket = pmod(xxhash64("id", "id"), lit(max(row_count, 1)))
    return (
        df.filter(hash_bucket < 2 * limit)
        .orderBy(hash_bucket, "id")
        .limit(limit)
        .toArrow()
    )
