import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loanmart.definitions import sql_definition
from loanmart.llm import kdtree, neighbours, partition_router, queries, vectors
from loanmart.llm.vectors import TopKAccumulator
from tests.llm.support import frame
from tests.support import (
    assert_same_rows,
    read_raw_rows,
    get_sample_dir,
    to_sorted_tuples,
)

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
]


def make_embeddings_df(spark, rows):
    return frame(spark, "vec_id long, embedding array<double>", rows)


def brute_force_knn(rows, query_ids, k):
    vectors_by_id, results = dict(rows), []
    for query_id in query_ids:
        scores = []
        for vec_id, vector in vectors_by_id.items():
            score = 0
            for a, b in zip(vectors_by_id[query_id], vector):
                score += a * b
            if vec_id != query_id:
                scores.append((-score, vec_id))
        top_k = sorted(scores)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def quantize_vectors(rows):
    return [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows]


def make_skewed_vectors(count, dimension):
    """Generate random vectors with varying norms, a third of which are duplicates of one vector."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, dimension)) * rng.uniform(0.5, 2, (count, 1))
    points[::3] = points[0]
    return list(enumerate(points.tolist()))


def compute_recall(results, ground_truth):
    return len(
        {(q, v) for q, _, v, _ in results} & {(q, v) for q, _, v, _ in ground_truth}
    ) / len(ground_truth)


@pytest.mark.parametrize(
    "shard_rows", [None, 40], ids=["deep trees", "many shards and blocks"]
)
def test_exact_search_matches_brute_force(spark, shard_rows):
    rows = make_skewed_vectors(3000 if shard_rows is None else 500, 4)
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = kdtree.top_k(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), shard_rows=shard_rows
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(
        quantize_vectors(rows), range(0, len(rows), 10), 5
    )


def test_bounding_boxes_and_score_thresholds_prune_search():
    points = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))

    def count_scored_pairs(min_score):
        thresholds = {
            "floor": pa.array([min_score] * 50, pa.int64()),
            "floor_id": pa.nulls(50, pa.int64()),
        }
        accumulator = TopKAccumulator(pa.table({"query_id": range(50)} | thresholds), 5)
        return kdtree.search(np.arange(len(points)), points, points[:50], accumulator)

    assert 0 < count_scored_pairs(None) < 0.2 * 50 * len(points)
    assert count_scored_pairs(3 * 1000**2 + 1) == 0


def test_exact_search_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.0, 0.0]),
        (3, [0.5]),
        (4, [4e6 + 0.01, 1.0]),
        (5, [4e6]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, valid_rows[0], (None, [1.0, 1.0]), *INVALID_VECTORS]
    )
    embeddings_df = embeddings_df.withColumns(
        {"score": lit("old"), "id": lit(0), "shard": lit(None)}
    )
    assert to_sorted_tuples(
        kdtree.top_k(embeddings_df, embeddings_df)
    ) == brute_force_knn(quantize_vectors(valid_rows), range(1, 6), 5)


def test_exact_scores_saturate_on_int64_overflow(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1e30]), (2, [-1e30]), (3, [1e20])])
    result_df = kdtree.top_k(embeddings_df, embeddings_df.filter("vec_id = 1"))
    assert to_sorted_tuples(result_df) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, 1 - 2**63)]


def test_exact_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{get_sample_dir()}/embeddings.parquet'"
        )
        expected = connection.sql(sql_definition("exact_top_matches")).to_arrow_table()
    assert_same_rows(queries.exact_top_matches(spark, get_sample_dir()), expected)


def test_approximate_query_meets_recall_target_with_exact_scores(spark):
    raw_rows = read_raw_rows(get_sample_dir("sf0.1"), "embeddings")
    rows = [(row["vec_id"], row["embedding"]) for row in raw_rows]
    ground_truth = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    results = to_sorted_tuples(
        queries.approximate_neighbours(spark, get_sample_dir("sf0.1"))
    )
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.9
    )
    true_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in ground_truth
    }
    assert all(
        true_scores.get((query_id, vec_id), score) == score
        for query_id, _, vec_id, score in results
    )


def test_hot_vector_is_sharded_and_ties_break_by_lowest_id(spark):
    rows = make_skewed_vectors(900, 8)
    embeddings_df = make_embeddings_df(spark, rows)
    index = neighbours.build_index(embeddings_df)
    result_df = neighbours.find_nearest_neighbours(
        index, embeddings_df.filter("vec_id % 10 = 0"), 5, recall=1, shard_rows=50
    )
    assert index.sizes.sum() == 900
    assert to_sorted_tuples(result_df) == brute_force_knn(rows, range(0, 900, 10), 5)


def test_duplicates_that_cannot_reach_top_k_are_pruned_from_shards(spark, monkeypatch):
    searched_ids = []
    original_search = vectors.search_in_waves

    def spy_search(shards, *args):
        searched_ids.extend(to_sorted_tuples(shards, "id"))
        return original_search(shards, *args)

    monkeypatch.setattr(vectors, "search_in_waves", spy_search)
    rows = [*((n, [1.0, 2.0]) for n in range(500)), (500, [-1.0, 0.5])]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 250 = 0"),
        3,
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(rows, [0, 250, 500], 3)
    assert searched_ids == [(0,), (1,), (2,), (3,), (500,)]


def test_skewed_partition_is_split_even_if_it_fits_in_one_task():
    sizes = np.array([3000, *[100] * 60, 0])
    assert list(neighbours.shards_per_partition(sizes, 30_000)) == [11, *[1] * 61]
    assert list(neighbours.shards_per_partition(sizes, 80)) == [38, *[2] * 60, 1]
    assert list(neighbours.shards_per_partition(np.array([0]), 80)) == [1]


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 32)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (4000, 32)
    )
    rows = list(enumerate(partition_router.l2_normalize(points).tolist()))
    index = neighbours.build_index(make_embeddings_df(spark, rows), sample_rows=2000)
    sample_queries = pa.table(dict(zip(["id", "vector"], zip(*rows[::40]))))
    recall_curve = neighbours.recall_by_probes(index, sample_queries, 20)
    assert len(recall_curve) > 50 and recall_curve[4] > 0.9 and recall_curve[-1] == 1


def test_graph_partitioning_is_balanced_with_low_edge_cut():
    rng = np.random.default_rng(4)
    points = partition_router.l2_normalize(rng.normal(size=(2000, 4)))
    graph = partition_router.neighbour_graph(points)
    partition_ids = partition_router.balanced_partition(points, graph, 10, rng)
    assert np.bincount(partition_ids).max() <= 210
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.7


def test_approximate_search_returns_all_candidates_for_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1e-30]), (4, [3e38, -3e38])]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, valid_rows[0], (5, [0.0, -0.0]), (6, []), *INVALID_VECTORS]
    )
    embeddings_df = embeddings_df.withColumns({"part": lit("old"), "vector": lit(0)})
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df), embeddings_df
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(valid_rows, range(1, 5), 20)


def test_search_returns_no_rows_for_empty_embeddings_or_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0, 2.0])])
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ):
        assert kdtree.top_k(embeddings_df, queries_df).count() == 0
        assert (
            neighbours.find_nearest_neighbours(
                neighbours.build_index(embeddings_df), queries_df
            ).count()
            == 0
        )
