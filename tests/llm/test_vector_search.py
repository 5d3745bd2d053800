import math
from collections import Counter

import numpy as np
import pytest

from tagloom.llm import queries
from tagloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from tagloom.llm.vector_search import (
    IndexConfig,
    PostingIndex,
    nearest_neighbours,
    select_valid_vectors,
)
from tagloom.sources.scratch import materialize
from tests.llm.corpora import documents, read_table_rows
from tests.support import assert_same_rows, tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_top_k(
    vectors: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    top_k = {}
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        top_k |= {(query_id, vec_id): scores[vec_id] for vec_id in nearest[:k]}
    return top_k


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that each query has ``k`` distinct, ranked results with exact scores; return recall@k."""
    assert [
        row[:2] for row in sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    ] == [(query_id, rank + 1) for query_id in query_ids for rank in range(k)]
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score, _ in results}
    assert len(scores) == len(results)
    assert scores == pytest.approx(
        {(a, b): vectors[a] @ vectors[b] for a, b in scores}, rel=1e-12
    )
    return len(scores.keys() & brute_force_top_k(vectors, query_ids, k)) / len(scores)


def test_graph_search_finds_nearest_centroids_of_balanced_clusters():
    points = unit(
        np.random.default_rng(0).normal(size=(8000, 8)) + [2, 0, 0, 0, 0, 0, 0, 0]
    )
    centroids = fit_balanced_centroids(points, 250)
    nearest = (points @ centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 2 * 32

    centroid_ids, distances = CentroidGraph.over(centroids).search(
        points, 1.2, np.ones(250, int), 4
    )
    assert np.mean(centroid_ids.values[centroid_ids.starts] == nearest) > 0.99
    assert all(len(row) >= 4 and (row[4:] <= 1.2 * row[0]).all() for row in distances)


def test_boundary_vectors_are_replicated_and_most_posting_lists_are_pruned(spark):
    vectors = unit(np.random.default_rng(1).normal(size=(4000, 4)))
    valid_df = select_valid_vectors(
        documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    index = PostingIndex.build(valid_df, IndexConfig(list_vectors=32))
    replica_counts = [
        len(list_ids) for (list_ids,) in tuples(index.tables.postings.select("lists"))
    ]
    assert (
        len(replica_counts) == 4000
        and min(replica_counts) == 1
        and 1 < max(replica_counts) <= 4
    )
    ratio, recall = index.calibrate(valid_df, 10, 0.95)
    assert recall >= 0.95 and ratio < 1.5


def test_keeps_only_replicas_across_distinct_cluster_boundaries():
    centroids = unit(
        np.array([[1, 0.3, 0], [1, 0.301, 0], [1, -0.302, 0], [1, 0, 0.9]])
    )
    list_ids = assign_posting_lists(
        np.array([[1.0, 0, 0]]), np.ones(1, np.uint64), centroids, 4, 0.25
    )
    assert list_ids.values.tolist() == [0, 2]


def build_and_evaluate_index(
    spark, vectors: np.ndarray, config: IndexConfig
) -> tuple[PostingIndex, float, float]:
    """Return the index, its recall on 200 queries and its inner product count relative to brute force."""
    valid_df = materialize(
        select_valid_vectors(
            documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        )
    )
    query_ids = range(0, len(vectors), len(vectors) // 200)
    index = PostingIndex.build(valid_df, config)
    queries_df = valid_df.where(f"id % {query_ids.step} = 0")
    results_df, n_products = index.search(
        queries_df, 21, index.calibrate(queries_df, 21, 0.97)[0]
    )
    ground_truth = brute_force_top_k(vectors, query_ids, 20)
    recall = len(
        ground_truth.keys() & tuples(results_df.select("query_id", "vec_id"))
    ) / len(ground_truth)
    nodes = [
        node for level in index.tables.levels for node in tuples(level.select("links"))
    ]
    n_centroids = sum(len(links) for (links,) in nodes)
    return index, recall, (n_products / len(query_ids) + n_centroids) / len(vectors)


def clusters(n: int, n_clusters: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(n_clusters, dimension))[rng.integers(n_clusters, size=n)]
    return unit(centres + 0.2 * rng.normal(size=(n, dimension)))


def test_search_over_uniform_vectors_costs_less_than_brute_force(spark):
    vectors = unit(np.random.default_rng(4).normal(size=(8000, 64)))
    _, recall, relative_cost = build_and_evaluate_index(spark, vectors, IndexConfig())
    assert recall >= 0.9 and relative_cost < 1


def test_clusters_are_pruned_despite_large_norm_outlier(spark):
    vectors = clusters(20_000, 60, 32)
    vectors[7] *= 1000
    _, recall, relative_cost = build_and_evaluate_index(spark, vectors, IndexConfig())
    assert recall >= 0.9 and relative_cost < 0.1


def test_posting_lists_stay_bounded_with_small_sample_and_many_near_duplicates(spark):
    vectors = clusters(6000, 40, 8)
    vectors[1::3] = vectors[1] + 1e-9 * vectors[1::3]
    config = IndexConfig(list_vectors=16, max_sample_numbers=8 * 32 * 20)
    index, recall, relative_cost = build_and_evaluate_index(spark, vectors, config)
    postings = tuples(index.tables.postings.select("id", "node", "lists"))
    list_sizes = Counter(
        (node, list_id) for _, node, list_ids in postings for list_id in list_ids
    )
    assert sorted(row[0] for row in postings) == list(range(6000))
    assert len(index.tables.levels) > 1 and max(list_sizes.values()) <= 4 * 16
    assert recall >= 0.9 and relative_cost < 0.3


def test_queries_with_minority_dimension_match_vectors_of_same_dimension(spark):
    vectors = [[1.0], [2.0], [3.0], [1.0, 1.0], [0.0, 5.0]]
    df = documents(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    results_df = nearest_neighbours(df, df.where("vec_id % 3 = 0"), 1)
    assert_same_rows(results_df, [(0, 1, 2, 3.0, 1.0), (3, 1, 4, 5.0, 1.0)])


def test_recall_with_varying_norms_and_one_third_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = 2 * vectors[0]
    df = documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    config = IndexConfig(list_vectors=32, tile_numbers=25 * 500, recall_queries=150)
    results = tuples(
        nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20, layout=config)
    )
    assert validate_and_compute_recall(results, vectors, range(0, 6000, 20), 20) >= 0.9


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (-4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    df = documents(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDINGS_SCHEMA,
    )
    results_df = nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"), 20)
    assert_same_rows(
        results_df, [(0, 1, 3, 2.0, 1.0), (0, 2, 5, 2.0, 1.0), (0, 3, -4, -1.0, 1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(0, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    df = documents(spark, rows, EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(df, df.where("vec_id = 0"), 3).collect() == []


def test_embedding_neighbours_query(spark, small_tables):
    ids, vectors = zip(
        *sorted(read_table_rows(small_tables, "embeddings", "vec_id", "embedding"))
    )
    results = tuples(queries.embedding_neighbours(spark, small_tables))
    assert (
        validate_and_compute_recall(
            results, np.array(vectors), range(0, len(ids), 20), 20
        )
        >= 0.9
    )
