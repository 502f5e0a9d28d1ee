"""Tests for vantage-point tree search against brute-force nearest neighbours."""

import math

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_same_rows, collect_tuples
from trendlake.llm import queries
from trendlake.llm.kernels.vantage_tree import VantagePointTree
from trendlake.llm.neighbours import RELAXATION, build_index, nearest_neighbours, recall

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [-math.inf, 1.0, 1.0],
]


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = (
            i
            for i, vector in vectors.items()
            if i != query_id and len(vector) == len(query)
        )
        nearest = sorted(
            (math.dist(query, vectors[vec_id]), vec_id) for vec_id in candidate_ids
        )[:k]
        for rank, (distance, vec_id) in enumerate(nearest, start=1):
            yield query_id, rank, vec_id, distance


def test_search_is_exact_without_relaxation(spark):
    rng = np.random.default_rng(0)
    points = [
        *rng.normal(size=(2000, 3)).tolist(),
        *[[1.0, 2.0, 3.0]] * 1000,
        [1.0],
        [4.0],
        [2.0],
    ]
    valid_vectors = dict(enumerate(points))
    rows = [
        *valid_vectors.items(),
        *list(valid_vectors.items())[:300],
        (None, [1.0, 2.0, 3.0]),
    ]
    rows += [(-50 * i, vector) for i, vector in enumerate(INVALID_VECTORS, start=1)]
    vectors = make_embeddings_df(spark, rows).selectExpr(
        "*", "0 AS shard", "0 AS block", "0 AS score"
    )
    query_vectors = vectors.where("vec_id % 50 = 0")
    neighbours = nearest_neighbours(
        build_index(vectors), query_vectors, relaxation=1, block_values=100
    )
    assert_same_rows(
        collect_tuples(neighbours),
        brute_force_neighbours(valid_vectors, range(0, len(points), 50)),
    )


@pytest.mark.parametrize("dimensions", [4, 10, 64])
def test_relaxation_lowers_recall_but_respects_distance_bound(dimensions):
    points = np.random.default_rng(1).normal(size=(8000, dimensions))
    ids = np.arange(8000)
    tree = VantagePointTree.build(ids, points)
    query_ids = ids[::80]
    distances = np.stack(
        [np.linalg.norm(points - points[query_id], axis=1) for query_id in query_ids]
    )
    exact_top_k = np.sort(distances)[:, 1:11]
    recalls = []
    for relaxation in (1, RELAXATION, 50):
        scores = tree.search(query_ids, points[query_ids], 10, relaxation)[2].reshape(
            exact_top_k.shape
        )
        assert (scores <= relaxation * exact_top_k + 1e-12).all()
        recalls.append(np.mean(scores <= exact_top_k[:, -1:] + 1e-12))
    assert recalls[0] == 1 and recalls[1] >= 0.9 > recalls[2]


def test_empty_table_has_no_neighbours(spark):
    vectors = make_embeddings_df(spark, [])
    neighbours = nearest_neighbours(build_index(vectors), vectors)
    assert neighbours.isEmpty() and recall(neighbours, neighbours) == 1


def test_nearest_neighbours_query_on_sample_data(spark, sample_dir):
    neighbours = queries.nearest_neighbours(spark, sample_dir)
    assert_matches_sql(neighbours, queries.EXACT_NEIGHBOURS_SQL, sample_dir)
    assert recall(neighbours.where("rank > 1"), neighbours) == pytest.approx(0.9)
