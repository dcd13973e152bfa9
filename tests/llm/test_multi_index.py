import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from tidemark.llm.multi_index import (
    build_index,
    find_embedding_neighbours,
    find_nearest_neighbours,
    iter_cells_by_distance,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    """Yield (query ID, rank, neighbour ID, distance) for each query's exact k nearest neighbours."""
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        yield from (
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        )


def assert_equal(actual_df, expected):
    rows = sorted(map(tuple, actual_df.collect()))
    assert rows == [(*row[:3], pytest.approx(row[3], rel=1e-12)) for row in expected]


def recall(actual_df, expected):
    ground_truth = {
        (query_id, neighbour_id) for query_id, _, neighbour_id, _ in expected
    }
    return len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual_df.collect()}
    ) / len(ground_truth)


def test_iterates_all_cells_in_summed_distance_order():
    distances_a = np.random.default_rng(0).random(7)
    distances_b = np.random.default_rng(1).random(5)
    assert (
        list(iter_cells_by_distance(distances_a, distances_b))
        == np.add.outer(distances_a, distances_b).argsort(None).tolist()
    )


def test_handles_skewed_cells_and_ties_across_shards(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(1, 6, (500, 5)), np.ones((300, 5))])
    points = np.concatenate([points, 2 + rng.normal(0, 1e-6, (200, 5))])
    vectors = dict(enumerate(rng.permutation(points).tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(df)
    assert index.entries.count() == len(vectors)
    neighbours_df = find_nearest_neighbours(
        index, df.filter("vec_id % 10 = 0"), recall=1.0, shard_rows=40
    )
    assert_equal(neighbours_df, brute_force_knn(vectors, range(0, 1000, 10)))


def test_recall_generalises_to_unsampled_queries(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, 5000)] + rng.normal(
        0, 0.8, (5000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id < 300"), sample_queries=50
    )
    assert 0.93 < recall(neighbours_df, brute_force_knn(vectors, range(300))) < 1


def test_handles_edge_case_rows(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 2.0], 2: [1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (1, [5.0, 5.0]),
        (None, valid[1]),
        *enumerate(invalid, 3),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "cell", "score", "vector"
    )
    assert_equal(
        find_nearest_neighbours(build_index(df), df), brute_force_knn(valid, valid)
    )


@pytest.mark.parametrize(("entries", "queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, entries, queries):
    df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert (
        find_nearest_neighbours(
            build_index(df.limit(entries)), df.limit(queries)
        ).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, samples):
    table = pq.read_table(samples / "sf0.1/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = brute_force_knn(vectors, [n for n in vectors if n % 100 == 0])
    assert recall(find_embedding_neighbours(spark, samples / "sf0.1"), expected) >= 0.95
