"""Test that vantage-point tree search is exact without relaxation and has high recall with it."""

import math
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesmart.frames import create_small_df
from salesmart.llm import neighbours
from tests.llm.examples import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        rows += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(order[:k], 1)
        ]
    return rows


def test_unrelaxed_search_is_exact_across_shards_norms_and_ties(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 4)) * rng.lognormal(size=(1500, 1))
    matrix[::3] = 9 * matrix[0]
    vectors = dict(zip(rng.permutation(1500).tolist(), matrix.tolist()))
    vectors_df = create_small_df(spark, vectors.items(), SCHEMA)
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, 1, 2000, 1000
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        vectors, range(0, 1500, 2), 5
    )


def test_relaxation_trades_recall_for_fewer_comparisons():
    matrix = np.random.default_rng(0).normal(size=(20_000, 8))
    ids = np.arange(20_000)
    tree = neighbours.VantagePointTree.grow(ids, matrix)
    exact, relaxed, very_relaxed = (
        neighbours.TreeSearch(ids[:200], matrix[:200], 20, relaxation).visit(tree)
        for relaxation in (1, neighbours.RELAXATION, 10)
    )
    assert very_relaxed.compared < relaxed.compared < exact.compared < 200 * 20_000
    relaxed_recall, very_relaxed_recall = (
        np.mean(search.scores >= exact.scores[:, -1:])
        for search in (relaxed, very_relaxed)
    )
    assert very_relaxed_recall < 0.9 < relaxed_recall


@pytest.mark.parametrize(
    ("dimensions", "length"), [(64, 10), (8, 10), (3, 2), (64, 1000)]
)
def test_recall_is_robust_to_large_norm_outliers(dimensions, length):
    matrix = np.random.default_rng(0).normal(size=(16_384, dimensions))
    ids = np.arange(16_384)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[-5:] *= length
    search = neighbours.TreeSearch(ids[:100], matrix[:100], 20, neighbours.RELAXATION)
    search.visit(neighbours.VantagePointTree.grow(ids, matrix))
    scores = matrix[:100] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert np.mean(list(map(np.isin, np.argsort(-scores)[:, :20], search.ids))) > 0.99


def test_neighbours_from_earlier_trees_prune_later_trees():
    matrix, ids = np.random.default_rng(0).normal(size=(64_000, 6)), np.arange(64_000)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    trees = [
        neighbours.VantagePointTree.grow(shard, matrix[shard])
        for shard in np.split(ids, 16)
    ]

    def search_trees(trees_to_visit, relaxation):
        initial_search = neighbours.TreeSearch(ids[:100], matrix[:100], 20, relaxation)
        return reduce(neighbours.TreeSearch.visit, trees_to_visit, initial_search)

    exact = search_trees(trees, 1)
    relaxed = search_trees(trees, neighbours.RELAXATION)
    assert (exact.ids == np.argsort(-matrix[:100] @ matrix.T)[:, 1:21]).all()
    assert exact.compared < 0.7 * sum(
        search_trees([tree], 1).compared for tree in trees
    )
    assert np.mean(relaxed.scores >= exact.scores[:, -1:]) > 0.95


def test_saved_index_supports_queries_of_any_dimension_in_new_session(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = {vec_id: rng.normal(size=3).tolist() for vec_id in range(400)}
    queries = {
        1000: [1.0, -2.0],
        1001: [0.5, 0.25, 1.0, 7.0],
        1002: [0.0, 0.0, 0.0, 1.0],
    }
    path = str(tmp_path / "index")
    new_session = spark.newSession()
    index_df = neighbours.build_index(
        create_small_df(spark, vectors.items(), SCHEMA), path, 30
    )
    assert index_df.count() == 40

    # The small block size leaves some query blocks empty.
    queries_df = create_small_df(new_session, queries.items(), SCHEMA)
    result_df = neighbours.search_index(
        new_session.read.parquet(path), queries_df, 7, 1, block_values=3
    )
    padded = {
        vec_id: [*vector, 0, 0][:4] for vec_id, vector in (vectors | queries).items()
    }
    indexed = {vec_id: padded[vec_id] for vec_id in vectors}
    expected = (
        brute_force_neighbours(indexed | {query_id: padded[query_id]}, [query_id], 7)
        for query_id in queries
    )
    assert sorted(map(tuple, result_df.collect())) == [
        row for rows in expected for row in rows
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [5, 5]),
        (1, [1, 0]),
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
    ]
    vectors_df = with_clashing_columns(
        create_small_df(spark, [*rows, (3, [-1, -1])], SCHEMA)
    )
    expected = brute_force_neighbours(
        {1: [2, 1], 2: [3, 0], 3: [-1, -1]}, [1, 2, 3], 20
    )
    assert (
        sorted(
            map(tuple, neighbours.nearest_neighbours(vectors_df, vectors_df).collect())
        )
        == expected
    )
    assert neighbours.nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert neighbours.nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    embeddings = pq.read_table(f"{large_sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result_df = neighbours.query_nearest_neighbours(spark, large_sample_dir)
    assert result_df.count() == len(expected)
    assert (
        neighbours.recall(result_df, create_small_df(spark, expected, result_df.schema))
        >= 0.95
    )
