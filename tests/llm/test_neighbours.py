"""Test nearest-neighbour graph construction and search against brute force."""

import math

import numpy as np
import pytest

from framelens.llm.neighbours import NeighbourGraph
from framelens.runtime import create_local_df
from tests.support import assert_same_rows, rows


def make_vectors_df(spark, pairs):
    return create_local_df(
        spark, pairs, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def brute_force_neighbours(vectors: dict, queries: dict, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id, query in sorted(queries.items()):
        query = np.array(query, np.float64)
        scores = (
            (matrix * query).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / math.hypot(*query)
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def test_recall_with_sparse_graph_dense_cluster_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3_000, 12)).astype(np.float32)
    matrix[::3] = matrix[0]
    matrix[1:600:3] = matrix[1] + 0.05 * matrix[1:600:3]
    vectors = dict(enumerate(matrix.tolist()))
    unindexed = rng.normal(size=(20, 12)).astype(np.float32).tolist()
    queries = {i: vectors[i] for i in range(0, 3_000, 50)} | dict(
        enumerate(unindexed, 9_000)
    )

    graph = NeighbourGraph.build(make_vectors_df(spark, vectors.items()), degree=10)
    neighbours = rows(
        graph.search(make_vectors_df(spark, queries.items()), k=5, beam_width=20)
    )
    expected = {
        (q, v): score for q, _, v, score in brute_force_neighbours(vectors, queries, 5)
    }
    hits = [
        (score, expected[q, v]) for q, _, v, score in neighbours if (q, v) in expected
    ]
    assert len(neighbours) == len(expected) and len(hits) >= 0.97 * len(expected)
    assert all(score == pytest.approx(exact, abs=1e-14) for score, exact in hits)
    assert [v for q, _, v, _ in neighbours if q in (0, 150)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]
    assert graph.nodes.selectExpr("count(*)", "max(size(links)) <= 20").first() == (
        2_001,
        True,
    )


def recall(neighbours_df, vectors: dict, queries: dict, k: int) -> float:
    expected = {(q, v) for q, _, v, _ in brute_force_neighbours(vectors, queries, k)}
    return len(expected & {(q, v) for q, _, v, _ in rows(neighbours_df)}) / len(
        expected
    )


def test_undersized_beam_is_widened_for_all_queries(spark):
    matrix = np.random.default_rng(0).normal(size=(600, 64)).astype(np.float32)
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    neighbours_df = NeighbourGraph.build(vectors_df, degree=8).search(
        vectors_df, k=5, beam_width=12
    )
    assert recall(neighbours_df, vectors, vectors, 5) >= 0.93


def test_search_reaches_disconnected_clusters(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16)).astype(np.float32)
    matrix = rng.normal(np.repeat(centres, 10, axis=0), 0.05).astype(np.float32)
    vectors = dict(enumerate(matrix.tolist()))
    queries = dict(enumerate(centres.tolist(), 9_000))
    graph = NeighbourGraph.build(make_vectors_df(spark, vectors.items()), degree=6)
    assert (
        recall(
            graph.search(make_vectors_df(spark, queries.items()), k=5),
            vectors,
            queries,
            5,
        )
        == 1
    )


def test_finds_neighbours_across_dense_clusters_in_small_table(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(np.repeat(rng.normal(size=(12, 8)), 5, axis=0), 0.05)
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    neighbours_df = NeighbourGraph.build(vectors_df).search(vectors_df, k=5)
    assert_same_rows(rows(neighbours_df), brute_force_neighbours(vectors, vectors, 5))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 2.0], 2: [0.0, -1.0], 3: [-(2.0**120), 2.0**120]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    pairs = [*valid.items(), (0, valid[0]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    vectors_df = make_vectors_df(spark, pairs).selectExpr(
        "*", "1 AS node", "2 AS code", "3 AS query_id"
    )
    neighbours_df = NeighbourGraph.build(vectors_df).search(vectors_df, k=5)
    assert_same_rows(rows(neighbours_df), brute_force_neighbours(valid, valid, 5))


@pytest.mark.parametrize("pairs", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, pairs):
    vectors_df = make_vectors_df(spark, pairs)
    neighbours_df = NeighbourGraph.build(vectors_df).search(vectors_df, k=5)
    assert (neighbours_df.columns, neighbours_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )
