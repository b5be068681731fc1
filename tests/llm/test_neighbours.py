"""Test nearest-neighbour search against brute-force matrix multiplication."""

import math
from heapq import nlargest

import numpy as np
import pytest

from panhouse.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from panhouse.llm.pruned_graph import (
    prepare_points,
    prepare_queries,
    beam_search,
    build_graph,
    robust_prune,
)
from panhouse.llm.queries import read_corpus_table, embedding_neighbours
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors(distribution, size):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(size, 64))
    if distribution == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (size, 1))
    if distribution == "a third nearly equal":
        vectors[::3] = vectors[0] + vectors[::3] / 100
    if distribution == "clusters":
        vectors += 3 * rng.normal(size=(40, 64))[rng.integers(40, size=size)]
    return vectors


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "a third nearly equal", "clusters"]
)
def test_recall_on_full_size_shard(shape):
    queries, vectors = np.split(generate_vectors(shape, 10_200), [200])
    points = prepare_points(vectors)
    beams = beam_search(
        points, build_graph(points, 32, 64, 1.2), prepare_queries(queries), 128
    )
    exact = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(exact, beams, strict=True)])
        >= 0.9
    )


@pytest.mark.parametrize(("slack", "expected"), [(1.0, [1, 3, -1]), (2.0, [1, 3, 2])])
def test_robust_prune_drops_occluded_neighbour(slack, expected):
    angles = np.radians([0, 10, 30, -20])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[2, 1, 0, 3, 1, -1]]), 3, slack
    )
    assert neighbours.tolist() == [expected]


def test_finds_nearest_neighbours_across_shards_and_blocks(spark):
    vectors = generate_vectors("even", 3000).astype(np.float32).astype(float)
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(embeddings, shard_rows=1000)
    queries = embeddings.filter("vec_id < 60")
    exact = find_exact_neighbours(index, queries, 10, block_rows=25)
    dot_products = vectors[:60] @ vectors.T - 1e9 * np.eye(60, 3000)
    ranked = exact.orderBy("query_id", "rank").collect()
    assert [row.vec_id for row in ranked] == np.argsort(-dot_products)[
        :, :10
    ].ravel().tolist()
    assert index.count() == 3000
    assert (
        compute_recall(
            find_nearest_neighbours(index, queries, 10, block_rows=25), exact
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *((vec_id, [1.0, 0.0]) for vec_id in range(500, 0, -1)),
        *enumerate(invalid_vectors, 600),
        *[(700, [2.0, 5.0])] * 2,
        (701, [1.0, 1.0, 1.0]),
        (702, [-3.0, 0.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    queries = embeddings.filter("vec_id IN (1, 700, 701) OR vec_id BETWEEN 600 AND 699")
    assert sorted(
        find_nearest_neighbours(build_index(embeddings, 200), queries, 3).collect()
    ) == [
        (1, 1, 700, 2.0),
        (1, 2, 2, 1.0),
        (1, 3, 3, 1.0),
        (700, 1, 1, 2.0),
        (700, 2, 2, 2.0),
        (700, 3, 3, 2.0),
        (701, 1, 702, -3.0),
    ]
    assert find_nearest_neighbours(
        build_index(embeddings.limit(0)), queries, 3
    ).isEmpty()


def test_query_has_exact_scores_and_high_recall(spark, season_dir):
    rows = read_corpus_table(spark, season_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    expected = {
        (query_id, neighbour_id)
        for query_id in vectors
        if query_id % 20 == 0
        for neighbour_id in nlargest(
            20, vectors.keys() - {query_id}, lambda i: vectors[i] @ vectors[query_id]
        )
    }
    actual = embedding_neighbours(spark, season_dir).collect()
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )
