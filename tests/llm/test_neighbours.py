"""Tests for approximate nearest-neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from tests.llm.corpora import create_test_df, read_sample_rows
from wardsight.llm import neighbours, queries

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in sorted(vectors)], np.float64)
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.array(vectors[query_id], np.float64), axis=1
        )
        nearest = [
            idx for idx in distances.argsort(kind="stable")[:11] if ids[idx] != query_id
        ][:10]
        yield from (
            (query_id, rank, ids[idx], distances[idx])
            for rank, idx in enumerate(nearest, 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_scores_and_tie_breaking_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 200)
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 16)
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(20, 50))[rng.integers(20, size=3000)]
        + rng.normal(size=(3000, 50))
    ) * 100
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings_df = create_test_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = neighbours.build_index(embeddings_df, sample_size=1500)
    actual = sorted(
        neighbours.search(index, embeddings_df.filter("vec_id % 10 = 0")).collect()
    )

    expected = list(brute_force_knn(vectors, range(0, 3000, 10)))
    assert (
        index.sizes.sum() == len(vectors)
        and index.quantizer.probes < len(index.sizes) / 2
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        recall(*([row for row in rows if row[0] % 3] for rows in (actual, expected)))
        >= 0.95
    )
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )


def test_recall_on_sample_data(spark, sample_dir):
    vectors = dict(read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    )
    assert (
        recall(queries.nearest_neighbours(spark, sample_dir).collect(), expected) >= 0.9
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {n: [float(n), 1.0] for n in range(9)}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = create_test_df(
        spark,
        [*valid.items(), (4, valid[4]), (None, [1.0, 1.0]), *enumerate(invalid, 20)],
        EMBEDDINGS_SCHEMA,
    )
    actual = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df
    ).collect()
    assert sorted(actual) == list(brute_force_knn(valid, valid))


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_test_df(spark, [], EMBEDDINGS_SCHEMA)
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []


def test_prunes_candidate_after_first_block():
    query = np.zeros((8, 1, 16))
    candidates = np.zeros((8, 2, 16))
    candidates[0, 0, 0], candidates[:, 1, 0] = 0.9, 0.9 / math.sqrt(8)
    assert neighbours.prune_candidates(query, candidates, np.array([1.0]))[
        1
    ].tolist() == [1]
