"""Tests for approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from curbline.llm import queries
from curbline.llm.kd_tree import KdTree
from curbline.llm.neighbours import (
    build_index,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tests.helpers import make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result, vectors, query_ids, k=10):
    """Return recall@k after validating ranks, ordering and scores. A vector's id is its index in `vectors`."""
    rows, hits = collect_rows(result), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        neighbours = [
            (score, vec_id) for _, _, vec_id, score in rows[k * i : k * i + k]
        ]
        assert neighbours == sorted(neighbours)
        assert [score for score, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id in neighbours], rel=1e-12
        )
        distances[query_id] = math.inf
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / len(rows)


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*args) for args in ((0.95, 1), (0.99, 8), (0.5, 15))
    ]
    assert quantiles == pytest.approx([3.8415, 20.0902, 14.3389], abs=1e-4)


def test_kd_tree_yields_all_points_nearest_first():
    points = np.vstack(
        [np.random.default_rng(1).normal(size=(3000, 4)), np.ones((1500, 4))]
    )
    batches = list(KdTree(points, leaf_size=16).nearest_first(np.zeros(4)))
    assert sorted(np.concatenate([indices for indices, _, _ in batches])) == list(
        range(len(points))
    )
    for (_, _, frontier), (_, distances, next_frontier) in zip(batches, batches[1:]):
        assert ((frontier <= distances) & (distances <= next_frontier)).all()


def test_recall_with_many_blocks_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
        + rng.normal(0, 0.3, (3000, 24))
    ).astype("f4")
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, block_rows=200, sample_rows=500)
    assert index.vectors.count() == 3000 and index.parts.max() >= 5
    assert (
        compute_recall(
            find_nearest_neighbours(index, vectors_df.where("vec_id % 50 = 0")),
            vectors,
            range(0, 3000, 50),
        )
        >= 0.97
    )


def test_query_recall_on_sample_embeddings(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = np.array(
        [
            row[1]
            for row in collect_rows(
                queries.read(spark, data_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.97
    )


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [(0, [1, 0]), (9, [1, 0]), (9, [1, 0]), (2, [1, 3]), (1, [1, -3])]
    invalid_rows = [
        (3, None),
        (4, [0, 0]),
        (5, [1, None]),
        (6, [1, math.nan]),
        (7, [-math.inf, 1]),
        (8, [1, 0, 0]),
    ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*valid_rows, *invalid_rows, (10, []), (None, [1, 0])]
    ).selectExpr("*", "'x' AS cell")
    result = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id NOT IN (1, 2)")
    )
    assert collect_rows(result) == [
        (0, 1, 9, 0.0),
        (0, 2, 1, 3.0),
        (0, 3, 2, 3.0),
        (9, 1, 0, 0.0),
        (9, 2, 1, 3.0),
        (9, 3, 2, 3.0),
    ]
    assert (
        collect_rows(
            find_nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df)
        )
        == []
    )
