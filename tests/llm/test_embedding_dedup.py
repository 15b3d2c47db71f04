"""Test the pigeonhole similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.embedding_dedup import near_duplicate_vectors
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples, find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= min_cosine) & (labels[:, None] == labels)
    roots = find_connected_components(range(len(rows)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def make_clustered_embeddings(dim):
    """Generate clusters with intra-cluster cosine similarities on both sides of the threshold.

    The data is skewed: one cluster holds a third of all rows.
    """
    rng = np.random.default_rng(dim)
    centroids = rng.standard_normal((40, dim))[
        np.r_[[0] * 200, rng.integers(40, size=400)]
    ]
    noise = rng.choice([0.03, 0.09, 0.15], (600, 1)) * rng.standard_normal(
        centroids.shape
    )
    vectors = (centroids + noise) * rng.uniform(0.1, 9, (600, 1))
    vectors[::10] = vectors[0]
    return [
        (vec_id, vector.tolist(), vec_id % 7 // 6)
        for vec_id, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    ("length", "min_cosine", "tile_rows"),
    [(64, 0.98, 1024), (64, 0.98, 40), (13, 0.97, 40), (2, 0.9999, 8)],
)
def test_matches_brute_force(spark, length, min_cosine, tile_rows):
    rows = make_clustered_embeddings(length)
    embeddings_df = create_control_df(spark, rows, SCHEMA)
    result_df = near_duplicate_vectors(embeddings_df, min_cosine, tile_rows=tile_rows)
    expected = brute_force_dedup(rows, min_cosine)
    assert len({row[1] for row in expected}) > 5
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(embedding_dedup, "_join_tile", fail_if_called)
    vectors = 1 + 0.03 * np.random.default_rng(1).standard_normal((3000, 64))
    embeddings_df = create_control_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    assert {row[1:3] for row in near_duplicate_vectors(embeddings_df).collect()} == {
        (2999, 0)
    }


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
        (40, [1.0, 2.0, 0.0], 1),
        (41, [1.0, 2.0], 2),
        (42, [-1.0, -2.0], 1),
    ]
    embeddings_df = create_control_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS n_links", "2 AS digest"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, None, 40, 41, 42)
    ]
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert to_sorted_tuples(
        near_duplicate_vectors(embeddings_df).collect()
    ) == to_sorted_tuples(singletons + duplicates)


def test_empty_table(spark):
    assert near_duplicate_vectors(create_control_df(spark, [], SCHEMA)).collect() == []
