"""Test the similarity join and top-k search against brute-force implementations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import reference_components, sample, with_conflicting_columns
from tickflow.llm import queries, subspace_join, top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
VECTORS_SCHEMA = "vec_id long, vector array<long>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def make_clustered_vectors(seed: int, count: int, dim: int, noise: float) -> np.ndarray:
    """Generate vectors with a third in one cluster and the rest spread across many clusters."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 4, dim))
    cluster_ids = rng.integers(len(centroids), size=count) * (np.arange(count) % 3 > 0)
    points = centroids[cluster_ids] + noise * rng.normal(size=(count, dim))
    return points * rng.lognormal(size=(count, 1))


@pytest.mark.parametrize(
    "width, cosine, tile_rows", [(64, 0.98, 2048), (20, 0.98, 40), (3, 0.9, 60)]
)
def test_near_duplicates_match_brute_force(spark, width, cosine, tile_rows):
    points = make_clustered_vectors(width, 500, width, noise=0.15)
    points[400:430] = points[0]
    labels = (np.arange(500) % 10 == 7).astype(int)
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= cosine)
        & (labels == labels[:, None])
        & ~np.eye(500, dtype=bool)
    )
    groups = reference_components(range(500), np.argwhere(adjacency).tolist())

    rows = list(zip(range(500), points.tolist(), labels.tolist()))
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "key", "node", "cell", "kept"
    )
    actual = sorted(
        collect_tuples(subspace_join.near_duplicates(vectors_df, cosine, tile_rows))
    )
    assert actual == [
        (i, adjacency[i].sum(), groups[i], groups[i] == i) for i in range(500)
    ]


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    unmatched = [
        (i, vector, 0)
        for i, vector in enumerate([*INVALID_VECTORS, [0.0, 0.0], []] * 2)
    ]
    unmatched += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    scaled = [
        (30, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
        *[(32, [1.0, 2.0], 0)] * 2,
    ]
    vectors_df = make_df(
        spark, [*unmatched, *scaled, (None, [1.0, 2.0], 0)], EMBEDDINGS_SCHEMA
    )
    assert collect_tuples(subspace_join.near_duplicates(vectors_df), "vec_id") == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in unmatched),
        *((vec_id, 3, 30, vec_id == 30) for vec_id, *_ in scaled),
    ]


def brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    def clamped_dot(left: list[int], right: list[int]) -> int:
        return max(-(2**63), min(sum(x * y for x, y in zip(left, right)), 2**63 - 1))

    results = []
    for query_id, query in query_rows:
        nearest = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(nearest, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("width, same_length", [(16, False), (3, True)])
def test_search_matches_brute_force(spark, width, same_length):
    points = make_clustered_vectors(width, 3000, width, noise=0.3)
    if same_length:
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[100:200], points[40] = points[0], 0
    rows = list(enumerate(np.floor(100 * points).astype(int).tolist()))
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "length", "shard", "block", "score"
    )
    result_df = top_k.search(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, 1100, block_rows=80
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(rows[::20], rows, 10)


def test_search_handles_few_rows_mixed_dimensions_and_overflow(spark):
    rows = [
        (0, [1, 2]),
        (1, [-3]),
        (2, []),
        (3, [2**40, 1, 5]),
        (4, [2**20 + 1, 2**61]),
        (1, [-3]),
    ]
    vectors_df = make_df(
        spark, [*rows, (5, None), (6, [1, None]), (None, [9, 9])], VECTORS_SCHEMA
    )
    result_df = top_k.search(vectors_df, vectors_df, k=10, shard_rows=2)
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(rows[:-1], rows, 10)


def test_shards_pruned_by_all_queries_are_not_replicated(spark, monkeypatch):
    def spy_copies_for(visits, probes):
        replicas_df = original_copies_for(visits, probes)
        replica_counts.append(replicas_df.count())
        return replicas_df

    replica_counts = []
    original_copies_for = top_k._copies_for
    monkeypatch.setattr(top_k, "_copies_for", spy_copies_for)
    rows = [(i, [1000 + i, i] if i < 20 else [i % 7, 1]) for i in range(400)]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_k.search(
        vectors_df.where("vec_id < 20"), vectors_df, 3, shard_rows=40, block_rows=10
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(rows[:20], rows, 3)
    assert replica_counts[0] < len(rows) / 2 and replica_counts[1] == 0


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors_df = make_df(
        spark,
        [(0, v, 0) for v in [[0.5, -0.0001, 1e300], *INVALID_VECTORS]],
        EMBEDDINGS_SCHEMA,
    )
    actual = collect_tuples(vectors_df.select(top_k.quantize("embedding", 1024)))
    assert actual == [([512, -1, 2**63 - 1],), *[(None,)] * len(INVALID_VECTORS)]


def test_nearest_embeddings_matches_brute_force(spark):
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector, _ in sample("embeddings")
    ]
    result_df = queries.nearest_embeddings(spark, data_dir("sf0.001"))
    query_rows = [row for row in rows if row[0] % 100 == 0]
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(query_rows, rows, 10)
