"""Queued clustering against comparing every vector with every centroid."""

from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq

from tariffa.llm import clusters


def plain_clusters(ids, points, k=8, rounds=10):
    order = sorted(range(len(ids)), key=lambda i: sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centroids = points[order].copy()
    for _ in range(rounds):
        nearest = np.stack([((points - c) ** 2).sum(1) for c in centroids], 1).argmin(1)
        for c in set(nearest.tolist()):
            centroids[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    squares = np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)
    return {i: (int(c), int(d)) for i, c, d in zip(ids, squares.argmin(1), squares.min(1))}, centroids


def test_stored_vectors_match_full_comparison(spark, sf):
    rows = [r for r in pq.read_table(f"{sf}/embeddings.parquet").to_pylist() if r["embedding"] and len(r["embedding"]) == 64]
    points = np.floor(np.array([r["embedding"] for r in rows], np.float64) * 1024).astype(np.int64)
    expected, centroids = plain_clusters([r["vec_id"] for r in rows], points)
    got = clusters.vector_clusters(spark, sf).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected and len(got) == len(rows)
    for r in got:
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_ties_copies_and_unusable_vectors(spark):
    """Points on a small grid lie between centroids all the time."""
    grid = np.random.default_rng(0).integers(-2, 3, (300, 2)) / 1024
    rows = [(i, v.tolist()) for i, v in enumerate(grid)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None]), (903, [float("nan"), 1.0]), (904, [float("inf"), 0.0]), (905, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    expected, centroids = plain_clusters(range(300), np.floor(grid * 1024).astype(np.int64), k=5)
    found, ours = clusters.cluster_vectors(df, k=5, dims=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert (ours == centroids).all()


def test_few_large_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0]), (1, [1e30, 0.0]), (None, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    found, centroids = clusters.cluster_vectors(df, dims=2)
    assert len(centroids) == 3 and [r.distance for r in found.collect()] == [0, 0, 0]
    assert clusters.cluster_vectors(df, k=1, dims=2)[0].count() == 3
    assert clusters.cluster_vectors(df.limit(0), dims=2)[0].count() == 0
