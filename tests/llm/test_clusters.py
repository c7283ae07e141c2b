"""Clusters against plain Python arithmetic that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from ledgerlens.llm import clusters


def plain_clusters(rows, size, count, rounds, seed):
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        at = [nearest(v)[1] for _, v in kept]
        for i in range(len(centroids)):
            own = [v for (_, v), a in zip(kept, at) if a == i]
            if own:
                centroids[i] = [sum(c) // len(own) for c in zip(*own)]
    return sorted((k, nearest(v)[1], nearest(v)[0]) for k, v in kept), centroids


@pytest.mark.parametrize("count", [1, 7, 100])
def test_matches_plain_arithmetic(spark, count):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(i % 4, 0.3, 6).tolist()) for i in range(80)]
    rows += [(3, rows[3][1]), (200, [0.5] * 6), (201, [0.5] * 6), (202, [-0.001] * 6), (203, None), (204, [1.0] * 5),
             (205, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (206, [math.nan] * 6), (207, [math.inf] * 6), (208, [])]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, key string, cluster int")
    found, centroids = clusters.cluster_vectors(table.repartition(5), size=6, clusters=count, rounds=3)
    want, want_centroids = plain_clusters(rows, 6, count, 3, 2)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == want_centroids


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id long, embedding array<float>")
    found, centroids = clusters.cluster_vectors(table)
    assert found.columns == ["vec_id", "cluster", "distance"]
    assert found.count() == 0 and len(centroids) == 0


def test_search_is_exact_for_large_and_equal_vectors():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-clusters.LARGEST, clusters.LARGEST, (30, 64))
    centroids[7] = centroids[3]
    vectors = np.concatenate([centroids, centroids + draw.integers(-9, 9, (30, 64)), draw.integers(-5, 5, (50, 64))])
    vectors = np.clip(vectors, -clusters.LARGEST, clusters.LARGEST)
    number, distance = clusters.Centroids.of(centroids).nearest(vectors)
    exact = ((vectors[:, None].astype(object) - centroids[None].astype(object)) ** 2).sum(axis=2)
    assert distance.tolist() == exact.min(axis=1).tolist()
    assert number.tolist() == [int(np.flatnonzero(r == r.min())[0]) for r in exact]
