"""Clusters against k-means written out row by row."""

from __future__ import annotations

import hashlib
import math
import random

from ledgerlens.llm.centroids import cluster_vectors


def plain(vectors: dict[int, list[float]], k: int, rounds: int, scale: float) -> dict[int, tuple]:
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(p) for i, p in points.items()}
    total = sum(d for d, _ in found.values())
    return {i: (n, d, sum(e for e, m in found.values() if m == n), total,
                hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in found.items()}


def check(spark, vectors, k, rounds, scale, odd=()):
    size = len(next(iter(vectors.values())))
    df = spark.createDataFrame([*((i, v, "x") for i, v in vectors.items()), *odd], "vec_id long, embedding array<double>, cluster string")
    got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(df.repartition(5), k, rounds, size, scale).collect()}
    assert got == plain(vectors, k, rounds, scale)


def test_clusters_equal_plain_kmeans(spark):
    r = random.Random(5)
    middles = [[r.gauss(0, 3) for _ in range(6)] for _ in range(9)]
    vectors = {i: [x + r.gauss(0, 1) for x in r.choice(middles)] for i in range(1500)}
    vectors |= {i: middles[0] for i in range(1500, 2300)}  # a third of the rows are equal
    odd = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0] * 5, "x"), (9004, [None] + [1.0] * 5, "x"),
           (9005, [math.nan] + [1.0] * 5, "x"), (9006, [math.inf] + [1.0] * 5, "x")]
    check(spark, vectors, 12, 7, 64, odd)


def test_ties_large_components_and_few_vectors(spark):
    r = random.Random(6)
    check(spark, {i: [float(r.randrange(3)), float(r.randrange(3))] for i in range(300)}, 8, 4, 1)
    check(spark, {i: [r.uniform(-2e8, 2e8), r.uniform(-2e8, 2e8)] for i in range(300)}, 5, 4, 1)
    check(spark, {1: [0.5, 1.0], 2: [0.5, 1.0], 3: [9.0, 9.0]}, 16, 3, 64)


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found = cluster_vectors(df, 4, 2, 3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert found.count() == 0
