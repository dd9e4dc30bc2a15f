"""Exact clustering against a plain version in Python integers."""

import hashlib
import math

import numpy as np

from tripwash.llm import centroids


def plain_clusters(rows, clusters, rounds, seed=2):
    """Every distance, no bounds, arbitrary precision."""
    points = [(k, [math.floor(256 * x) for x in v]) for k, v in rows]
    ordered = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    centres = [v for _, v in ordered[:clusters]]
    for left in range(rounds, -1, -1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in points]
        for k in range(len(centres) if left else 0):
            own = [v for (_, v), (_, cluster) in zip(points, found) if cluster == k]
            centres[k] = [sum(x) // len(own) for x in zip(*own)] if own else centres[k]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centres))]
    return sorted((k, c, d, inertia[c], sum(inertia), hashes[c]) for (k, _), (d, c) in zip(points, found))


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(8)
    middle = rng.standard_normal((6, 8))
    good = [[float(x) for x in np.float32(middle[k % 6] + rng.standard_normal(8) * 0.3)] for k in range(150)]
    good += [good[0], good[0], good[1], [0.0] * 8, [1000.0] * 8]
    odd = [None, [], [1.0] * 7, [1.0] * 9, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1e30] * 8]
    df = spark.createDataFrame([(k, v, "x") for k, v in enumerate(good + odd)], "vec_id long, embedding array<float>, key string")
    for clusters, rounds in ((7, 5), (1, 1), (500, 2)):
        got = centroids.cluster_vectors(df, width=8, clusters=clusters, rounds=rounds).collect()
        assert sorted(map(tuple, got)) == plain_clusters(list(enumerate(good)), clusters, rounds)


def test_no_usable_vector_gives_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(df).collect() == []
    assert centroids.cluster_vectors(df.limit(0)).count() == 0


def test_bounds_rule_out_centroids_without_changing_the_choice():
    rng = np.random.default_rng(3)
    vectors, middle = rng.integers(-300, 300, (400, 5)), rng.integers(-300, 300, (30, 5))
    middle[7] = middle[3]
    cluster, distance = centroids.nearest(vectors, centroids.pivot_distances(vectors, middle[:4]), middle, middle[:4])
    every = ((vectors[:, None] - middle) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
