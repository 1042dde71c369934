"""Clusters around centroids against plain searches."""

import hashlib
import math

import numpy as np

from lendwise.llm.clustering import CentroidTree, cluster_vectors


def plain(rows, clusters, rounds, width, scale, seed=2):
    """The same clusters by comparing every vector with every centroid."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(x) // len(group) for x in zip(*group)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted((i, n, d, sum(e for _, e, m in found if m == n), sum(e for _, e, _ in found),
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, d, n in found)


def test_tree_finds_the_nearest_and_breaks_ties():
    rng = np.random.default_rng(1)
    for count in (1, 4, 5, 40, 200):
        centroids = rng.integers(-3, 4, (count, 3))
        vectors = rng.integers(-5, 6, (500, 3))
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, best = CentroidTree(centroids).nearest(vectors)
        assert (number == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_clusters_match_plain_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.choice([-0.5, -0.1, 0.0, 0.3, 1.0], 4).tolist(), i) for i in range(300)]
    rows += [(3, [0.3, 0.3, 0.3, 0.3], 0)] * 3  # repeated rows
    odd = [(900, None, 0), (901, [], 0), (902, [1.0], 0), (903, [1.0, None, 0.0, 0.0], 0),
           (904, [1.0, float("nan"), 0.0, 0.0], 0), (905, [1.0, float("-inf"), 0.0, 0.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = sorted(tuple(r) for r in cluster_vectors(frame, clusters=12, rounds=3, width=4, scale=16).collect())
    assert got == plain(rows, 12, 3, 4, 16)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = cluster_vectors(frame, width=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in got] == [(0, 0, 0)] * 2
    assert cluster_vectors(frame.limit(0), width=2).count() == 0
