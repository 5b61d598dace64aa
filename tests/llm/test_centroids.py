"""K-means on whole numbers against a plain version in Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from kestrel.llm.centroids import cluster_vectors, nearest_centroids, vantage_tree


@pytest.mark.parametrize("size", [1, 2, 8, 60])
def test_tree_finds_the_first_of_the_nearest(size):
    rng = np.random.default_rng(size)
    centroids = rng.integers(-3, 4, (size, 3))
    centroids[size // 2] = centroids[0]
    vectors = rng.integers(-5, 6, (500, 3))
    away = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    number, distance = nearest_centroids(vantage_tree(centroids), vectors)
    assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def _expected(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    kept = [(i, [int(np.floor(float(np.float32(x)) * 1024)) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(vector: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        numbers = [nearest(v)[1] for _, v in kept]
        own = [[v for (_, v), m in zip(kept, numbers, strict=True) if m == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(group) for x in zip(*group, strict=True)] if group else c for group, c in zip(own, centroids, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((i, n, d, sum(e for _, e, m in found if m == n), total, centroids[n]) for i, d, n in found)


@pytest.mark.parametrize("clusters,rounds", [(8, 10), (3, 2), (500, 1)])
def test_clusters_match_plain_version(spark, clusters, rounds):
    rnd = random.Random(clusters)
    rows = [(i, [rnd.gauss(i % 5, 1) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)] + [rows[7], rows[7]]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 0.0, 0.0]), (2004, [float("nan")] * 4), (2005, [float("inf")] * 4)]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id bigint, embedding array<float>, cluster int, vector string")
    got = cluster_vectors(frame.repartition(3), clusters, rounds, dimensions=4).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows, clusters, rounds)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert cluster_vectors(frame).collect() == []
