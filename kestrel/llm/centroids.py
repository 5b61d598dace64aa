"""K-means on whole numbers, with a vantage-point tree over the centroids.

Every round puts the centroids into a vantage-point tree and hands it to all tasks. A node holds one
centroid and a radius: the centroids within the radius lie on one side, the others on the other side. A
vector walks the tree best first, from the side with the smallest lower bound of its distance, and leaves
out a side once that bound is above the distance of the best centroid so far. Distances and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

# Components from here on could push squared distances out of 64 bits.
_MOST = 1 << 27
_SLICE = 1 << 14


class _Tree(NamedTuple):
    """Nodes in the order they were built; a child of -1 is missing. ``radius`` parts near from far centroids."""

    centroids: np.ndarray
    radius: np.ndarray
    near: np.ndarray
    far: np.ndarray


def vantage_tree(centroids: np.ndarray) -> _Tree:
    """A tree with one node for each centroid; node i holds centroid i, and node 0 is the root."""
    size = len(centroids)
    tree = _Tree(centroids, np.zeros(size), np.full(size, -1), np.full(size, -1))
    waiting = [np.arange(size)]
    while waiting:
        node, *rest = waiting.pop()
        if rest:
            rest = np.array(rest)
            away = np.sqrt(((centroids[rest] - centroids[node]) ** 2).sum(axis=1).astype(float))
            tree.radius[node] = np.median(away)
            for side, inside in ((tree.near, away <= tree.radius[node]), (tree.far, away > tree.radius[node])):
                if inside.any():
                    side[node] = rest[inside][0]
                    waiting.append(rest[inside])
    return tree


def nearest_centroids(tree: _Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smallest number among ties, and its squared distance.

    All vectors walk at once, each by its own order. The bounds are rounded, so they give way by a little
    and a side that might hold an equally near centroid is always searched.
    """
    count, size = len(vectors), len(tree.centroids)
    bounds = np.full((count, size), np.inf)
    bounds[:, 0] = 0
    best, number = np.full(count, np.iinfo(np.int64).max), np.full(count, size)
    walking = np.arange(count)
    while len(walking):
        node = bounds[walking].argmin(axis=1)
        open_ = bounds[walking, node] <= np.sqrt(best[walking].astype(float)) * (1 + 1e-9) + 1e-6
        open_ &= np.isfinite(bounds[walking, node])
        walking, node = walking[open_], node[open_]
        bound = bounds[walking, node]
        bounds[walking, node] = np.inf
        away = ((vectors[walking] - tree.centroids[node]) ** 2).sum(axis=1)
        better = (away < best[walking]) | ((away == best[walking]) & (node < number[walking]))
        best[walking[better]], number[walking[better]] = away[better], node[better]
        over = np.sqrt(away.astype(float)) - tree.radius[node]
        for side, least in ((tree.near, over), (tree.far, -over)):
            has = side[node] >= 0
            bounds[walking[has], side[node[has]]] = np.maximum(bound, least)[has]
    return number, best


def _whole_vectors(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``(vec_id, vector)``: vectors of the given size without missing or non-finite numbers, as whole numbers."""

    def steps(x: Column) -> Column:
        return F.floor(x.cast("double") * scale)

    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _MOST, F.lit(False)))
    fits = rows.where((F.size("embedding") == dimensions) & usable)
    return fits.select("vec_id", F.transform("embedding", steps).cast("array<bigint>").alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _SLICE):
            part = batch.slice(at, _SLICE)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` for every vector."""
    tree = vectors.sparkSession.sparkContext.broadcast(vantage_tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, centroids.shape[1]):
            number, distance = nearest_centroids(tree.value, matrix)
            columns = [part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint")


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each non-empty cluster its number of vectors, summed distance and summed components.

    A task adds up its own vectors first and sends one row for each cluster and component.
    """
    tree = vectors.sparkSession.sparkContext.broadcast(vantage_tree(centroids))
    size, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, dimensions + 2), object)
        for _, matrix in _matrices(batches, dimensions):
            number, distance = nearest_centroids(tree.value, matrix)
            for cluster in np.unique(number):
                own = number == cluster
                sums[cluster] += [int(own.sum()), sum(distance[own].tolist()), *matrix[own].sum(axis=0).tolist()]
        used = np.flatnonzero(sums[:, 0] > 0)
        cells = [(int(c), i, str(sums[c, i])) for c in used for i in range(dimensions + 2)]
        columns = [pa.array([x[i] for x in cells], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "cell", "total"])

    cells = vectors.mapInArrow(add_up, "cluster int, cell int, total string")
    found: dict[int, list[int]] = {}
    for cluster, cell, total in cells.groupBy("cluster", "cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        found.setdefault(cluster, [0] * (dimensions + 2))[cell] = int(total)
    return {cluster: (sums[0], sums[1], sums[2:]) for cluster, sums in found.items()}


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``rows`` (vec_id, embedding) around ``clusters`` centroids.

    Takes vectors of exactly ``dimensions`` numbers, none null or non-finite, and turns each number x into
    floor(``scale`` * x). The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256. Each
    round moves every centroid to the floored mean of the vectors that are nearest to it; one without vectors stays.
    Returns ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)``: the squared distance to the final
    centroid, its sums over the cluster and over all, and that centroid. Ties go to the smaller cluster number.
    With fewer vectors than ``clusters``, each starts a cluster; without any, the result is empty. Numbers that reach
    2**27 when scaled would not fit exact distances; their vectors are left out. Clusters and dimensions bound what the driver holds.
    """
    spark = rows.sparkSession
    vectors = _whole_vectors(rows, dimensions, scale)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    kept = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
        start = kept.orderBy(lot, "vector").limit(clusters).select("vector").collect()
        if not start:
            return spark.createDataFrame([], schema)
        centroids = np.array([r["vector"] for r in start], np.int64)
        for _ in range(rounds):
            moved = centroids.copy()
            for cluster, (count, _, sums) in _totals(kept, centroids).items():
                moved[cluster] = [total // count for total in sums]
            if (moved == centroids).all():
                break
            centroids = moved
        inertia = {cluster: total for cluster, (_, total, _) in _totals(kept, centroids).items()}
    finally:
        kept.unpersist()
    about = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    summary = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return _assigned(vectors, centroids).join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding among 8, with its distance, the inertia and a digest of the centroid."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
