"""Clusters of embeddings around centroids, in exact integer arithmetic.

Every component becomes the integer floor(scale * x), so that distances, ties and
centroids come out alike on any cluster.  Each round builds a vantage-point tree over
the centroids and broadcasts it.  A vector searches the tree best first: of the
nodes not yet seen, it takes the one with the lowest bound on the distance of the
centroids below, until that bound exceeds the distance of the best centroid found.  A
bound equal to that distance is still followed, as a tie goes to the smaller number.

Only vectors with ``width`` components are clustered; left out are null ones and those
with a component that is null, not finite or too large for exact distances
(MOST).  Rows repeated with one vec_id count as separate vectors, and one without a
vec_id is clustered like any other.  A table with fewer vectors than centroids asked
for has that many centroids, and an empty one gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.work import written

#: Centroids of a node that are compared one by one.
LEAF = 4

#: Bound on integer components: the squared distance of 64 of them still fits a long.
MOST = 1 << 27

#: Room for the rounding of square roots in bounds.
ROUNDING = 1e-9


class CentroidTree:
    """A vantage-point tree; node i holds ``members[i]`` and ``children[i]``.

    The first member of an inner node is its vantage point.  A child comes with the
    least and greatest distance of its centroids from that point.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.members: list[list[int]] = []
        self.children: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        self.children.append([])
        if numbers.size <= LEAF:
            self.members.append(numbers.tolist())
            return node
        self.members.append([int(numbers[0])])
        far = np.sqrt(self._squares(self.centroids[numbers[1:]], numbers[0]))
        order = np.argsort(far, kind="stable")
        for part in np.array_split(order, 2):
            self.children[node].append((self._grow(numbers[1:][part]), far[part].min(), far[part].max()))
        return node

    def _squares(self, vectors: np.ndarray, number: int) -> np.ndarray:
        apart = vectors - self.centroids[number]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.members)), np.inf)
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while rows.size:
            nodes = bounds[rows].argmin(axis=1)
            lowest = bounds[rows, nodes]
            open_ = lowest <= np.sqrt(best[rows]) * (1 + ROUNDING) + ROUNDING
            rows, nodes, lowest = rows[open_], nodes[open_], lowest[open_]
            bounds[rows, nodes] = np.inf
            for node in np.unique(nodes):
                at = nodes == node
                here, below = rows[at], lowest[at]
                for member in self.members[node]:
                    squares = self._squares(vectors[here], member)
                    nearer = (squares < best[here]) | ((squares == best[here]) & (member < number[here]))
                    best[here[nearer]], number[here[nearer]] = squares[nearer], member
                for child, least, greatest in self.children[node]:
                    far = np.sqrt(squares)
                    bounds[here, child] = np.maximum(below, np.maximum(far - greatest, least - far))
        return number, best


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _tallied(tree, width: int):
    """Task code that sums the vectors of each cluster."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(tree.value.centroids), np.int64)
        total = np.zeros((count.size, width), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            number, _ = tree.value.nearest(vectors)
            np.add.at(total, number, vectors)
            count += np.bincount(number, minlength=count.size)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["cluster", "count", "total"])
    return tally


def _assigned(tree, width: int):
    """Task code that names each vector's cluster and squared distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, squares = tree.value.nearest(_matrix(batch["vector"], width))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(squares)],
                ["vec_id", "cluster", "distance"])
    return assign


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and vector of the rows that can be clustered."""
    value = F.col("embedding").cast("array<double>")
    scaled = F.transform(value, lambda x: x * scale)
    usable = (F.size(value) == width) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < MOST))
    return (vectors.where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """One row per clustered vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The first centroids are the vectors whose ids, behind ``seed``, have the smallest
    SHA-256.  A round moves each centroid to the floor of its vectors' mean; one without
    vectors stays.  ``distance`` is squared, and the inertias are its sums over the
    cluster and over all.
    """
    context = vectors.sparkSession.sparkContext
    rows = written(integer_vectors(vectors, width, scale), "integer-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        tree = context.broadcast(CentroidTree(centroids))
        sums = (rows.select("vector").mapInArrow(_tallied(tree, width), "cluster int, count long, total array<long>")
                .select("cluster", "count", F.posexplode("total").alias("at", "total"))
                .groupBy("cluster", "at")
                .agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        for cluster, at, count, total in sums.collect():
            centroids[cluster, at] = int(total) // count
        tree.unpersist()
    tree = context.broadcast(CentroidTree(centroids))
    found = written(rows.mapInArrow(_assigned(tree, width), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per centroid, so the broadcast is bounded by their number.
    facts = vectors.sparkSession.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist()) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
