"""Clustering vectors around centroids with exact integers.

Two centroids have a bisector: the plane of the points that are equally far
from both.  The side on which a vector lies tells which of the two is nearer,
and takes one product of the vector with the plane's normal.  With normals and
thresholds of all pairs at hand, a tournament of k - 1 such tests finds the
nearest of k centroids; only the winner's distance is computed.  Components are
integers, so every test, sum and distance is exact and no result depends on
the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmstar.llm.common import stored

#: Components are multiplied by this before they are rounded down.
SCALE = 1024
#: Largest size of a rounded component; up to it, all products and sums of 64 components fit 64 bits.
LARGEST = 1 << 26


class Bisectors:
    """Finds the nearest of some centroids (rows of integers) for many vectors."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids ** 2).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids[:, None] - centroids[None, :])
        self.thresholds = squares[:, None] - squares[None, :]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one if two are equally near, and its squared distance."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side < 0] = rival  # zero: on the bisector, the smaller number stays
        return best, ((vectors - self.centroids[best]) ** 2).sum(1)


def _whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and the rounded components ``x`` of vectors that can be compared."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LARGEST)  # false for NaN, which is above all numbers
    return (vectors.where((F.size("embedding") == size) & F.coalesce(F.forall("embedding", fits), F.lit(False)))
            .select("vec_id", scaled.cast("array<int>").alias("x")))


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    shared = points.sparkSession.sparkContext.broadcast(Bisectors(centroids))
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = _rows(batch, size)
            best = shared.value.nearest(x)[0]
            for c in np.unique(best):
                total[c] += x[best == c].sum(0)
            count += np.bincount(best, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    partial = points.select("x").mapInArrow(sums, "cluster int, n long, total array<long>")
    whole = partial.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(size)])
    moved = centroids.copy()
    for row in whole.where("n > 0").collect():  # one row for each centroid
        moved[row["cluster"]] = [int(row[f"t{i}"]) // row["n"] for i in range(size)]
    return moved


def _by_cluster(values: list) -> Column:
    return F.array(*map(F.lit, values))[F.col("cluster")]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors with another number of components than ``size``, with null or
    non-finite ones, or with one of 65,536 or more (whose squares would not fit
    the result) are left out.  The ``k`` vectors with the smallest SHA-256 of
    "seed:vec_id" are the first centroids; with fewer vectors there are fewer
    clusters, and without any no row.  Repeated rows count each time.
    """
    points = stored(_whole_vectors(vectors, size), "centroids")
    pick = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.orderBy(pick, "x").limit(k).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return points.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    for _ in range(rounds):
        moved = _moved(points, centroids)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    shared = points.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = shared.value.nearest(_rows(batch, size))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    found = stored(points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "centroids")
    inertia = [0] * len(centroids)
    for row in found.groupBy("cluster").agg(F.sum("distance").alias("all")).collect():
        inertia[row["cluster"]] = row["all"]
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return found.withColumns({"cluster_inertia": _by_cluster(inertia).cast("long"), "inertia": F.lit(sum(inertia)).cast("long"), "centroid_sha256": _by_cluster(digests)})
