"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same.

Vectors are put on an integer grid. The distances of a vector to a few fixed pivots place it as
the apex of a simplex over them, in as many coordinates as there are pivots (n-simplex
projection). Between two apexes, the distance of the vectors is at least their Euclidean
distance and at most the one with the second apex mirrored at the pivots' plane. Apexes of
vectors are computed once; in each round these bounds rule most centroids out, and the exact
integer distance decides among the others.

Only centroids and their sums, ``clusters`` times ``dims`` numbers, pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.scratch import Scratch

#: Components must be smaller than this, so that squared distances fit into 64 bits.
LARGEST = float(1 << 20)
PIVOTS = 8
#: Pairs of vector and centroid whose bounds are computed at once.
PAIRS_AT_ONCE = 1 << 19


class Simplex:
    """Pivots taken from ``candidates`` in order, without those that lie (almost) in the plane of
    the ones before, and the projection to coordinates over them."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        self.origin, legs, corners = candidates[0].astype(float), [], []
        for leg in candidates[1:] - candidates[0]:
            leg = leg.astype(float)
            along = np.array([leg @ other for other in legs])
            corner = np.linalg.solve(np.array([c[: len(legs)] for c in corners]), along) if legs else along
            height = leg @ leg - corner @ corner
            if len(legs) < most - 1 and height > 1e-3 * max(1.0, leg @ leg):
                corners = [np.append(c, 0.0) for c in corners] + [np.append(corner, np.sqrt(height))]
                legs.append(leg)
        self.pivots = np.array([self.origin, *(leg + self.origin for leg in legs)])
        self.corners = np.array(corners).reshape(len(legs), len(legs))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of ``vectors`` from their distances to the pivots; the last is the height."""
        squared = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        along = (squared[:, :1] + (self.corners**2).sum(axis=1) - squared[:, 1:]) / 2
        flat = np.linalg.solve(self.corners, along.T).T if len(self.corners) else along
        return np.c_[flat, np.sqrt(np.maximum(squared[:, 0] - (flat**2).sum(axis=1), 0))]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest centroid (of equally near ones the first) and the squared distance."""
    flat = sum((apexes[:, i, None] - ends[:, i]) ** 2 for i in range(apexes.shape[1] - 1))
    lower, upper = flat + (apexes[:, -1:] - ends[:, -1]) ** 2, flat + (apexes[:, -1:] + ends[:, -1]) ** 2
    rounding = 1e-6 * (1 + (apexes**2).sum(axis=1) + (ends**2).sum(axis=1).max())
    row, centroid = np.nonzero(lower <= (upper.min(axis=1) + rounding)[:, None])
    gap = vectors[row] - centroids[centroid]
    squared = np.einsum("ij,ij->i", gap, gap)
    order = np.lexsort((centroid, squared, row))
    best = order[np.searchsorted(row[order], np.arange(len(vectors)))]
    return centroid[best], squared[best]


@dataclass
class Clusters:
    """``members`` has a row for each vector: its id, ``cluster`` and squared ``distance``."""

    members: DataFrame
    centroids: np.ndarray


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[tuple]:
    """Slices of the placed vectors with their grid values, cluster and distance."""
    ends, rows = simplex.apexes(centroids), max(1, PAIRS_AT_ONCE // len(centroids))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            grid = _matrix(part["grid"], np.int64)
            yield part, grid, *nearest(grid, _matrix(part["apex"], float), centroids, ends)


def on_grid(vectors: DataFrame, dims: int, scale: int, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """``id_col`` and ``grid``, each component times ``scale`` rounded down. Vectors of another
    length, or with a component that is null, not finite or not below ``LARGEST``, are left out."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    grid = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size(vector_col) == dims) & usable).select(id_col, grid.alias("grid"))


def cluster_vectors(
    vectors: DataFrame, scratch: Scratch, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
    vector_col: str = "embedding", id_col: str = "vec_id",
) -> Clusters:
    """Assign every usable vector to the nearest of ``clusters`` centroids.

    Centroids start as the vectors with the smallest hash of ``seed`` and id. Each round assigns
    all vectors and moves every centroid to the mean of its own, rounded down; one without
    vectors stays. With fewer vectors there are fewer clusters, with none an empty result. Rows
    that repeat an id are vectors of their own; those without one start no cluster while others can."""
    grid = on_grid(vectors, dims, scale, vector_col, id_col)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    starts = grid.orderBy(by_hash.asc_nulls_last(), "grid").limit(clusters).collect()
    id_type = f"{id_col} {grid.schema[id_col].dataType.simpleString()}"
    member = f"{id_type}, cluster int, distance long"
    if not starts:
        return Clusters(scratch.spark.createDataFrame([], member), np.zeros((0, dims), np.int64))
    centroids = np.array([r.grid for r in starts], dtype=np.int64)
    simplex = Simplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["grid"], np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32), apexes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "apex"])

    placed = scratch.keep(grid.mapInArrow(place, f"{id_type}, grid array<int>, apex array<double>"), "placed")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids, simplex):
            yield pa.RecordBatch.from_arrays([part[id_col], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], [id_col, "cluster", "distance"])

    return Clusters(scratch.keep(placed.mapInArrow(assign, member), "members"), centroids)


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round. Tasks add up their own vectors first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, grid, cluster, _ in _assigned(batches, centroids, simplex):
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(grid[order], first)
            counts += np.bincount(cluster, minlength=len(centroids))
        cluster, dim = np.nonzero(np.broadcast_to(counts[:, None] > 0, sums.shape))
        columns = [cluster, dim, sums[cluster, dim], counts[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "dim", "total", "n"])

    parts = placed.mapInArrow(add_up, "cluster long, dim long, total long, n long")
    means = parts.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"), F.sum("n").alias("n"))
    out = centroids.copy()
    for r in means.collect():
        out[r.cluster, r.dim] = int(r.total) // r.n
    return out
