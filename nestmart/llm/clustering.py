"""Clusters of embeddings around centroids, in whole numbers.

Each round assigns every vector to its nearest centroid and moves the centroids.  The nearest
one is found by Orchard's search: every centroid keeps the others in a list, nearest first.
A vector walks down the list of the best centroid so far and jumps to the list of any that is
closer.  It stops at a centroid over twice as far from the best one as the vector is, since
none from there on can be closer.  All arithmetic is exact, so the result depends neither on
the partitions nor on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.llm.storage import stored

#: Scaled components beyond this count as this; distances of 2,000 dimensions still fit a long.
LARGEST = 1 << 25
#: Vectors searched at a time.
BLOCK = 1 << 14


class Orchard:
    """The centroids with their lists of neighbours."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, dtype=np.int64)
        between = self.centroids[:, None, :] - self.centroids[None, :, :]
        gaps = np.einsum("ijk,ijk->ij", between, between)
        np.fill_diagonal(gaps, -1)
        order = np.argsort(gaps, axis=1, kind="stable")
        self.neighbours = order[:, 1:]
        # A squared gap g exceeds 4 * d just when (g - 1) // 4 >= d.
        self.reach = np.take_along_axis(gaps - 1 >> 2, self.neighbours, axis=1)

    def _distances(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        apart = points - self.centroids[centroids]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point, the first of equally near ones, and its squared distance."""
        rows = np.arange(len(points))
        best, place = np.zeros((2, len(points)), dtype=np.int64)
        distance = self._distances(points, best)
        visited = np.zeros((len(points), len(self.centroids)), dtype=bool)
        visited[:, 0] = True
        while True:
            rows = rows[place[rows] < self.neighbours.shape[1]]
            rows = rows[self.reach[best[rows], place[rows]] < distance[rows]]
            if not len(rows):
                return best, distance
            other = self.neighbours[best[rows], place[rows]]
            place[rows] += 1
            new = ~visited[rows, other]
            asked, other = rows[new], other[new]
            visited[asked, other] = True
            found = self._distances(points[asked], other)
            closer = (found < distance[asked]) | ((found == distance[asked]) & (other < best[asked]))
            moved = asked[closer]
            best[moved], distance[moved], place[moved] = other[closer], found[closer], 0


def _whole_numbers(dimensions: int, scale: int):
    """Vectors of the right length without nulls or non-finite numbers, as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column("vector")), dimensions))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(-1, dimensions)
            # Nulls have become NaN.
            finite = np.isfinite(values).all(axis=1)
            whole = np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype(np.int32)
            points = pa.array((row.tobytes() for row in whole), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(finite)), points], names=["id", "point"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            content = b"".join(rows.column("point").to_pylist())
            yield rows, np.frombuffer(content, dtype=np.int32).reshape(-1, dimensions).astype(np.int64)


def _sums(centroids: list[list[int]]):
    """Per task, the number and the sum of the vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(orchard.centroids)
        for _, points in _blocks(batches, len(centroids[0])):
            best, _ = orchard.nearest(points)
            counts += np.bincount(best, minlength=len(centroids))
            for cluster in range(len(centroids)):
                sums[cluster] += points[best == cluster].sum(axis=0)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    return run


def _assigned(centroids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        for rows, points in _blocks(batches, len(centroids[0])):
            best, distance = orchard.nearest(points)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(best, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    return run


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after a round: the rounded-down mean of their vectors, if they have any."""
    sums = (
        points.select("point")
        .mapInArrow(_sums(centroids), "cluster bigint, n bigint, sums array<bigint>")
        .select("cluster", "n", F.posexplode("sums").alias("position", "value"))
        .groupBy("cluster", "position")
        .agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    )
    moved = [list(centroid) for centroid in centroids]
    for row in sums.collect():  # a row for each component of each centroid
        moved[row.cluster][row.position] = row.value // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dimensions: int,
    seed: int = 0,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every vector: (id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components become ``floor(scale * x)``.  The first centroids are the vectors with the least
    SHA-256 of ``seed:id``.  Every round assigns each vector to the nearest centroid, the first
    of equally near ones, and moves each centroid that has vectors to their rounded-down mean.
    Distances are squared; the inertias sum them over the cluster and over all.  The digest is
    that of the centroid's components in decimal with commas between them.

    Vectors of another length, null ones and those with a null or non-finite component are left
    out.  Rows that repeat an id are vectors of their own; a null id is never a first centroid
    unless there are too few others.  With fewer vectors than clusters each starts one.
    """
    whole = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = whole.schema["id"].dataType.simpleString()
    points = stored(whole.mapInArrow(_whole_numbers(dimensions, scale), f"id {kind}, point binary"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.select(draw.alias("draw"), "point").orderBy(F.asc_nulls_last("draw"), "point").limit(clusters).collect()
    centroids = [np.frombuffer(row.point, dtype=np.int32).tolist() for row in first] or [[0] * dimensions]
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    found = stored(points.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance bigint"))
    inertia = [0] * len(centroids)
    for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect():
        inertia[row.cluster] = row.inertia
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    return found.select(
        F.col("id").alias(id_column),
        "cluster",
        "distance",
        F.get(F.lit(inertia).cast("array<bigint>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("bigint").alias("inertia"),
        F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"),
    )
