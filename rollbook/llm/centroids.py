"""K-means over integer vectors, where most centroids are ruled out after a few Walsh-Hadamard coefficients.

The Walsh-Hadamard transform keeps distances (times the number of components) and gathers what a vector has in common
with its neighbours in the first, coarse coefficients. Differences are added up from coarse to fine. A centroid whose
sum so far exceeds what another centroid can reach at most is out; those left are compared in full. All sums are whole
numbers, so assignments and centroids are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import as_matrix, stored

# components up to this size keep every sum, over all vectors too, within 64 bits
LARGEST = 1 << 22


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row; its length must be a power of two."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([first + second, first - second], axis=2).reshape(n, size)
        half *= 2
    return rows


@cache
def coarse_to_fine(size: int) -> np.ndarray:
    """Numbers of the coefficients, those whose pattern changes sign least often first."""
    patterns = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=0) != 0).sum(axis=0), kind="stable")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller number) and squared distance to it, for each vector."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > LARGEST:
        raise ValueError(f"vector components must not exceed {LARGEST}")
    size = vectors.shape[1]
    order = coarse_to_fine(size)
    ours, theirs = walsh_hadamard(vectors)[:, order], walsh_hadamard(centroids)[:, order]
    our_rest, their_rest = (ours ** 2).sum(axis=1), (theirs ** 2).sum(axis=1)
    # every vector with every centroid still in question for it, in order
    vector, centroid = np.divmod(np.arange(len(vectors) * len(centroids)), len(centroids))
    so_far = np.zeros(len(vector), dtype=np.int64)
    start, end = 0, 1
    while start < size:
        so_far += ((ours[vector, start:end] - theirs[centroid, start:end]) ** 2).sum(axis=1)
        our_rest = our_rest - (ours[:, start:end] ** 2).sum(axis=1)
        their_rest = their_rest - (theirs[:, start:end] ** 2).sum(axis=1)
        # (a - b)^2 is at most 2a^2 + 2b^2
        at_most = so_far + 2 * (our_rest[vector] + their_rest[centroid])
        firsts = np.flatnonzero(np.diff(vector, prepend=-1))
        left = so_far <= np.minimum.reduceat(at_most, firsts)[vector]
        vector, centroid, so_far = vector[left], centroid[left], so_far[left]
        start, end = end, 2 * end
    firsts = np.flatnonzero(np.diff(vector, prepend=-1))
    return centroid[firsts], so_far[firsts] // size


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each non-empty cluster its number of vectors, then the sum of each component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in filter(len, batches):
            rows = as_matrix(batch.column("vector"))
            cluster, _ = nearest_centroids(rows, centroids)
            for number in np.unique(cluster):
                own = rows[cluster == number]
                total[number] += [len(own), *own.sum(axis=0)]
        number, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(total[number, place])],
                                         ["cluster", "place", "total"])

    sums: dict[int, list[int]] = {}
    found = vectors.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
    for row in found.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        sums.setdefault(row["cluster"], [0] * (centroids.shape[1] + 1))[row["place"]] = row["total"]
    return sums


def find_centroids(vectors: DataFrame, first: Sequence[Sequence[int]], rounds: int) -> np.ndarray:
    """Centroids after ``rounds`` of assigning the ``vector`` column's rows to them and moving them.

    A centroid moves to the mean of its vectors, rounded down in each component; one without vectors stays.
    Only sums for each cluster reach the driver. ``vectors`` is read once a round, so store it first.
    """
    centroids = np.array(first, dtype=np.int64)
    for _ in range(rounds if len(first) else 0):
        for cluster, (n, *sums) in cluster_sums(vectors, centroids).items():
            centroids[cluster] = [total // n for total in sums]
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vectors`` without ``vector``, with ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``.

    The inertias are the distances summed over the row's cluster and over all rows. An empty table gives none.
    """
    kept = [field for field in vectors.schema.fields if field.name != "vector"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, distance = nearest_centroids(as_matrix(batch.column("vector")), centroids)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(cluster, pa.int32()), pa.array(distance)],
                [*[f.name for f in kept], "cluster", "distance"])

    schema = vectors.drop("vector").schema.add("cluster", "integer").add("distance", "long")
    assigned = stored(vectors.mapInArrow(assign, schema), "clusters")
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    of_cluster = F.element_at(F.lit([inertia.get(i, 0) for i in range(len(centroids))] or [0]), F.col("cluster") + 1)
    return assigned.withColumn("cluster_inertia", of_cluster.cast("long")).withColumn(
        "inertia", F.lit(sum(inertia.values())).cast("long"))
