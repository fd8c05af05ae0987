"""K-means over integer vectors with lookup tables instead of multiplications.

Components are scaled and floored to integers, so few distinct values occur in each
dimension. For every dimension, each value that occurs and each centroid, the squared
difference is tabulated once; a vector's distances are then gathered from the tables
and added up. All sums are integers, so results don't depend on the order of rows or
tasks.

Vectors never move: each task assigns its own and reports only counts and sums per
centroid, so thousands of copies of one vector cost what other vectors cost. The
centroids, ``k`` times ``dims`` numbers, are all that the session's driver holds.

Vectors that are null, have another number of components, or have a null or
non-finite one are left out. Repeated rows count each. Integers too large for squared
distances of 63 bits count as the largest that fit. Vectors at equal distance go to the
centroid with the smaller number; a centroid without vectors stays where it is. With
fewer than ``k`` vectors each is a centroid; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import map_arrow
from blotter.storage import stored

#: Vectors whose distances are gathered at once in a task.
CHUNK = 4096


def _largest(dims: int) -> int:
    """Largest integer whose squared distances over all dimensions fit a long."""
    return min(math.isqrt((1 << 62) // dims) // 2, (1 << 31) - 1)


def integer_vectors(df: DataFrame, dims: int, vector: str = "embedding", key: str = "vec_id", scale: int = 256) -> DataFrame:
    """``key`` and ``packed``, the 32-bit integers floor(scale * x) of every usable vector."""
    limit = _largest(dims)

    def pack(batches):
        for batch in batches:
            numbers = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            packed = np.clip(np.floor(scale * numbers), -limit, limit).astype(np.int32)
            rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * dims), batch.num_rows, [None, pa.py_buffer(packed.tobytes())])
            yield pa.RecordBatch.from_arrays([batch["key"], rows.cast(pa.binary())], names=["key", "packed"])

    usable = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(usable).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return map_arrow(rows, pack, rows.select("key").schema.add("packed", "binary"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose keys hash lowest, in the order of the hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "packed").limit(k).select("packed").collect()
    return np.array([np.frombuffer(row.packed, np.int32) for row in rows], np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, places in zip(vectors.T, centroids.T, strict=True):
        occurring, at = np.unique(values, return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - places) ** 2
        distances += table.take(at, axis=0)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _chunks(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            part = batch.slice(start, CHUNK)
            yield part, np.frombuffer(b"".join(part["packed"].to_pylist()), np.int32).reshape(part.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floored mean of the vectors nearest to it."""

    def run(batches):
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, own in _chunks(batches):
            cluster, _ = nearest(own, centroids)
            order = cluster.argsort(kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            sums[found, 1:] += np.add.reduceat(own[order].astype(np.int64), starts, axis=0)
            sums[found, 0] += np.diff(np.append(starts, len(own)))
        cluster, place = np.nonzero(np.broadcast_to(sums[:, :1], sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(sums[cluster, place])], names=["cluster", "place", "total"]
        )

    totals = map_arrow(vectors.select("packed"), run, "cluster int, place int, total long").groupBy("cluster", "place")
    found = {(row.cluster, row.place): int(row.total) for row in totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    moved = centroids.copy()
    for cluster in range(len(centroids)):
        if n := found.get((cluster, 0)):
            moved[cluster] = [found[cluster, place] // n for place in range(1, centroids.shape[1] + 1)]
    return moved


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches):
        for part, own in _chunks(batches):
            cluster, distance = nearest(own, centroids)
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(cluster, pa.int32()), pa.array(distance)], names=["key", "cluster", "distance"])

    return map_arrow(vectors, run, vectors.select("key").schema.add("cluster", "integer").add("distance", "long"))


def centroid_clusters(
    df: DataFrame, k: int, rounds: int, dims: int, vector: str = "embedding", key: str = "vec_id", scale: int = 256, seed: int = 0
) -> DataFrame:
    """Per usable vector ``key``, ``cluster`` and squared ``distance``, and what its cluster is like.

    ``cluster_inertia`` and ``inertia`` add up the distances of the cluster and of all
    vectors; ``centroid`` has the integer components of the cluster's centroid.
    """
    vectors = stored(integer_vectors(df, dims, vector, key, scale), "integer_vectors")
    centroids = first_centroids(vectors, k, seed).reshape(-1, dims)
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    assigned = stored(_assigned(vectors, centroids), "assigned_vectors")
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    own = [(i, sums.get(i, 0), sum(sums.values()), centroid.tolist()) for i, centroid in enumerate(centroids)]
    clusters = df.sparkSession.createDataFrame(own, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row for each centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
