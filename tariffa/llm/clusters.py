"""Exact k-means that looks again only at vectors whose nearest centroid may have changed.

For every vector the gap between its distance to the second nearest and to the nearest
centroid is known.  Each cluster keeps its vectors in a queue ordered by that gap plus the
drift its centroids had accumulated when the vector was queued.  Once the drift has passed
a key, the gap may be used up: that vector is taken off the queue and compared with all
centroids again.  All others keep their cluster without being read.

The queues are stored tables sorted by cluster and key.  A round appends the vectors it has
looked at again; since drift only grows, entries below the last drift are spent, and a
range of keys finds the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import stored, table
from tariffa.session import run_dir

SCALE = 1024
# Larger components count as this one, so that squared distances fit 64 bits.
LIMIT = 1 << 27
QUEUE = "vec_id long, vector array<long>, cluster int, before int, key double"
_ROWS = 1 << 14


def quantised(vectors: DataFrame, dims: int, id_col: str, vector_col: str) -> DataFrame:
    """Vectors of ``dims`` finite components as whole numbers, ``floor(1024 * x)``."""
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(
        (F.size(x) == dims) & finite, whole).alias("vector")).filter(F.col("vector").isNotNull())


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded id has the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column per centroid."""
    return np.stack([np.square(points - c).sum(axis=1) for c in centroids], axis=1)


def assign(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Queue entries for the nearest centroids of ``rows`` (``vec_id``, ``vector`` and ``cluster`` so far)."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            squares = _distances(_matrix(batch.column(1), centroids.shape[1]), centroids)
            cluster = squares.argmin(axis=1)  # of several equals the first
            own = cluster[:, None]
            first = np.sqrt(np.take_along_axis(squares, own, 1)[:, 0])
            np.put_along_axis(squares, own, np.iinfo(np.int64).max, 1)
            second = np.sqrt(squares.min(axis=1))
            # A little under the true gap, so that rounding and ties never leave a vector queued too long.
            gap = np.maximum(second - first - 1e-6 - 1e-9 * (first + second), 0)
            yield pa.record_batch({
                "vec_id": batch.column(0), "vector": batch.column(1), "cluster": pa.array(cluster, pa.int32()),
                "before": batch.column(2), "key": pa.array(gap + drift[cluster], pa.float64())})

    return rows.select("vec_id", "vector", "cluster").mapInArrow(nearest, QUEUE)


def changed_totals(queued: DataFrame, k: int, dims: int) -> np.ndarray:
    """By how much each cluster's component sums and, in the last column, its size have changed."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dims + 1), np.int64)
        for batch in _portions(batches):
            points = np.pad(_matrix(batch.column(0), dims), ((0, 0), (0, 1)), constant_values=1)
            now, before = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for c in range(k):
                totals[c] += points[now == c].sum(axis=0) - points[before == c].sum(axis=0)
        yield pa.record_batch({"cell": pa.array(range(totals.size), pa.int32()), "value": totals.ravel()})

    moved = queued.filter("cluster != before").select("vector", "cluster", "before")
    cells = moved.mapInArrow(add, "cell int, value long").groupBy("cell").agg(F.sum("value")).collect()
    totals = np.zeros(k * (dims + 1), np.int64)
    for cell, value in cells:
        totals[cell] = value
    return totals.reshape(k, dims + 1)


def _keys_between(low: np.ndarray, high: np.ndarray) -> Column:
    """Queue entries whose key lies from their cluster's ``low`` to below its ``high``."""
    key = F.col("key")
    return reduce(Column.__or__, [
        (F.col("cluster") == c) & (key >= float(a)) & (key < float(b)) for c, (a, b) in enumerate(zip(low, high))])


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """k-means in whole numbers, equal to comparing every vector with every centroid each round.

    Returns ``vec_id``, ``cluster`` and the squared ``distance`` per vector, and the centroids.
    Vectors with another number of components, or with missing or infinite ones, are left out.
    Repeated ids are vectors of their own.  With fewer than ``k`` vectors there are as many
    clusters as vectors.  A cluster that loses all vectors keeps its centroid.
    """
    spark = vectors.sparkSession
    due = quantised(vectors, dims, id_col, vector_col).withColumn("cluster", F.lit(-1))
    centroids = first_centroids(due, k, seed)
    k = len(centroids)
    if not k:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    folder, runs = run_dir(spark, "clusters"), []
    totals, drift = np.zeros((k, dims + 1), np.int64), np.zeros(k)
    while True:
        runs.append(f"{folder}/queue-{len(runs)}")
        assign(due, centroids, drift).sortWithinPartitions("cluster", "key").write.parquet(runs[-1])
        queue = spark.read.schema(QUEUE).parquet(*runs)
        if len(runs) > rounds:
            break
        totals += changed_totals(spark.read.schema(QUEUE).parquet(runs[-1]), k, dims)
        size = totals[:, -1:]
        means = np.where(size > 0, totals[:, :-1] // np.maximum(size, 1), centroids)
        steps = np.sqrt(np.square(means - centroids).sum(axis=1)) * (1 + 1e-9)
        if not steps.any():
            break
        passed, centroids = drift, means
        drift = drift + steps + [np.delete(steps, c).max(initial=0) for c in range(k)]
        due = queue.filter(_keys_between(passed, drift))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            cluster = batch.column(1).to_numpy()
            apart = np.square(_matrix(batch.column(2), dims) - centroids[cluster]).sum(axis=1)
            yield pa.record_batch({"vec_id": batch.column(0), "cluster": batch.column(1), "distance": apart})

    queued = queue.filter(_keys_between(drift, np.full(k, np.inf))).select("vec_id", "cluster", "vector")
    return queued.mapInArrow(measure, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored vector's cluster and distance, with the inertia and the centroid's digest."""
    found, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    found = stored(found, "vector-clusters")
    digests = [(c, sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = totals.crossJoin(totals.agg(F.sum("cluster_inertia").alias("inertia"))).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
