"""Clusters of vectors by Lloyd's method, with the dimensions divided among tasks.

Vectors are cut into tiles: some rows by some columns.  A task that holds a tile
needs only its columns' slice of the centroids, and gives exact partial distances
to them.  Sums over a tile row's columns are whole distances, and the nearest
centroid follows.  For the next round each block of columns sums its own slice.

Components are whole numbers, so sums don't depend on their order, and a task
that runs again gives the same result.  Only the centroids, ``clusters`` times
``dims`` numbers, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.session import fresh_work_dir, path_join

#: Vectors and components of a tile.
ROWS, COLUMNS = 1024, 32
NO_ID = -1 << 63


def _whole(values: pa.Array, dims: int, scale: int) -> np.ndarray:
    return np.floor(values.flatten().to_numpy().astype(np.float64) * scale).astype(np.int64).reshape(-1, dims)


def _tiles(kept: DataFrame, dims: int, scale: int) -> DataFrame:
    """``(tile, block, ids, data)``; the ids of a tile are with its first block."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                data = _whole(part["v"], dims, scale).astype(np.int32)
                blocks = range(0, dims, COLUMNS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(blocks)), pa.array(range(len(blocks)), pa.int32()),
                     pa.array([part["id"].to_numpy().tobytes(), *[None] * (len(blocks) - 1)], pa.binary()),
                     pa.array([data[:, b:b + COLUMNS].tobytes() for b in blocks], pa.binary())],
                    ["tile", "block", "ids", "data"])
                number += 1

    return kept.mapInArrow(cut, "tile long, block int, ids binary, data binary")


def _matrix(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).astype(np.int64).reshape(-1, columns)


def _partial(data: bytes, slice_: np.ndarray) -> np.ndarray:
    """Exact squared distances, over these columns, of each row to each centroid."""
    rows, top = _matrix(data, slice_.shape[1]), int(np.abs(slice_).max(initial=1))
    top = max(top, int(np.abs(rows).max(initial=1)))
    if 4 * top * top * slice_.shape[1] < 1 << 53:  # products of doubles are exact then, and much faster
        product = (rows.astype(np.float64) @ slice_.T.astype(np.float64)).astype(np.int64)
    else:
        product = rows @ slice_.T
    return (rows * rows).sum(axis=1)[:, None] - 2 * product + (slice_ * slice_).sum(axis=1)


def _sums(data: bytes, labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Each cluster's sum over these columns; a last column has its size."""
    total = np.zeros((shape[0], shape[1] + 1), np.int64)
    np.add.at(total[:, :-1], labels, _matrix(data, shape[1]))
    total[:, -1] = np.bincount(labels, minlength=shape[0])
    return total


def _moved(total: np.ndarray, slice_: np.ndarray) -> np.ndarray:
    size = total[:, -1:]
    return np.where(size > 0, total[:, :-1] // np.maximum(size, 1), slice_)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1, vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of each vector that is kept, and the centroids.

    A component ``x`` counts as ``floor(scale * x)``.  Vectors of another length
    than ``dims``, with null or non-finite components, or with components so large
    that squared distances would not fit a long, are left out.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; if
    fewer vectors are kept there are fewer clusters.  A vector goes to the nearest
    centroid, on a tie to the first; a centroid without vectors stays.  Repeated
    rows and rows without an id count as vectors of their own, but the latter
    start no cluster.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    most = int((2.0 ** 62 / dims) ** 0.5 / 2) // scale
    kept = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
            .where((F.size("v") == dims) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < most))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id is not null").orderBy(order, "v").limit(clusters).select("v").toArrow()
    centroids = _whole(first["v"].combine_chunks(), dims, scale)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids

    folder = fresh_work_dir(spark, "centroids")
    _tiles(kept.withColumn("id", F.coalesce("id", F.lit(NO_ID))), dims, scale).write.parquet(path_join(folder, "tiles"))
    tiles = spark.read.parquet(path_join(folder, "tiles"))
    data = tiles.select("tile", "block", "data").rdd
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def distances(slices: list) -> RDD:
        """Each tile's whole distances: rows by centroids."""
        return (data.map(lambda t: (t.tile, _partial(t.data, slices[t.block].value))).reduceByKey(add, tasks))

    def shared() -> list:
        """A broadcast for each block of columns, so that a task fetches no more than its slice."""
        return [spark.sparkContext.broadcast(centroids[:, at:at + COLUMNS]) for at in range(0, dims, COLUMNS)]

    for _ in range(rounds):
        slices = shared()
        labels = distances(slices).mapValues(lambda d: d.argmin(axis=1))
        moved = (data.map(lambda t: (t.tile, (t.block, t.data))).join(labels, tasks).values()
                 .map(lambda x: (x[0][0], _sums(x[0][1], x[1], slices[x[0][0]].value.shape)))
                 .reduceByKey(add, len(slices)).map(lambda x: (x[0], _moved(x[1], slices[x[0]].value))))
        centroids = np.concatenate([x for _, x in sorted(moved.collect(), key=lambda x: x[0])], axis=1)
    nearest = distances(shared()).map(
        lambda x: (x[0], bytearray(x[1].argmin(axis=1).astype(np.int32)), bytearray(x[1].min(axis=1))))
    spark.createDataFrame(nearest, "tile long, cluster binary, distance binary").write.parquet(path_join(folder, "nearest"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, cluster, distance in zip(*(b[c].to_pylist() for c in ("ids", "cluster", "distance"))):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(np.frombuffer(cluster, np.int32)),
                     pa.array(np.frombuffer(distance, np.int64))], ["vec_id", "cluster", "distance"])

    found = tiles.where("block = 0").select("tile", "ids").join(spark.read.parquet(path_join(folder, "nearest")), "tile")
    return found.select("ids", "cluster", "distance").mapInArrow(rows, "vec_id long, cluster int, distance long"), centroids


def vector_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings: each vector's cluster and distance, and each cluster's inertia."""
    found, centroids = cluster_vectors(spark.read.parquet(path_join(data_dir, "embeddings.parquet")))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row for each cluster, and one in all.
    return (found.join(F.broadcast(inertia.join(named, "cluster").join(F.broadcast(total))), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
