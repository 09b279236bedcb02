"""Clustering vectors around centroids, with distances read from tables.

Vectors are made of small integers, so a dimension holds few different values. For each
dimension the squared differences of its occurring values to every centroid are tabulated once; a
vector's distance to a centroid is then the sum of one table entry for each dimension. All numbers are
integers: results don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.session import written
from tierflow.sources.tables import read_table

LARGEST = 1 << 26  # components beyond this could overflow a sum of squares
TOGETHER = 4096  # vectors whose distances are worked out at once


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: components times ``scale``, rounded down to integers. Vectors that are NULL, have
    another length or hold NULL, NaN, infinite or extremely large components are left out."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    return rows.where((F.size("vector") == dimensions) & usable).select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of the nearest centroid (of equally near ones the first) and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        values, codes = np.unique(column, return_inverse=True)
        table = (values.astype(np.int64)[:, None] - centres) ** 2
        distances += table[codes]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _parts(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, dimensions)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: a task's number of vectors in each cluster, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, vectors in _parts(batches, centroids.shape[1]):
            cluster, _ = nearest(vectors, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    return add


def _assign(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _parts(batches, centroids.shape[1]):
            cluster, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return assign


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: means of their vectors, rounded down. Those without vectors stay.
    Only one sum for each centroid and dimension reaches the driver."""
    sums = rows.mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
    added = sums.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum"))
    after = centroids.copy()
    for r in added.where("n > 0").collect():
        after[r["cluster"], r["pos"]] = r["sum"] // r["n"]
    return after


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64,
    start_order: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Components times ``scale`` are rounded down to integers. The centroids start as the vectors that
    come first by ``start_order`` of their id; fewer vectors give fewer centroids. Returns for each vector its id,
    ``cluster`` (int, the number of its centroid), ``distance`` (squared, in scaled units), ``cluster_inertia`` and
    ``inertia`` (the distances summed over its cluster and over all vectors) and ``centroid`` (array of integers).

    Vectors that are NULL, have another length than ``dimensions`` or hold NULL, non-finite or extremely
    large components (2**26 after scaling) don't come back. Repeated rows count and come back each; rows with a NULL id
    are clustered but start no centroid, unless there are too few others. Of equally near centroids
    the first is taken. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = written(whole_vectors(vectors, id_col, vector_col, dimensions, scale), "whole-vectors")
    first = rows.orderBy(start_order("id").asc_nulls_last(), "id", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(rows, centroids)
        assigned = written(rows.mapInArrow(_assign(centroids), f"id {dict(rows.dtypes)['id']}, cluster int, distance long"), "clusters")
    else:
        assigned = rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    found = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), centroids[k].tolist()) for k in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # One row for each centroid, so safe to broadcast.
    return assigned.join(F.broadcast(found), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every 64-dimensional embedding with its cluster, of 16. Centroids start at vectors chosen by a
    SHA-256 of their ids; ``centroid_sha256`` is a digest of the final centroid's components."""

    def by_digest(vec_id: str) -> Column:
        return F.sha2(F.concat(F.lit("1:"), F.col(vec_id).cast("string")), 256)

    found = cluster_vectors(read_table(spark, tables, "embeddings"), start_order=by_digest)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
