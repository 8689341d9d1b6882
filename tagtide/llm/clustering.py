"""Centroid clustering of integer vectors with a pivot table (LAESA).

Each vector's distances to a few fixed pivots are computed once and stored with
it.  In every round, the centroids' distances to the same pivots give a lower
bound for each pair: |d(x, pivot) - d(centroid, pivot)| <= d(x, centroid).  Only
centroids whose bound does not exceed the best distance found so far receive
an exact distance, in integers.  So results equal those of comparing everything.

Tasks send one partial sum per cluster and component; the driver holds the
centroids and nothing that grows with the table.

Vectors that are null, have another length than ``dimensions`` or a component
that is null or not finite are left out.  Repeated rows count as often as they
occur.  With fewer vectors than clusters, there are as many clusters as vectors.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.vectors import check_size, is_finite, matrix, to_integers
from tagtide.session import ensure_checkpoint_dir, new_run_dir

# Vectors that pivots are chosen from.
PIVOT_CHOICE = 64


def spread_out(choice: np.ndarray, pivots: int) -> np.ndarray:
    """Pick vectors one by one, each with the largest sum of distances to those picked before."""
    picked, total = [0], np.zeros(len(choice))
    while len(picked) < min(pivots, len(choice)):
        total += np.linalg.norm(choice - choice[picked[-1]].astype(float), axis=1)
        total[picked] = -1
        picked.append(int(total.argmax()))
    return choice[picked]


def squared(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    gap = vectors - to
    return np.einsum("ij,ij->i", gap, gap)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to each pivot: one row per vector."""
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(float))


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, int]:
    """(cluster, squared distance) of each vector, and how many exact distances that took.

    Of equally near centroids the one with the smaller number wins.  ``table``
    holds the vectors' distances to the pivots.
    """
    own = pivot_distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(table[:, p, None] - own[None, :, p]), out=bound)
    # Rounding must not lift a bound above the true distance.
    bound = np.maximum(bound - 1e-9 * (1 + table.max(initial=0) + own.max(initial=0)), 0) ** 2
    cluster = bound.argmin(axis=1)
    best = squared(vectors, centroids[cluster])
    first, exact = cluster.copy(), len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= best) & (first != number))
        exact += len(rows)
        found = squared(vectors[rows], centroid)
        better = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = number, found[better]
    return cluster, best, exact


def cluster_vectors(table: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64,
                    pivots: int = 8) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    ``table`` has ``vec_id`` and ``embedding``; components become
    floor(``scale`` * component).  The first centroids are the vectors whose ids
    have the smallest SHA-256.  Each round assigns all vectors and moves every
    centroid that has any to the floor of their mean; a last assignment
    follows.  ``distance`` is squared; inertia sums it per cluster and over all.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    usable = table.where(is_finite() & (F.size("embedding") == dimensions)).select(
        "vec_id", to_integers(scale).alias("v"))
    key = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = usable.orderBy(key.asc_nulls_last(), "v").limit(max(clusters, PIVOT_CHOICE)).collect()
    if not first:
        return spark.createDataFrame([], _result_schema(table))
    first = np.array([r.v for r in first], np.int64)
    centroids, fixed = first[:clusters], spread_out(first[:PIVOT_CHOICE], pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("v"), dimensions)
            check_size(vectors)
            to_pivots = pa.FixedSizeListArray.from_arrays(pivot_distances(vectors, fixed).ravel(), len(fixed))
            yield pa.RecordBatch.from_arrays([*batch.columns, to_pivots.cast(pa.list_(pa.float64()))],
                                             [*batch.schema.names, "to_pivots"])

    path = new_run_dir(spark, "pivot_table")
    id_type = table.schema["vec_id"].dataType.simpleString()
    usable.mapInArrow(measure, f"vec_id {id_type}, v array<bigint>, to_pivots array<double>").write.parquet(path)
    stored = spark.read.parquet(path)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, fixed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = _nearest_in(batch, centroids, fixed)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint").checkpoint()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    names = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    # At most ``clusters`` rows, so the join with them is a broadcast.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    inertia = assigned.agg(F.sum("distance")).scalar()
    return assigned.join(F.broadcast(sums.withColumn("inertia", inertia)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _result_schema(table: DataFrame) -> str:
    return (f"vec_id {table.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint, "
            "cluster_inertia bigint, inertia bigint, centroid_sha256 string")


def _nearest_in(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray):
    return nearest(matrix(batch.column("v"), centroids.shape[1]),
                   matrix(batch.column("to_pivots"), len(pivots), "float64"), centroids, pivots)


def _moved(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round; the driver receives one sum per cluster and component."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            cluster, _, _ = _nearest_in(batch, centroids, pivots)
            np.add.at(total[:, :-1], cluster, matrix(batch.column("v"), dimensions))
            total[:, -1] += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    sums = stored.mapInArrow(add_up, "place bigint, part bigint").groupBy("place").agg(F.sum("part").alias("total"))
    total = np.zeros(clusters * (dimensions + 1), np.int64)
    for row in sums.collect():
        total[row.place] = row.total
    total = total.reshape(clusters, dimensions + 1)
    filled = total[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = total[filled, :-1] // total[filled, -1:]
    return moved
