"""Exact k-means on whole numbers, with a table of distances to fixed pivots.

Vectors are scaled and rounded down to integers, so every distance, sum and mean
is exact and the result does not depend on how Spark deals the rows.  The
distances of all vectors to a few pivots are stored once.  By the triangle
inequality, a vector is no nearer to a centroid than their distances to any pivot
differ.  Each round, this bound rules most centroids out, and the exact distance
is only worked out for those left.  Tasks send sums per cluster; the driver holds
nothing but centroids and pivots.

Vectors of another length, vectors with null, NaN or infinite components, and
those with components so large that a squared distance could exceed 64 bits take
no part.  Every other row is a vector of its own, whatever its id; only those with
an id can start a cluster.  With fewer vectors than clusters, each of them starts
one; without any, the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize, new_run_dir

SCALE = 1024
PIVOTS = 8
PIVOT_SAMPLE = 512
ROWS_AT_ONCE = 4_096


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    """The usable vectors as (id, v) with integer components."""
    v = F.col(vector_col).cast("array<double>")
    limit = 2.0 ** ((62 - (size - 1).bit_length()) // 2 - 1) / SCALE
    usable = (F.size(v) == size) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * SCALE).cast("int")).alias("v")))


def first_by_hash(vectors: DataFrame, seed: int, n: int) -> np.ndarray:
    """The ``n`` vectors with the least hashes of their ids, in that order; ties go to the smaller vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.where("id is not null").orderBy(order, "v").limit(n).select("v").collect()
    return np.array([r.v for r in rows], np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to rows."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def spread_pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors far from one another: each next one has the greatest sum of distances to those before."""
    chosen = [0]
    total = np.sqrt(squared_distances(sample, sample[0]))
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(np.argmax(total)))
        total += np.sqrt(squared_distances(sample, sample[chosen[-1]]))
        total[chosen] = -1
    return sample[chosen]


def as_rows(column: pa.Array, size: int, kind: type) -> np.ndarray:
    """Equally long lists as the rows of an array."""
    return column.flatten().to_numpy().reshape(-1, size).astype(kind)


def with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(id, v) with the distance d of each vector to each pivot."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = as_rows(batch["v"], pivots.shape[1], np.int64)
            d = np.sqrt(np.stack([squared_distances(v, p) for p in pivots], 1))
            bounds = pa.array(np.arange(0, d.size + 1, d.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(d.ravel()))],
                                             names=["id", "v", "d"])

    return vectors.mapInArrow(measure, "id long, v array<int>, d array<double>")


def nearest_centroid(v: np.ndarray, d: np.ndarray, centroids: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance."""
    least = np.abs(d[:, None] - to_pivots).max(2)
    rows = np.arange(len(v))
    guess = least.argmin(1)
    reach = np.sqrt(squared_distances(v, centroids[guess]))
    # Pivot distances are rounded; the margin is far above their error.
    i, c = np.nonzero(least <= reach[:, None] * (1 + 1e-9) + 1e-3)
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    exact[i, c] = squared_distances(v[i], centroids[c])
    cluster = exact.argmin(1)
    return cluster, exact[rows, cluster]


Assigned = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]


def assign(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray, give: Assigned, schema: str) -> DataFrame:
    """What ``give`` makes of each batch, its vectors, their clusters and distances."""
    to_pivots = np.sqrt(squared_distances(centroids[:, None], pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(lo, ROWS_AT_ONCE)
                v = as_rows(batch["v"], centroids.shape[1], np.int64)
                yield give(batch, v, *nearest_centroid(v, as_rows(batch["d"], len(pivots), float), centroids, to_pivots))

    return table.mapInArrow(run, schema)


def sums(batch: pa.RecordBatch, v: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    """Size and sum of each cluster's part of a batch, as one row per component."""
    found = np.unique(cluster)
    total = np.stack([v[cluster == c].sum(0) for c in found])
    size = v.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(found, size)), pa.array(np.tile(np.arange(size), len(found))),
         pa.array(np.repeat(np.bincount(cluster)[found], size)), pa.array(total.ravel())],
        names=["cluster", "component", "n", "total"])


def places(batch: pa.RecordBatch, v: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                      names=["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector: its id, cluster, squared distance to the centroid, cluster_inertia, inertia and centroid.

    The vectors whose ids have the least hashes start the clusters.  Each round
    moves every centroid to the mean of its vectors, rounded down; a centroid
    without vectors stays.  A sum of distances beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col, size)
    centroids = first_by_hash(whole, seed, clusters)
    if not len(centroids):
        return spark.createDataFrame([], f"`{id_col}` long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    pivots = spread_pivots(first_by_hash(whole, seed, PIVOT_SAMPLE))
    table = materialize(spark, with_pivots(whole, pivots), new_run_dir(spark, "pivot-distances"))
    for _ in range(rounds):
        parts = assign(table, centroids, pivots, sums, "cluster long, component long, n long, total long")
        means = parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for row in means.collect():
            centroids[row.cluster, row.component] = int(row.total) // row.n
    placed = materialize(spark, assign(table, centroids, pivots, places, "id long, cluster int, distance long"),
                         new_run_dir(spark, "clusters"))
    own = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    fits = lambda n: int(n) if n < 1 << 63 else None
    inertia = fits(sum(r.own for r in own))
    # One row for each cluster.
    known = spark.createDataFrame([(r.cluster, fits(r.own), inertia, centroids[r.cluster].tolist()) for r in own],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.withColumnRenamed("id", id_col).join(F.broadcast(known), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
