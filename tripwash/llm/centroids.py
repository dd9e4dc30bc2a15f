"""Exact k-means on integer vectors, with distances bounded by pivots (LAESA).

Every vector keeps its distances to a few fixed pivots.  By the triangle
inequality the difference between a vector's and a centroid's distance to the
same pivot never exceeds their own distance, so each round these differences
rule out most centroids, and only the others are compared component by
component, in integers.  Results are exact and the same on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.texts import written

PIVOTS = 8
LARGEST = 2**27  # squared distances between larger components could exceed a long
BLOCK = 4096


def as_rows(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(1) for p in pivots], 1).astype(np.float64))


def nearest(vectors: np.ndarray, stored: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and
    its squared distance.  ``stored`` holds the vectors' pivot distances."""
    bound = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(stored.T, pivot_distances(centroids, pivots).T):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    rows = np.arange(len(vectors))
    guess = bound.argmin(1)
    reached = ((vectors - centroids[guess]) ** 2).sum(1)
    # square roots are rounded; the margin keeps every centroid that could be as near
    i, j = np.nonzero(bound <= (np.sqrt(reached.astype(np.float64)) * (1 + 1e-9) + 1e-6)[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    for k in range(0, len(i), BLOCK * 16):
        a, b = i[k:k + BLOCK * 16], j[k:k + BLOCK * 16]
        exact[a, b] = ((vectors[a] - centroids[b]) ** 2).sum(1)
    cluster = exact.argmin(1)
    return cluster, exact[rows, cluster]


def _integers(column: str, width: int, scale: int) -> Column:
    """floor(scale * x) of every component; null where the vector is not usable."""
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    usable = ((F.size(column) == width)
              & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST)))
    return F.when(F.coalesce(usable, F.lit(False)), scaled)


def cluster_vectors(df: DataFrame, column: str = "embedding", key: str = "vec_id", width: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster and squared distance of every usable vector.

    Components become ``floor(scale * x)``.  The first centroids are the vectors
    whose ``seed:key`` has the smallest SHA-256; each round assigns every vector to
    its nearest centroid (the lower number on ties) and moves centroids to the
    floor of their vectors' mean; centroids without vectors stay.

    Vectors that are null, not ``width`` long or hold a null, non-finite or huge
    component (2**27 or more after scaling) are left out.  Repeated rows count
    as often as they occur; fewer vectors than ``clusters`` give fewer clusters; a table
    without usable vectors gives no rows.  Other columns are not read.
    """
    spark, context = df.sparkSession, df.sparkSession.sparkContext
    whole = df.select(F.col(key).alias("key"), _integers(column, width, scale).alias("v")).where("v IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = whole.orderBy(order, "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, width)
    # pivots that lie far apart bound better: each next one is the farthest from those before
    pivots = centroids[:1]
    while 0 < len(pivots) < min(PIVOTS, len(centroids)):
        pivots = np.vstack([pivots, centroids[pivot_distances(centroids, pivots).min(1).argmax()]])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = pivot_distances(as_rows(batch.column("v"), width), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("v"),
                 pa.FixedSizeListArray.from_arrays(pa.array(stored.ravel()), stored.shape[1]).cast(pa.list_(pa.float64()))],
                ["key", "v", "pivots"])

    kind = df.schema[key].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    table = written(whole.mapInArrow(measure, f"key {kind}, v array<long>, pivots array<double>"), "pivot_table")

    def assigned(batches: Iterator[pa.RecordBatch], now: Broadcast) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = as_rows(part.column("v"), width)
                yield (part, vectors, *nearest(vectors, as_rows(part.column("pivots"), len(pivots)), now.value, pivots))

    for _ in range(rounds):
        now = context.broadcast(centroids)

        def totals(batches: Iterator[pa.RecordBatch], now: Broadcast = now) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(now.value), width + 1), np.int64)  # the last column counts vectors
            for _, vectors, cluster, _ in assigned(batches, now):
                np.add.at(sums, cluster, np.hstack([vectors, np.ones((len(vectors), 1), np.int64)]))
            at, part = np.indices(sums.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (at, part, sums)], ["cluster", "part", "total"])

        # clusters * (width + 1) rows, whatever the table's size
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for r in (table.mapInArrow(totals, "cluster int, part int, total long").groupBy("cluster", "part")
                  .agg(F.sum("total").alias("total")).collect()):
            sums[r["cluster"], r["part"]] = r["total"]
        filled = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]

    last = context.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, last):
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             [key, "cluster", "distance"])

    found = written(table.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    described = spark.createDataFrame([(k, n, sum(inertia.values()), names[k]) for k, n in inertia.items()],
                                      "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(described), "cluster")  # one row per cluster
            .select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
