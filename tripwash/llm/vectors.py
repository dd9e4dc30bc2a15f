"""Near-duplicate vectors by p-stable hashing.

Unit vectors are projected on random directions and each projection is cut
into steps; vectors whose steps agree on all directions of a table share a
bucket there.  Cosine similarity is a distance between unit vectors, so
similar ones meet in at least one of the tables with high probability, and
every pair that meets is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.components import connected_components
from tripwash.llm.texts import scramble, written

STEP = 2.0
# chance that two unit vectors agree on one direction at this step: at cosine 0.9, and unrelated ones
NEAR_AGREE, FAR_AGREE = 0.822, 0.486
BUCKET_SIZE = 30
MISSED = 0.0015
BUCKET_PART = 1_000
ROWS_PER_TASK = 40_000


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of length 1 in double precision; all must have one dimension."""
    flat = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    flat /= np.abs(flat).max(1, keepdims=True)  # keeps the squares of tiny and huge components finite
    return flat / np.sqrt((flat ** 2).sum(1, keepdims=True))


def hashing_shape(vectors: int) -> tuple[int, int]:
    """(directions a table, tables) for a number of vectors.

    More directions keep buckets of unrelated vectors at about ``BUCKET_SIZE``
    however many there are, so the share of compared pairs falls as the table grows;
    more tables make up for the similar pairs that a single table then misses.
    """
    directions = max(8, round(math.log(max(vectors, 1) / BUCKET_SIZE) / -math.log(FAR_AGREE)))
    return directions, math.ceil(math.log(MISSED) / math.log1p(-NEAR_AGREE ** directions))


def bucket_ids(unit: np.ndarray, shape: tuple[int, int], seed: int = 3) -> np.ndarray:
    """The bucket of each vector in every table."""
    per_table, tables = shape
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((unit.shape[1], tables * per_table))
    steps = np.floor((unit @ directions) / STEP + rng.random(tables * per_table)).astype(np.int64)
    ids = np.full((len(unit), tables), unit.shape[1], np.uint64)
    for k in range(per_table):
        ids = scramble(ids * np.uint64(31) + steps[:, k::per_table].astype(np.uint64))
    return ids.view(np.int64)


def similar_vectors(df: DataFrame, column: str = "embedding", key: str = "vec_id",
                    threshold: float = 0.9) -> DataFrame:
    """Direct links and component of every vector.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``threshold``; ``component_id`` is the smallest key that can be reached
    over links, and ``kept`` marks the vector that carries it.  Vectors that
    are null, empty or zero, or that hold a null or non-finite component,
    link with nothing.  Only vectors of one dimension are compared.  Repeated
    rows link with each other; an empty table gives no rows.
    """
    usable = (F.exists(column, lambda x: x != 0)
              & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = df.select(F.col(key), F.when(F.coalesce(usable, F.lit(False)), F.col(column)).alias("vector"))
    rows = rows.withColumn("print", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = written(rows.where("print IS NOT NULL").groupBy("print")
                       .agg(F.first("vector").alias("vector"), F.count("*").alias("copies")), "vectors")

    shape = hashing_shape(distinct.count())

    def hash_batch(batches):
        for batch in batches:
            size = np.array([len(v) for v in batch.column("vector").to_numpy(zero_copy_only=False)])
            for n in np.unique(size):
                part = batch.take(pa.array(np.flatnonzero(size == n)))
                ids = bucket_ids(unit_vectors(part.column("vector")), shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column("print").to_numpy(), shape[1])),
                     pa.array(np.tile(np.arange(shape[1], dtype=np.int32), part.num_rows)), pa.array(ids.ravel())],
                    ["print", "table", "bucket"])

    placed = written(distinct.select("print", "vector").mapInArrow(hash_batch, "print long, table int, bucket long"),
                     "vector_buckets")
    sizes = written(placed.groupBy("table", "bucket").agg(F.count("*").alias("members")).where("members > 1")
                    .withColumn("parts", F.ceil(F.col("members") / BUCKET_PART).cast("int")), "bucket_sizes")
    part = F.pmod(F.xxhash64("print", F.lit(1)), F.col("parts")).cast("int")
    # a large bucket is compared part against part, each pair of parts in a task of its own
    meeting = (placed.join(sizes, ["table", "bucket"]).withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("print", "table", "bucket", F.least("part", "other").alias("low"),
                       F.greatest("part", "other").alias("high"), "part"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("table", "bucket", "low", "high")])
        prints, copies, at, part, low, high = (
            table.column(name).to_numpy() for name in ("print", "copies", "table", "part", "low", "high"))
        bucket, unit = table.column("bucket").to_numpy(), unit_vectors(table.column("vector"))
        new = (np.diff(bucket) != 0) | (np.diff(at) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(at)]])
        pairs = [np.zeros((2, 0), np.int64)]
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            left = right = np.arange(start, end)
            if low[start] != high[start]:
                left, right = left[part[start:end] == low[start]], right[part[start:end] == high[start]]
            i, j = np.nonzero(unit[left] @ unit[right].T >= threshold)
            i, j = left[i], right[j]
            pairs.append(np.stack([i, j])[:, (i < j) | (low[start] != high[start])])
        i, j = np.concatenate(pairs, axis=1)
        if len(i):  # a pair counts in the first table where it meets
            ids = bucket_ids(unit, shape)
            first = np.concatenate([(ids[i[k:k + 65536]] == ids[j[k:k + 65536]]).argmax(1)
                                    for k in range(0, len(i), 65536)]) == at[i]
            i, j = i[first], j[first]
        links = np.bincount(i, copies[j], len(prints)) + np.bincount(j, copies[i], len(prints))
        found = links > 0
        # hang every vector below the first one that it is connected to here
        root = np.arange(len(prints))
        while len(i):
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"print": prints[found], "links": links[found].astype(np.int64), "root": prints[root[found]]})

    chunks = (sizes.agg(F.sum(F.col("members") * F.col("parts"))).first()[0] or 0) // ROWS_PER_TASK + 1
    chunk = F.pmod(F.xxhash64("table", "bucket", "low", "high"), F.lit(chunks))
    found = written(meeting.join(distinct, "print").groupBy(chunk.alias("chunk"), F.size("vector"))
                    .applyInArrow(compare, "print long, links long, root long"), "vector_links")
    components = connected_components(found.select(F.col("print").alias("a"), F.col("root").alias("b")))
    linked = (distinct.select("print", "copies")
              .join(found.groupBy("print").agg(F.sum("links").alias("links")), "print", "left")
              .join(components.withColumnRenamed("node", "print"), "print", "left")
              .select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "print").alias("component")))
    placed_rows = written(rows.drop("vector").join(linked, "print", "left"), "linked_vectors")
    least = (placed_rows.where("component IS NOT NULL").groupBy("component").agg(F.min(key).alias("component_id")))
    return (placed_rows.join(least, "component", "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", key).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links over all embeddings."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
