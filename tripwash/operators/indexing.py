"""Dense 0-based row numbers over an explicit order, without funnelling the
table through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the table is range-partitioned on the order key and
sorted within partitions; one small job counts rows per partition, the
per-partition start offsets (one number per partition) are broadcast, and
each row's number is its partition's offset plus its position inside the
partition.  The partitioned copy, with each row's partition and position,
is first written as parquet under the shared folder (columnar and
compressed, which matters when numbering a whole table), so both passes
read the same placement and a lost executor cannot reshuffle rows between
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.session import fresh_work_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def add_row_index(df: DataFrame, order: list[str], name: str = "index",
                  partitions: int | None = None) -> DataFrame:
    """Append ``name`` = 0..n-1 following ``order`` (ascending, nulls first).

    Rows with equal order keys get distinct, arbitrary numbers; pass a
    unique order for a repeatable numbering.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [col(c) for c in order]
    placed = (df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()))
    target = fresh_work_dir(spark, "row_index")
    placed.write.parquet(target)
    placed = spark.read.parquet(target)
    # one small row per partition: its start offset is the running total
    # of the sizes before it
    sizes = sorted((r["__part"], r["__size"]) for r in
                   placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__size")).collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    local = spark.createDataFrame(offsets, "__part int, __offset long")
    first_pos = F.shiftleft(F.col("__part").cast("long"), _POSITION_BITS)
    return (placed.join(F.broadcast(local), "__part")
            .withColumn(name, (F.col("__offset") + F.col("__pos") - first_pos).cast("long"))
            .drop("__part", "__pos", "__offset"))
