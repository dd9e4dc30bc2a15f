"""Running totals along an order, within groups of any size.

A window over a whole group would put it into one task.  Here rows are dealt over
tasks by ranges of (group, order); each task adds up its own rows, and
small per-task totals say what lies before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.session import fresh_work_dir


def running_totals(df: DataFrame, keys: list[str], order: str, amounts: list[str]) -> DataFrame:
    """``df`` with ``<amount>_so_far`` (this row included) and
    ``<amount>_total`` (of the whole group) for every amount.

    Rows must be distinct in ``keys`` and ``order``; null keys form a group of
    their own.
    """
    spark, names = df.sparkSession, [*keys, "__part"]
    dealt = df.repartitionByRange(*[col(c) for c in [*keys, order]]).withColumn("__part", F.spark_partition_id())
    target = fresh_work_dir(spark, "running_totals")
    dealt.write.parquet(target)
    placed = spark.read.schema(dealt.schema).parquet(target)

    # one row per group and task that holds some of it
    sizes = placed.groupBy(*[col(c).alias(f"__of_{c}") for c in names]).agg(*[F.sum(col(a)).alias(f"__sum_{a}") for a in amounts])
    group = Window.partitionBy(*[col(f"__of_{c}") for c in keys])
    parts = sizes.select(*[col(f"__of_{c}") for c in names],
                         *[F.sum(col(f"__sum_{a}")).over(group).alias(f"{a}_total") for a in amounts],
                         *[(F.sum(col(f"__sum_{a}")).over(group.orderBy("__of___part")) - col(f"__sum_{a}"))
                           .alias(f"__before_{a}") for a in amounts])
    inside = Window.partitionBy(*[col(c) for c in names]).orderBy(col(order))
    own = placed.withColumns({f"__own_{a}": F.sum(col(a)).over(inside) for a in amounts})
    return (own.join(parts, [col(c).eqNullSafe(col(f"__of_{c}")) for c in names])
            .select(*[col(c) for c in df.columns],
                    *[(col(f"__before_{a}") + col(f"__own_{a}")).alias(f"{a}_so_far") for a in amounts],
                    *[col(f"{a}_total") for a in amounts]))
