"""Fixity audit of web archives that are kept in several replicas.

The records of each archive file are hashed, and the hashes of ordered ranges
of offsets are hashed again, level by level, up to one root per file.  Equal
roots prove equal replicas.  Where roots differ, the audit descends only into
the ranges that differ, down to the damaged, missing or moved records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwash.llm.texts import written

RANGE_BITS = 16
FANOUT_BITS = 4


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree over rows of (archive, offset, record), from the hashes of
    single records up to one node per archive.

    A node covers a range of offsets, not a number of records, so a lost
    record changes its own branch only.  Records with a null archive, offset
    or content are hashed like any other; records at one offset are put in
    order of their hashes.
    """
    leaves = written(records.select("archive", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash")),
                     "merkle_records")
    longest = leaves.agg(F.max("offset")).first()[0] or 0
    levels, bits = [leaves.withColumnRenamed("offset", "node")], RANGE_BITS
    while True:
        below, shift = levels[-1], bits if len(levels) == 1 else FANOUT_BITS
        parts = F.sort_array(F.collect_list(F.struct(F.coalesce("node", F.lit(-1)).alias("node"), "hash")))
        joined = F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x["node"], x["hash"])), ",")
        levels.append(written(below.groupBy("archive", F.shiftright("node", shift).alias("node"))
                              .agg(F.sha2(joined, 256).alias("hash")), "merkle_level"))
        if longest >> bits == 0:
            return levels
        bits += FANOUT_BITS


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """(archive, offset, first_hash, second_hash) of every record that the
    two replicas do not share; a hash is null where the record is missing.

    A record held more often by one replica gives a row for every further copy.  Replicas that agree, and empty ones, give no rows.
    """
    trees = merkle_levels(first), merkle_levels(second)
    height = max(map(len, trees))
    suspects = None
    for level in range(height - 1, -1, -1):
        sides = [tree[level] if level < len(tree) else None for tree in trees]
        if None in sides:
            continue  # one replica is shorter: begin at the highest level that both have
        if suspects is not None:
            shift = RANGE_BITS if level == 0 else FANOUT_BITS
            sides = [side.join(suspects, side["archive"].eqNullSafe(suspects["a"])
                               & F.shiftright(side["node"], shift).eqNullSafe(suspects["n"]), "left_semi")
                     for side in sides]
        if level == 0:  # copies of a record count, wherever they stand
            sides = [side.groupBy("archive", "node", "hash").agg(F.count("*").alias("copies")) for side in sides]
        a, b = sides[0].alias("a"), sides[1].alias("b")
        same = "a.archive <=> b.archive AND a.node <=> b.node" + (" AND a.hash = b.hash" if level == 0 else "")
        both = a.join(b, F.expr(same), "full")
        ends = [F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.node", "b.node").alias("node")]
        if level:
            suspects = written(both.where("NOT (a.hash <=> b.hash)").select(*ends), "merkle_differences") \
                .select(F.col("archive").alias("a"), F.col("node").alias("n"))
    more = F.coalesce("a.copies", F.lit(0)) - F.coalesce("b.copies", F.lit(0))
    surplus = (both.select(*ends, F.coalesce("a.hash", "b.hash").alias("hash"), more.alias("more")).where("more <> 0")
               .withColumn("first", F.col("more") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("more")))))
    # a record that differs stands in both replicas: put the unmatched hashes of an offset side by side
    place = F.row_number().over(Window.partitionBy("archive", "node", "first").orderBy("hash"))
    return (surplus.withColumn("place", place).groupBy("archive", F.col("node").alias("offset"), "place")
            .agg(F.max(F.when(F.col("first"), F.col("hash"))).alias("first_hash"),
                 F.max(F.when(~F.col("first"), F.col("hash"))).alias("second_hash")).drop("place"))
