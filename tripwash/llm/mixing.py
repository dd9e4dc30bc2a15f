"""Mixing sources to target weights without repeating any text too often.

Each source's target share follows its weight, but no source gives more than
``max_epochs`` times its own size; what a clamped source cannot give goes to
the others in proportion to their weights.  A source whose target is 2.3
times its size then contributes every document twice and three tenths of its
words once more, taken from documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwash.llm.texts import written

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


def word_count(text: str) -> Column:
    """Number of white-space separated words; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources are clamped at ``max_epochs`` times their size, round by round,
    until the water level (words per unit of weight) of the others fits them
    all.  Each round is one aggregate that returns three numbers.
    """
    cap = max_epochs * F.col("source_size")
    total, level = None, 0.0
    while True:
        clamped = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum("source_size").alias("total"),
                          F.sum(F.when(clamped, cap)).alias("full"),
                          F.sum(F.when(~clamped, F.col("weight"))).alias("free")).first()
        total = row["total"] or 0
        if not row["free"]:
            break
        reached = (total - (row["full"] or 0.0)) / row["free"]
        if reached <= level * (1 + 1e-12):
            break
        level = reached
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def weigh_in_turn(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn.

    The window runs over one row per source, not over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sizes.withColumn("weight", choice.cast("double"))


def mix_sources(df: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: int = 3,
                seed: int = 7, source: str = "source", text: str = "text", key: str = "doc_id",
                row: str | None = None) -> DataFrame:
    """How many words the mix takes from each document.

    Columns: the key, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken``; with ``row``, also the whole input row as a struct of that name.
    Null text has size 0 and gives nothing; rows with a null
    source form a source of their own; repeated rows each count; an empty
    table gives no rows.  The same seed always gives the same mix.

    A source's documents are dealt into buckets by a seeded hash.  Buckets
    are filled in order until the source's fractional epoch is complete; the
    documents of the last bucket give an equal share of their words, so every
    source meets its target to within rounding.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("size")), F.lit(BUCKETS)).cast("int")
    passed = [F.struct(*df.columns).alias(row)] if row else []
    docs = (df.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size"), *passed)
            .withColumn("bucket", bucket))
    per_bucket = written(docs.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mix_buckets")
    sizes = written(weigh_in_turn(per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                                  weights), "mix_sources")
    by_source = Window.partitionBy("source").orderBy("bucket")
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    extra = F.col("target") - whole * F.col("source_size")
    targets = fill_targets(sizes, max_epochs).withColumns({"whole": whole, "extra": extra})
    before = F.sum("bucket_size").over(by_source) - F.col("bucket_size")
    plan = (per_bucket.withColumn("before", before).alias("b")
            .join(targets.alias("t"), F.expr("b.source <=> t.source"))
            .select("b.source", "bucket", "source_size", "target", "whole",
                    F.when(F.col("bucket_size") == 0, 0.0).otherwise(F.least(F.greatest(
                        (F.col("extra") - F.col("before")) / F.col("bucket_size"), F.lit(0.0)), F.lit(1.0)))
                    .alias("fraction")))
    jitter = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    taken = F.least(F.col("whole") * F.col("size") + F.floor(F.col("fraction") * F.col("size") + jitter),
                    F.lit(max_epochs) * F.col("size"))
    return (docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source AND d.bucket = p.bucket"))
            .select(f"d.{key}", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                    *([row] if row else [])))


def repeat_texts(mixed: DataFrame, row: str = "row", seed: int = 7) -> DataFrame:
    """The documents of a mix made with ``row``, as often as it takes them.

    Documents are never cut.  Where the mix takes a part of one, a seeded draw
    takes the whole document with that probability.  This concerns only the one bucket per
    source in which its fractional epoch ends, so sources stay close to their targets.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(row)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (mixed.where("taken > 0").withColumn("times", F.floor(F.col("taken") / F.col("size") + chance).cast("int"))
            .where("times > 0").withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select(f"{row}.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix over all documents at weights 5, 2, 1 and three epochs."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
