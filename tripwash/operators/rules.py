"""Checking rows against named rules and setting aside those that break one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col


def quarantine(df: DataFrame, broken: dict[str, Column], target: str, columns: list[str] | None = None) -> DataFrame:
    """(rule, violations) for every rule, those nobody breaks included.

    ``broken`` gives each rule's condition for a row that breaks it; null counts as kept.
    Every such row (or its ``columns``) is written to ``target`` once per broken rule,
    with the rule's name in ``rule``.  All rules are judged in one pass, and only offending rows are written.
    """
    names = F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in broken.items()]),
                     lambda name: name.isNotNull())
    (df.withColumn("__rules", names).where(F.size("__rules") > 0)
     .select(F.explode("__rules").alias("rule"), *[col(c) for c in columns or df.columns]).write.parquet(target))
    spark = df.sparkSession
    found = spark.read.parquet(target).groupBy("rule").agg(F.count("*").alias("violations"))
    return (spark.createDataFrame([(name,) for name in broken], "rule string").join(found, "rule", "left")
            .select("rule", F.coalesce("violations", F.lit(0)).alias("violations")))


def conflicting_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(text, code) pairs, taken from all column pairs together, whose text has
    several codes or whose code has several texts.  Null ends are ignored."""
    seen = None
    for text, code in pairs:
        part = df.select(col(text).alias("text"), col(code).alias("code")).distinct()
        seen = part if seen is None else seen.unionByName(part)
    seen = seen.where("text IS NOT NULL AND code IS NOT NULL").distinct()
    texts = seen.groupBy("text").agg(F.count("*").alias("codes"))
    codes = seen.groupBy("code").agg(F.count("*").alias("texts"))
    return seen.join(texts, "text").join(codes, "code").where("codes > 1 OR texts > 1").select("text", "code")
