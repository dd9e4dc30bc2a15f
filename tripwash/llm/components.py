"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwash.llm.texts import written


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or else the smaller) neighbours of every node, and
    the node itself, at the smallest node among them."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(smallest.select("a", F.col("least").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is
    the smallest node that can be reached.

    Each pass hangs the neighbours of a node below the smallest of them, so
    chains shorten quickly and a node with very many links never gathers them
    in one task: minima are aggregated before the shuffle and joined back.
    Links with a null end and links from a node to itself say nothing.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        links = written(_toward_smallest(_toward_smallest(links, True), False), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
