"""Similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches the threshold.  The join is exact:

1. Shingles are dealt into ranges of their fingerprints to find those that
   more than one set holds.  A set with too few of them can link to nothing.
2. The rarest shared shingles of the others bring related sets together in
   families; two sets that link always share one of these.
3. Inside a family, shingles are hashed into groups, and the group counts of
   each set are a point in an R-tree.  The summed coordinate minima of two
   boxes bound the overlap of any sets below them; only pairs that survive
   this bound, and are not connected yet, are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.components import connected_components
from tripwash.llm.texts import Fingerprints, Texts, scramble, slices, windows, written

WIDTH = 5
PERCENT = 75
GROUPS = 32
FANOUT = 8
NAMES_PER_RANGE = 4_000_000
LEAST_RANGES = 16
FAMILY_PART = 2_000
COMMON = 255


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle fingerprints of all texts, text after text, and
    how many each text has.  A text of fewer words is one shingle."""
    starts, ends = texts.words()
    owner = texts.text_of(starts)
    hashes = Fingerprints(texts.data).of(starts, ends)
    shingles, first = windows(hashes, owner, WIDTH)
    owners = owner[first]
    n_words = np.bincount(owner, minlength=texts.n)
    short = np.flatnonzero((n_words > 0) & (n_words < WIDTH))
    if len(short):
        begin = np.searchsorted(owner, short)
        whole = [int(np.bitwise_xor.reduce(scramble(hashes[b:b + n_words[t]] + np.arange(n_words[t], dtype=np.uint64))))
                 for b, t in zip(begin, short)]
        shingles = np.concatenate([shingles, np.array(whole, np.uint64)])
        owners = np.concatenate([owners, short])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.bincount(owners[new], minlength=texts.n)


def set_prints(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One fingerprint per set; empty sets get 0."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(scramble(shingles), out=sums[1:])
    ends = np.cumsum(sizes)
    prints = scramble(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
    return np.where(sizes > 0, prints, 0).view(np.int64)


def _describe(df: DataFrame, text: str, key: str) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            shingles, sizes = shingle_sets(Texts(batch.column(text), lower=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(sizes, pa.int64()), pa.array(set_prints(shingles, sizes))],
                [key, "n_shingles", "print"])

    return df.select(key, text).mapInArrow(
        describe, f"`{key}` {df.schema[key].dataType.simpleString()}, n_shingles long, print long")


def _shared_shingles(df: DataFrame, text: str, ranges: int) -> DataFrame:
    """(print, size, names, spread): the shingles of a set that other sets
    also hold, in one row per range of fingerprints, and in how many sets
    each occurs (at most ``COMMON``)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            shingles, sizes = shingle_sets(Texts(batch.column(text), lower=True))
            prints = set_prints(shingles, sizes)
            _, once = np.unique(prints, return_index=True)  # copies in a slice are sent once
            fresh = np.zeros(len(prints), bool)
            fresh[once] = True
            fresh &= sizes > 0
            owner = np.repeat(np.arange(len(sizes)), sizes)
            keep = fresh[owner]
            shingles, owner = shingles[keep], owner[keep]
            part = (shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            shingles, owner, part = shingles[order], owner[order], part[order]
            cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
            rows = []
            for k in np.flatnonzero(np.diff(cuts)):
                sets, counts = np.unique(owner[cuts[k]:cuts[k + 1]], return_counts=True)
                rows.append((int(k), prints[sets].tobytes(), sizes[sets].astype(np.int32).tobytes(),
                             counts.astype(np.int32).tobytes(), _shorten(shingles[cuts[k]:cuts[k + 1]])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.int32(), *[pa.binary()] * 4])],
                ["part", "prints", "sizes", "counts", "names"])

    def match(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        prints, sizes, counts = joined("prints", np.int64), joined("sizes", np.int32), joined("counts", np.int32)
        names = _lengthen(joined("names", np.uint8))
        sets, first, codes = np.unique(prints, return_index=True, return_inverse=True)
        owner = np.repeat(codes.astype(np.int32), counts)
        order = np.argsort(names)
        names = names[order]
        again = np.zeros(len(names) + 1, bool)
        again[1:-1] = names[1:] == names[:-1]
        again = again[1:] | again[:-1]
        names, owner = names[again], owner[order[again]]
        order = np.lexsort((owner, names))
        names, owner = names[order], owner[order]
        new = np.ones(len(names), bool)  # a set sent by two slices counts once
        new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
        names, owner = names[new], owner[new]
        _, code, spread = np.unique(names, return_inverse=True, return_counts=True)
        spread = np.minimum(spread, COMMON)[code]
        shared = np.flatnonzero(spread > 1)
        shared = shared[np.argsort(owner[shared], kind="stable")]
        holders, begin = np.unique(owner[shared], return_index=True)
        ends = np.append(begin, len(shared))[1:]
        return pa.table({
            "print": pa.array(sets[holders], pa.int64()), "size": pa.array(sizes[first[holders]], pa.int32()),
            "names": pa.array([_shorten(names[shared[b:e]]) for b, e in zip(begin, ends)], pa.binary()),
            "spread": pa.array([spread[shared[b:e]].astype(np.uint8).tobytes() for b, e in zip(begin, ends)],
                               pa.binary())})

    return (df.select(text).mapInArrow(deal, "part int, prints binary, sizes binary, counts binary, names binary")
            .groupBy("part").applyInArrow(match, "print long, size int, names binary, spread binary"))


def _shorten(names: np.ndarray) -> bytes:
    """The upper six bytes of each fingerprint."""
    return names.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _lengthen(data: np.ndarray) -> np.ndarray:
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, 2:] = data.reshape(-1, 6)
    return full.reshape(-1).view(np.uint64)


def _linkable(shared: DataFrame) -> DataFrame:
    """(print, size, names, keys) of the sets that share enough shingles.

    ``keys`` are the rarest shared shingles: of the shingles in order of
    spread, the first ``size - needed + 1`` hold one of every partner's.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                names = _lengthen(np.frombuffer(b"".join(p["names"] for p in row["pieces"]), np.uint8))
                spread = np.frombuffer(b"".join(p["spread"] for p in row["pieces"]), np.uint8)
                needed = -(-PERCENT * row["size"] // 100)
                if len(names) >= needed:
                    rare = names[np.lexsort((names, spread))[:len(names) - needed + 1]]
                    rows.append((row["print"], row["size"], np.sort(names).tobytes(), rare.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4,
                                                [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())])],
                ["print", "size", "names", "keys"])

    pieces = (shared.withColumn("n", F.length("spread")).groupBy("print", "size")
              .agg(F.collect_list(F.struct("names", "spread")).alias("pieces"), F.sum("n").alias("n"))
              .where(F.col("n") * 100 >= F.col("size") * PERCENT).drop("n"))
    return pieces.mapInArrow(gather, "print long, size int, names binary, keys array<long>")


class CountTree:
    """An R-tree over count vectors, packed in order of set size.

    ``levels[0]`` are the points; each higher level holds the coordinate
    maxima and the smallest set size of ``FANOUT`` nodes below.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(self.levels[-1][1]) > 1:
            counts, sizes = self.levels[-1]
            cuts = np.arange(0, len(sizes), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, cuts), np.minimum.reduceat(sizes, cuts)))

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of points whose overlap bound reaches the threshold."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            counts, sizes = self.levels[level]
            passed = []
            for at in range(0, len(a), 1 << 16):
                i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
                bound = np.minimum(counts[i], counts[j]).sum(1, dtype=np.int64)
                needed = PERCENT * (sizes[i].astype(np.int64) + sizes[j])
                passed.append((100 + PERCENT) * bound >= needed)
            passed = np.concatenate([np.zeros(0, bool), *passed])
            a, b = a[passed], b[passed]
            if level:
                below = len(self.levels[level - 1][1])
                step = np.arange(FANOUT)
                i = (a[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
                j = (b[:, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
                inside = (i <= j) & (j < below)
                a, b = i[inside], j[inside]
        apart = a < b
        return a[apart], b[apart]


def link_sets(sizes: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
    """The smallest position that each set is connected to by links."""
    root = np.arange(len(sizes))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    order = np.argsort(sizes, kind="stable")
    counts = np.stack([np.bincount((names[k] >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                       for k in order]).astype(np.int32)
    # shingles that no other set holds count for the size, not for the overlap
    for i, j in zip(*CountTree(counts, sizes[order]).candidates()):
        i, j = order[i], order[j]
        x, y = find(i), find(j)
        if x != y:
            both = len(np.intersect1d(names[i], names[j], assume_unique=True))
            if 100 * both >= PERCENT * (int(sizes[i]) + int(sizes[j]) - both):
                root[max(x, y)] = min(x, y)
    return np.array([find(k) for k in range(len(sizes))], np.int64)


def _link_groups(groups: DataFrame, *by: str) -> DataFrame:
    """Links (a, b) from every set to the first one of its component, found
    within each group of rows."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("print")
        prints = table.column("print").to_numpy()
        sizes = table.column("size").to_numpy()
        roots = link_sets(sizes, [np.frombuffer(x, np.uint64) for x in table.column("names").to_pylist()])
        return pa.table({"a": prints, "b": prints[roots]})

    return groups.groupBy(*by).applyInArrow(link, "a long, b long").where("a <> b")


def _links(sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets.

    A family of more than ``FAMILY_PART`` sets is compared part by part, each
    together with the family's first set.  Members that this does not connect
    to the first set are then compared with every part.
    """
    keys = sets.select("print", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("print").alias("first"), F.max("print").alias("last")).where("first <> last")
    meet = keys.join(first, "key").select(F.col("print").alias("a"), F.col("first").alias("b"))
    family = written(connected_components(meet), "families")
    counted = family.groupBy("component").agg(F.count("*").alias("members"))
    member = (sets.drop("keys").join(family.join(counted, "component"), F.col("print") == F.col("node")).drop("node")
              .withColumn("parts", F.ceil(F.col("members") / FAMILY_PART).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")))
    member = written(member, "family_sets")
    heads = (member.where("parts > 1 AND print = component").withColumn("own", F.col("part"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where("part <> own").drop("own"))
    near = written(_link_groups(member.unionByName(heads), "component", "part"), "links")
    large = member.where("parts > 1")
    if large.isEmpty():
        return near
    joined = connected_components(near)
    joined = joined.toDF("print", "reached")
    # a family's id is its smallest print, so whatever its first set reaches carries that id
    loose = written(large.join(joined, "print", "left").where("reached IS NULL OR reached <> component")
                    .drop("reached"), "loose_sets")
    if loose.isEmpty():
        return near
    loose_part = loose.withColumn("other", F.col("part"))
    against = loose_part.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = loose_part.select("component", "other").distinct()
    rows = large.join(others, "component").unionByName(against).dropDuplicates(["component", "part", "other", "print"])
    return near.unionByName(_link_groups(rows, "component", "part", "other"))


def similar_documents(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Shingle count and component of every document.

    ``component_id`` is the smallest key that can be reached over links.  A
    document without words has an empty set and links with nothing; so does a
    null text.  Documents with equal sets share a component, repeated rows
    and repeated keys included; an empty table gives no rows.
    """
    docs = written(_describe(df, text, key), "shingle_sizes")
    total = docs.agg(F.sum("n_shingles")).first()[0] or 0
    sets = written(_linkable(_shared_shingles(df, text, max(LEAST_RANGES, -(-total // NAMES_PER_RANGE)))), "linkable_sets")
    components = connected_components(_links(sets)).withColumnRenamed("component", "family")
    placed = (docs.join(components, F.col("print") == F.col("node"), "left")
              .withColumn("family", F.coalesce("family", "print")))
    least = placed.where("n_shingles > 0").groupBy("family").agg(F.min(key).alias("component_id"))
    return (placed.join(least, "family", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col(key)).alias("component_id")))


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy components over all documents."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
