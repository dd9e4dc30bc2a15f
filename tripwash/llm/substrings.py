"""Removal of long strings that occur more than once in a corpus.

The search follows the difference-cover method of suffix sorting.  A
difference cover holds a few residues whose differences reach every residue,
so any two equal strings contain a pair of sampled positions at the same
distance from their starts:

1. Only sampled positions are named (by a fingerprint of the bytes that
   follow) and sorted; equal neighbours in that order may lie in a repeat.
2. The remaining positions matter only where a sampled one close behind them
   matched.  They are named by the full length, sorted in turn, and equal
   neighbours are repeats.

Texts of which an exact copy stands elsewhere need no search; only the first
of them is named, for others to be compared with.

Names travel between workers as packed arrays, dealt by ranges of names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.texts import Fingerprints, Texts, slices, written

NAMES_PER_RANGE = 2_000_000
LEAST_RANGES = 16


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """Colbourn and Ling's cover: 6r+4 residues modulo 24r^2+36r+13."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


def _pack(values: np.ndarray) -> bytes:
    """Ascending positions as compressed byte planes of their differences."""
    planes = np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(planes).view("<u4").ravel(), dtype=np.int64)


class _Block:
    """Some whole texts as one stored row."""

    def __init__(self, row: dict):
        bounds = np.frombuffer(row["bounds"], np.int64)
        self.data = np.frombuffer(pa.decompress(row["data"], int(bounds[-1]), "zstd", asbytes=True), np.uint8)
        self.bounds = bounds
        self.id = row["block"]

    def whole(self, texts: list[int]) -> np.ndarray:
        """Mask of the bytes of some texts."""
        chosen = np.zeros(len(self.bounds) - 1, bool)
        chosen[texts] = True
        return np.repeat(chosen, np.diff(self.bounds))

    def limits(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the text around each position."""
        text = np.searchsorted(self.bounds, positions, "right") - 1
        return self.bounds[text], self.bounds[text + 1]


def _blocks(df: DataFrame, text: str, key: str) -> DataFrame:
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=9)
        number = TaskContext.get().partitionId() << 33
        for batch in slices(batches, text):
            texts = Texts(batch.column(text))
            prints = [hashlib.md5(texts.data[start:end]).digest()
                      for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([batch.column(key).to_pylist()], pa.list_(batch.column(key).type)),
                 pa.array([texts.bounds.astype(np.int64).tobytes()]), pa.array([len(texts.data)]),
                 pa.array([prints], pa.list_(pa.binary())),
                 pa.array([codec.compress(texts.data.tobytes(), asbytes=True)], pa.binary())],
                ["block", "keys", "bounds", "n_bytes", "prints", "data"])
            number += 1

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        store, f"block long, keys array<{kind}>, bounds binary, n_bytes long, prints array<binary>, data binary")


def _copies(blocks: DataFrame) -> DataFrame:
    """(block, copied, later): the numbers of the texts in a block that have
    an exact copy somewhere, and of those that are not the first of them."""
    texts = blocks.select("block", F.posexplode("prints").alias("text", "print"))
    first = (texts.groupBy("print").agg(F.count("*").alias("n"), F.min(F.struct("block", "text")).alias("first"))
             .where("n > 1"))
    later = F.when(F.struct("block", "text") != F.col("first"), F.col("text"))
    return (texts.join(first, "print").groupBy("block")
            .agg(F.collect_list("text").alias("copied"), F.collect_list(later).alias("later")))


def _deal(block: int, positions: np.ndarray, names: np.ndarray, ranges: int, width: int) -> Iterator[dict]:
    """Rows that carry names to their ranges.  A name that occurs again
    within the block is settled here and sent once, however frequent it is.
    The range already tells the upper bits, so the lower ``width`` bytes go."""
    order = np.argsort(names)
    same = np.zeros(len(names) + 1, bool)
    same[1:-1] = names[order][1:] == names[order][:-1]
    settled = np.sort(positions[order[same[1:] | same[:-1]]])
    if len(settled):
        yield {"part": hash(block) % ranges, "block": block, "positions": _pack(settled), "names": b""}
    once = np.sort(order[~same[:-1]])
    names, positions = names[once], positions[once]
    part = ((names >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    names, positions = names[order], positions[order]
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[k], cuts[k + 1])
        yield {"part": int(k), "block": block, "positions": _pack(positions[own]),
               "names": names[own].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()}


_DEALT = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("positions", pa.binary()), ("names", pa.binary())])


def _repeated(dealt: DataFrame, width: int) -> DataFrame:
    """(block, found): the positions whose name occurs more than once."""

    def match(table: pa.Table) -> pa.Table:
        blocks, packed = table.column("block").to_numpy(), table.column("positions").to_pylist()
        raw = table.column("names").to_pylist()
        counts = np.array([len(x) // width for x in raw])
        full = np.zeros((counts.sum(), 8), np.uint8)
        full[:, :width] = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, width)
        names = full.ravel().view(np.uint64)
        order = np.argsort(names)
        names = names[order]
        same = np.zeros(len(names) + 1, bool)
        same[1:-1] = names[1:] == names[:-1]
        again = np.zeros(len(names), bool)
        again[order] = same[1:] | same[:-1]
        at, found = 0, []
        for block, positions, n in zip(blocks.tolist(), packed, counts.tolist()):
            if not n:
                found.append((block, positions, int.from_bytes(positions[:4], "little")))
            elif again[at:at + n].any():
                kept = _unpack(positions)[again[at:at + n]]
                found.append((block, _pack(kept), len(kept)))
            at += n
        return pa.table({"block": pa.array([x[0] for x in found], pa.int64()),
                         "positions": pa.array([x[1] for x in found], pa.binary()),
                         "n": pa.array([x[2] for x in found], pa.int64())})

    return (dealt.groupBy("part").applyInArrow(match, "block long, positions binary, n long")
            .groupBy("block").agg(F.collect_list("positions").alias("found"), F.sum("n").alias("n_found")))


def _positions(packed: list[bytes] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(_unpack(x) for x in packed or [])])


def remove_repeats(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = 400,
                   cover: int = 2) -> DataFrame:
    """What is left of each text without its repeated strings.

    A byte goes when a string of ``length`` bytes that covers it starts
    anywhere else too, in the same text or another one; all strings are
    judged on the input.  Returns the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept`` (the
    remaining bytes).  A null text counts as empty, repeated rows are copies
    of each other, and an empty table gives no rows.
    """
    modulus, residues = difference_cover(cover)
    core = length - modulus + 1
    if core < 16:
        raise ValueError(f"strings of {length} bytes are too short for a cover of period {modulus}")
    blocks = written(_blocks(df, text, key), "text_blocks")
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0

    def ranges_for(names: float) -> int:
        return max(LEAST_RANGES, int(names // NAMES_PER_RANGE) + 1)

    def deal_sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.zeros(modulus, bool)
        chosen[residues] = True
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                sizes = np.diff(block.bounds)
                inside = np.arange(len(block.data)) - np.repeat(block.bounds[:-1], sizes)
                at = np.flatnonzero(chosen[inside % modulus] & (inside + core <= np.repeat(sizes, sizes)))
                names = Fingerprints(block.data).of(at, at + core)
                yield pa.RecordBatch.from_pylist(list(_deal(block.id, at, names, sampled_ranges, short)), _DEALT)

    def deal_remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, found = _Block(row), _positions(row["found"])
                start, end = block.limits(found)
                first, last = np.maximum(start, found - modulus + 1), np.minimum(found, end - length)
                some = first <= last
                change = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(change, first[some], 1)
                np.subtract.at(change, last[some] + 1, 1)
                at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & ~block.whole(row["later"] or []))
                names = Fingerprints(block.data).of(at, at + length)
                yield pa.RecordBatch.from_pylist(list(_deal(block.id, at, names, remaining_ranges, 7)), _DEALT)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, found = _Block(row), _positions(row["found"])
                change = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(change, found, 1)
                np.subtract.at(change, found + length, 1)
                gone = np.cumsum(change[:-1]) > 0
                gone |= block.whole([k for k in row["copied"] or [] if block.bounds[k + 1] - block.bounds[k] >= length])
                rows = []
                for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
                    lost = gone[start:end]
                    kept = block.data[start:end][~lost].tobytes()
                    rows.append((end - start, int(lost.sum()), int((lost[1:] & ~lost[:-1]).sum() + lost[:1].sum()),
                                 hashlib.sha256(kept).hexdigest(), kept))
                column = batch.column("keys").type.value_type
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], column), *(pa.array(c, t) for c, t in zip(
                        zip(*rows), [pa.int64()] * 3 + [pa.string(), pa.binary()]))],
                    [key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    n_sampled = total * len(residues) / modulus
    sampled_ranges = ranges_for(n_sampled)
    # a chance match of samples costs some work in the second pass, not a wrong
    # result, so their names need only eight bits more than it takes to count them
    short = min(8, max(5, (int(n_sampled).bit_length() + 15) // 8))
    packed = "part int, block long, positions binary, names binary"
    sampled = written(_repeated(blocks.mapInArrow(deal_sampled, packed), short), "repeated_samples")
    matched = sampled.agg(F.sum("n_found")).first()[0] or 0
    remaining_ranges = ranges_for(min(total, 2 * matched * modulus / len(residues)))
    copies = written(_copies(blocks), "copied_texts")
    search = sampled.join(copies, "block", "left")
    repeated = _repeated(blocks.drop("prints").join(search, "block").mapInArrow(deal_remaining, packed), 7)
    kind = df.schema[key].dataType.simpleString()
    return blocks.drop("prints").join(repeated.join(copies, "block", "full"), "block", "left").mapInArrow(
        remove, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated strings of 400 bytes removed from all documents."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
