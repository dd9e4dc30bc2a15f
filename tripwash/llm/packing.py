"""Packing tokenised documents into training sequences (harmonic packing).

Pieces are sorted into classes by the reciprocal of their length: class k
takes pieces of up to ``capacity / k`` tokens, and each of its sequences is
filled with exactly k of them.  Documents may be cut, so a long one gives
full sequences and the rest is cut at class limits until little would be
wasted.  A worker packs its own partition without looking at any other; what
its unfilled sequences hold at the end is combined, so a worker pads about
one sequence.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tripwash.llm.texts import slices

END_OF_DOCUMENT = 0
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
SPACE = r"[^\S\x1c-\x1f]"  # what \s means in the split pattern; Python's own \s has four characters more
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{10000,}}(?={SPACE}|\Z)")
PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache
def load_tokenizer(ranks: bytes) -> Callable[[str], list[int]]:
    """A byte-level BPE encoder from what ``read_ranks`` returns.

    Added tokens get their own id wherever a text holds them, and what stands
    between them is encoded piece by piece.  The split pattern's lookahead
    overflows on very long runs of white space, so these are cut out, where
    the pattern would cut them, and encoded alone.
    """
    import tiktoken

    vocabulary, added = {}, {}
    for token, rank, *mark in (line.split() for line in ranks.splitlines() if line):
        (added if mark else vocabulary)[base64.b64decode(token)] = int(rank)
    added = {token.decode(): rank for token, rank in added.items()}
    between = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None
    words, spaces = (tiktoken.Encoding("corpus", pat_str=pattern, special_tokens={}, mergeable_ranks=vocabulary)
                     for pattern in (SPLIT_PATTERN, r"\s+"))

    def encode_plain(text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10000 else ():
            ids += words.encode_ordinary(text[done:run.start()]) + spaces.encode_ordinary(run[0])
            done = run.end()
        return ids + words.encode_ordinary(text[done:])

    def encode(text: str) -> list[int]:
        if not any(token in text for token in added):
            return encode_plain(text)
        ids = []
        for piece in between.split(text):
            ids += [added[piece]] if piece in added else encode_plain(piece)
        return ids

    return encode


def cut_lengths(n: int, capacity: int = 1024, waste: int = 16) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens, in order.

    A piece is left whole when a sequence full of its class pads at most
    ``waste`` tokens; otherwise the largest class limit is cut off.
    """
    lengths = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        per_sequence = capacity // rest
        limit = capacity // -(-capacity // rest)
        piece = rest if capacity - per_sequence * rest <= waste else limit
        lengths.append(piece)
        rest -= piece
    return lengths


class HarmonicPacker:
    """Deals pieces to sequences; ``add`` and ``finish`` return the pieces
    whose place has become final, as (piece, sequence, offset)."""

    def __init__(self, first_sequence: int, capacity: int = 1024):
        self.capacity, self.next = capacity, first_sequence
        self.waiting: dict[int, list] = {}

    def _close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for length, piece in pieces:
            yield piece, self.next, offset
            offset += length
        self.next += 1

    def add(self, length: int, piece: object) -> Iterator[tuple]:
        size = self.capacity // length
        waiting = self.waiting.setdefault(size, [])
        waiting.append((length, piece))
        if len(waiting) == size:
            yield from self._close(self.waiting.pop(size))

    def finish(self) -> Iterator[tuple]:
        """Combine what unfilled sequences hold, longest first.  There are
        fewer than k pieces in class k, however long the input was."""
        rest = sorted((x for waiting in self.waiting.values() for x in waiting), key=lambda x: -x[0])
        bins: list[tuple[int, list]] = []
        for length, piece in rest:
            for k, (used, pieces) in enumerate(bins):
                if used + length <= self.capacity:
                    pieces.append((length, piece))
                    bins[k] = (used + length, pieces)
                    break
            else:
                bins.append((length, [(length, piece)]))
        self.waiting = {}
        for _, pieces in bins:
            yield from self._close(pieces)


def pack_documents(df: DataFrame, ranks: bytes, text: str = "text", key: str = "doc_id",
                   capacity: int = 1024) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    A document is the ids of its text and the end id; a null or empty text is
    the end id alone, so every row, repeated ones too, is packed.  An empty
    table gives no rows.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, about 1 MB

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(shared.value)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 33, capacity)
        schema = pa.schema([pa.field(key, pa.null())])

        def rows(placed: list) -> pa.RecordBatch:
            keys = pa.array([piece[0] for piece, _, _ in placed], schema.field(key).type)
            numbers = np.array([[*piece[1:], sequence, offset] for piece, sequence, offset in placed],
                               np.int64).reshape(-1, 6)
            return pa.RecordBatch.from_arrays(
                [keys, *(pa.array(numbers[:, k]) for k in range(6))],
                [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches, text):
            schema, placed = batch.schema, []
            for name, value in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist()):
                ids = np.array([*encode(value or ""), END_OF_DOCUMENT], "<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity):
                    checksum = zlib.crc32(ids[start:start + length])
                    placed.extend(packer.add(length, (name, start, length, checksum, len(ids))))
                    start += length
            yield rows(placed)
        if last := list(packer.finish()):
            yield rows(last)

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(pack, f"`{key}` {kind}, {PIECES}")


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE ranks from ``folder``, by default TOKENIZER_DIR,
    followed by the vocabulary's added tokens in lines with a third word."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as described:
        added = [b"%s %d added" % (base64.b64encode(token["content"].encode()), token["id"])
                 for token in json.load(described)["added_tokens"]]
        return b"\n".join([ranks.read().rstrip(b"\n"), *added, b""])


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
