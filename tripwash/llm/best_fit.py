"""Packing whole documents into as few sequences as possible.

Documents are not cut unless they exceed a sequence, so the work is to find out
which lengths go together.  ``patterns.plan_bins`` decides that from the
histogram of lengths alone.  Pieces are then numbered in order of length across
the cluster, and a piece's number tells its sequence and its place there: no
task ever sees more than its own rows and the plan.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.llm.patterns import Pattern, plan_bins
from tripwash.llm.texts import slices, written
from tripwash.operators.indexing import add_row_index

END_OF_DOCUMENT = 1
CACHED_CHUNKS = 400_000
LONG_CHUNK = 100
WORD_END = b"\xff"  # stands for the vocabulary's word-end mark; no UTF-8 text holds this byte
PLAIN_CHUNK = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# the vocabulary's own split, for lower-case chunks of the characters above
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_of() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for:
    printable ones for themselves, the others for 256 and up in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache
def load_encoder(described: str) -> Callable[[str], bytes]:
    """From a tokenizer's JSON: a function from a text to its ids as
    little-endian unsigned 32-bit numbers.

    White space separates words and has no ids of its own, so a text's ids are
    those of its chunks between white space, and frequent chunks are looked up.  Chunks
    of plain Latin letters, digits and signs are merged by a faster library
    with the same vocabulary; all others go through the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(described)
    byte_of, ranks = _byte_of(), {}
    for token, rank in json.loads(described)["model"]["vocab"].items():
        word = token.removesuffix("</w>")
        ranks[bytes(byte_of[c] for c in word) + (WORD_END if word != token else b"")] = rank
    merge = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def ids_of(chunk: bytes) -> bytes:
        text = chunk.decode()
        if len(chunk) > LONG_CHUNK or "<|" in text or not PLAIN_CHUNK.fullmatch(text):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = [x for word in PLAIN_SPLIT.findall(text.lower()) for x in merge(word.encode() + WORD_END)]
        return np.array(ids, "<u4").tobytes()

    class Known(dict):
        def __missing__(self, chunk: bytes) -> bytes:
            ids = ids_of(chunk)
            if len(chunk) <= LONG_CHUNK:
                if len(self) >= CACHED_CHUNKS:
                    self.clear()
                self[chunk] = ids
            return ids

    known = Known()
    return lambda text: b"".join(map(known.__getitem__, text.encode().split()))


def places(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Where numbered pieces go, one column per run of numbers: first number,
    length, pieces per sequence, first sequence, offset there."""
    runs, sequence = [], 0
    for pattern, bins in plan:
        offset = 0
        for length, times in pattern:
            runs.append((length, bins * times, times, sequence, offset))
            offset += length * times
        sequence += bins
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    first = np.cumsum(runs[1]) - runs[1]
    return np.stack([first, runs[0], *runs[2:]])


def pack_whole_documents(df: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                         capacity: int = 4096) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    A document is the ids of its text and the end id; a null or empty text is
    the end id alone, so every row, repeated ones too, is packed.  Only
    documents longer than ``capacity`` are cut, into full pieces and a rest.  An
    empty table gives no rows.  ``ids_crc32`` is the checksum of the piece's ids
    as little-endian unsigned 32-bit numbers.  Only ``key`` and ``text`` are
    read, so other columns may have any name.
    """
    context = df.sparkSession.sparkContext
    shared = context.broadcast(tokenizer)  # a vocabulary file, about 2 MB
    names = ["piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(shared.value)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in slices(batches, "text"):
            row, pieces = [], []
            for k, value in enumerate(batch.column("text").to_pylist()):
                ids = encode(value or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = memoryview(ids)[4 * start:4 * (start + capacity)]
                    row.append(k)
                    pieces.append((piece, start, len(part) // 4, zlib.crc32(part)))
            numbers = np.array(pieces, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row, pa.int64())),
                                              pa.array(numbers[:, 0].astype(np.int32)),
                                              *(pa.array(numbers[:, k]) for k in (1, 2, 3))], ["key", *names])

    kind = df.schema[key].dataType.simpleString()
    pieces = written(df.select(F.col(key).alias("key"), F.col(text).alias("text"))
                     .mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long"), "pieces")
    # at most ``capacity`` rows, whatever the table's size
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = context.broadcast(places(plan_bins(histogram, capacity)))
    # the second key spreads a frequent length over several ranges
    numbered = add_row_index(pieces.withColumn("spread", F.xxhash64("key", "piece")), ["length", "spread"], "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, length, times, sequence, offset = plan.value
        for batch in batches:
            number = batch.column("number").to_numpy()
            run = np.searchsorted(first, number, "right") - 1
            at = number - first[run]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ["key", *names]), pa.array(sequence[run] + at // times[run]),
                 pa.array(offset[run] + at % times[run] * length[run])], [key, *names, "sequence_id", "offset"])

    return numbered.select("key", *names, "number").mapInArrow(
        place, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def read_tokenizer(folder: str | None = None) -> str:
    """The description of the word BPE vocabulary in ``folder``, by default
    TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as the plan finds."""
    return pack_whole_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
