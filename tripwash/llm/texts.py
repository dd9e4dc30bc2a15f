"""Vectorised work on the UTF-8 bytes of whole Arrow batches.

The text operators run inside ``mapInArrow`` tasks.  Instead of looping over
documents they treat a slice of a batch as one byte array with text
boundaries, so word counts, shingles and substring fingerprints cost a few
array passes however many texts the slice holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripwash.session import fresh_work_dir

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20290101).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as parquet under the shared folder and read back.

    This cuts the lineage: later jobs reread files that outlive any executor.
    """
    target = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of ``column``
    (a single longer text gets a slice of its own)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + (SLICE_BYTES >> 2)), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have[:n]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Fingerprints:
    """64-bit fingerprints of arbitrary substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _powers_of(pow(_BASE, -1, 2**64), len(self._sums))
        return scramble((self._sums[ends] - self._sums[starts]) * shift[starts])


class Texts:
    """The bytes of some texts back to back; a null text counts as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"").cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
        data = data[bounds[0]:bounds[-1]]
        self.data = LOWER[data] if lower else data
        self.bounds = bounds - bounds[0]
        self.n = len(column)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text ``mask`` marks."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.bounds])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal marked runs; none crosses texts."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+``."""
        return self.runs(~SPACE[self.data])


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``width`` consecutive words and the index of each
    window's first word; windows that would cross texts are left out."""
    n = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n, np.uint64)
    for k in range(width):
        combined = combined * np.uint64(0x5851F42D4C957F2D) + hashes[k:k + n]
    first = np.flatnonzero(text[:n] == text[width - 1:width - 1 + n]) if n else np.zeros(0, np.int64)
    return scramble(combined[first]), first
