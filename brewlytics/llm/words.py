"""Words of whole texts as 64-bit codes, computed on the bytes of Arrow string columns.

A word is a run of bytes other than space and the controls 09 to 0D. Its code is a polynomial of its bytes modulo
2**64 followed by a mixing step, so it does not depend on where the word stands. Runs of words get codes the same
way from the codes of their words. Texts are handled in slices of a few megabytes, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
PIECE_BYTES = 1_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended on demand."""

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, step in (("up", self._base), ("down", self._inverse)):
                factors = np.full(size, step, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


BYTE_POWERS = Powers(0x9E3779B97F4A7C15)
WORD_POWERS = Powers(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in order; text i has the words ``bounds[i]`` up to ``bounds[i + 1]``."""

    codes: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]


def small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers 1000 rows at a time, unless the session sets a number of its own.

    Spark's default of 10,000 rows would hold tens of megabytes of text several times over in each task.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string column and where each text starts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with few megabytes of text; a longer text forms a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


def _piece_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first position from ``at + PIECE_BYTES`` on where no word is cut."""
    end = at + PIECE_BYTES
    if end >= len(data):
        return len(data)
    stop = int(offsets[np.searchsorted(offsets, end)])
    while end < stop:
        blanks = np.flatnonzero(SPACE[data[end:min(end + 4096, stop)]])
        if len(blanks):
            return end + int(blanks[0])
        end = min(end + 4096, stop)
    return stop


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """All words of all texts. ``lower`` folds A-Z to a-z, and nothing else."""
    data, offsets = text_bytes(texts)
    codes, starts, ends, at = [], [], [], 0
    while at < len(data):
        to = _piece_end(data, offsets, at)
        piece = data[at:to]
        solid = ~SPACE[piece]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        heads = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, to)] - at
        first[heads] = solid[heads]
        last[heads - 1] = solid[heads - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        BYTE_POWERS.reach(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        values = (LOWER[piece] if lower else piece).astype(np.uint64) + np.uint64(1)
        np.cumsum(values * BYTE_POWERS.up[:len(piece)], out=total[1:])
        codes.append(mix((total[end] - total[start]) * BYTE_POWERS.down[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(join(codes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, offsets), data, offsets)


class Runs:
    """Codes of runs of words: ``code(a, b)`` is that of the words a up to b, for arrays of positions."""

    def __init__(self, codes: np.ndarray):
        WORD_POWERS.reach(len(codes) + 1)
        self._total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * WORD_POWERS.up[:len(codes)], out=self._total[1:])

    def code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self._total[b] - self._total[a]) * WORD_POWERS.down[a] + (b - a).astype(np.uint64))

    def every(self, width: int) -> np.ndarray:
        """The code of each run of ``width`` words, those across two texts included."""
        n = max(0, len(self._total) - width)
        return mix((self._total[width:] - self._total[:n]) * WORD_POWERS.down[:n] + np.uint64(width))
