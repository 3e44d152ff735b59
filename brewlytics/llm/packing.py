"""Packing of documents into training sequences of a fixed number of tokens, online and in bounded space.

Each task keeps a fixed number of open windows. A piece goes into the window that it fills best; when it fits none,
the fullest is topped up with its beginning and emitted. The windows still open at a task's end are merged afterwards,
those of some dozens of tasks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from brewlytics.llm.tokens import encoder
from brewlytics.llm.words import small_batches
from brewlytics.session import materialize

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, open boolean"
NAMES = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "open"]
TASKS_MERGED = 64
ID_BYTES = 4


class Packer:
    """Open windows of one task. ``rows`` holds the pieces of emitted windows until they are taken."""

    def __init__(self, size: int, windows: int, least: int, first_id: int):
        self._size, self._windows, self._least, self._next = size, windows, least, first_id
        self._open: list[tuple[int, list]] = []
        self.rows: list[tuple] = []

    def _emit(self, pieces: list, is_open: bool = False) -> None:
        offset = 0
        for doc, start, tokens, total in pieces:
            length = len(tokens) // ID_BYTES
            self.rows.append((doc, start, length, tokens, total, self._next, offset, is_open))
            offset += length
        self._next += 1

    def add(self, doc: int | None, start: int, tokens: bytes, total: int) -> None:
        """Place a document, or a piece of one that begins at its token ``start``."""
        while tokens:
            length = len(tokens) // ID_BYTES
            if length >= self._size:
                take = self._size
                self._emit([(doc, start, tokens[:take * ID_BYTES], total)])
            else:
                room = [(self._size - filled, i) for i, (filled, _) in enumerate(self._open) if filled + length <= self._size]
                if room or len(self._open) < self._windows:
                    if not room:
                        self._open.append((0, []))
                    at = min(room)[1] if room else len(self._open) - 1
                    filled, pieces = self._open[at]
                    pieces.append((doc, start, tokens, total))
                    self._open[at] = (filled + length, pieces)
                    if filled + length == self._size:
                        self._emit(self._open.pop(at)[1])
                    return
                at = max(range(len(self._open)), key=lambda i: self._open[i][0])
                filled, pieces = self._open.pop(at)
                take = self._size - filled
                if take < self._least:  # too little to be of use
                    take = 0
                else:
                    pieces.append((doc, start, tokens[:take * ID_BYTES], total))
                self._emit(pieces)
            tokens, start = tokens[take * ID_BYTES:], start + take

    def finish(self, is_open: bool) -> None:
        for _, pieces in self._open:
            self._emit(pieces, is_open)
        self._open = []

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * len(NAMES)
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.bool_()]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], NAMES)


def _pack(tokenizer: str, end_token: int, size: int, windows: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, windows, least, TaskContext.get().partitionId() << 32)
        text_encoder, end = encoder(tokenizer), end_token.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = text_encoder.ids(text.as_py()) + end
                packer.add(doc, 0, tokens, len(tokens) // ID_BYTES)
                if len(packer.rows) >= 1000:
                    yield packer.take()
            pa.default_memory_pool().release_unused()
        packer.finish(is_open=True)
        yield packer.take()
        text_encoder.forget()
    return run


def _merge(size: int, windows: int, least: int):
    """Pack what a group of tasks left open, long pieces first, so that short ones fill the gaps."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        packer = Packer(size, windows, least, (1 << 62) + (key[0].as_py() << 32))
        rows = rows.sort_by([("length", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")])
        for doc, start, tokens, total in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "start", "tokens", "doc_tokens"))):
            packer.add(doc, start, tokens, total)
        packer.finish(is_open=False)
        return pa.Table.from_batches([packer.take()])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_token: int = 1, size: int = 2048, windows: int = 64,
                   least_piece: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, and where it lies in which sequence of at most ``size`` tokens.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit integers, ``start`` counts the ids of its document
    before it, and ``doc_tokens`` all of them. A document's ids end with ``end_token``, which is all that a null or empty
    text has. Only ends of less than ``least_piece`` tokens stay unused when a full window is emitted. Repeated rows and
    ids are packed one by one; other columns are ignored. The order of documents is that of the input's partitions, so
    a task that runs again gives the same sequences.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = materialize(texts.mapInArrow(_pack(tokenizer, end_token, size, windows, least_piece), PIECES), "pieces")
    group = F.floor(F.shiftright("sequence_id", 32) / TASKS_MERGED)
    merged = pieces.where("open").groupBy(group.alias("group")).applyInArrow(_merge(size, windows, least_piece), PIECES)
    return pieces.where("NOT open").union(merged).drop("open")
