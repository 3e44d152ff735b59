"""Alignment of two tokenizers over the same texts, by divide and conquer at the ends that their tokens share.

Between two shared ends the tokens of both sides cover the same bytes. An interval is divided at a shared end near its
middle, which bisection finds in the other tokenizer's ends, and both halves are divided further. In an interval of few
tokens all ends are looked up at once. An interval without a shared end inside is a group. All intervals of a block of
texts are divided at the same time.

How often an id of one side is linked to an id of the other, that is, how often their tokens share bytes, is counted over
all texts. A text needs the counts of its own links only. So links are stored as places in the list of distinct pairs of
their block, and the counts of these pairs are brought to each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from brewlytics.llm.tokens import TextEncoder
from brewlytics.llm.words import slices, small_batches
from brewlytics.session import materialize

ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, links binary, a int, b int, times long"
RESULT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
SMALL = 32  # tokens of an interval that is not divided further
PROBES = 8  # ends near the middle that are looked up one by one before all in the interval are


def _all_shared(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All shared inner ends of intervals of tokens, and the interval of each."""
    size = high - low - 1
    of = np.repeat(np.arange(len(low)), size)
    at = np.arange(len(of)) + np.repeat(low - np.cumsum(size) + size, size)
    ends = ends_a[at]
    shared = ends_b[np.searchsorted(ends_b, ends)] == ends
    return at[shared], of[shared]


def _nearest_shared(ends_a: np.ndarray, ends_b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of tokens its shared inner end that is nearest to the middle, or -1."""
    at, of = _all_shared(ends_a, ends_b, low, high)
    order = np.lexsort((np.abs(2 * at - (low + high)[of]), of))
    of, first = np.unique(of[order], return_index=True)
    nearest = np.full(len(low), -1)
    nearest[of] = at[order][first]
    return nearest


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray) -> np.ndarray:
    """The tokens of ``a``, by position, at whose end a token of ``b`` ends too.

    Ends are byte positions that grow over all texts; text i has the tokens ``bounds[i]`` up to ``bounds[i + 1]``, one at
    least, of the same bytes on both sides.
    """
    found, small = [bounds_a[1:] - 1], []
    low, high, low_b, high_b = bounds_a[:-1], bounds_a[1:], bounds_b[:-1], bounds_b[1:]
    step = np.zeros(len(low), np.int64)
    while True:
        open_ = (high - low > 1) & (high_b - low_b > 1) & (step < 2 * (high - low))
        few = open_ & (high - low <= SMALL)
        small.append((low[few], high[few]))
        open_ &= ~few
        low, high, low_b, high_b, step = (x[open_] for x in (low, high, low_b, high_b, step))
        if not len(low):
            low, high = (np.sort(np.concatenate(side)) for side in zip(*small))  # in the order of the texts, as bisection is faster then
            return np.sort(np.concatenate([*found, _all_shared(ends_a, ends_b, low, high)[0]]), kind="stable")
        at = (low + high) // 2 - 1 + np.where(step & 1, (step + 1) // 2, -(step // 2))
        inside = (at >= low) & (at < high - 1)
        at = np.where(inside, at, low)
        far = np.flatnonzero(step >= PROBES)
        if len(far):
            at[far] = _nearest_shared(ends_a, ends_b, low[far], high[far])
            inside[far] = at[far] >= 0
            step[far] = 2 * (high - low)[far]  # nothing is left to look up
        place = np.searchsorted(ends_b, ends_a[at])
        hit = inside & (ends_b[place] == ends_a[at])
        found.append(at[hit])
        miss, cut, cut_b = ~hit, at[hit] + 1, place[hit] + 1
        low, high = np.concatenate([low[miss], low[hit], cut]), np.concatenate([high[miss], cut, high[hit]])
        low_b, high_b = np.concatenate([low_b[miss], low_b[hit], cut_b]), np.concatenate([high_b[miss], cut_b, high_b[hit]])
        step = np.concatenate([step[miss] + 1, np.zeros(2 * len(cut), np.int64)])


class PlainEncoder(TextEncoder):
    """Encodes texts with a space before them. The strings of special tokens are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True
        self._added = []

    def ids(self, text: str) -> bytes:
        start = text.partition(" ")[0].partition("\n")[0]
        ids = self._spaced[start] if self._mode == "keeps" else None
        if ids is None:
            return self._whole(" " + text)
        if start == text:
            return ids
        # What follows a word is encoded as it is behind any other word.
        after = super().ids("a" + text[len(start):])
        return ids + after[len(self._bare["a"]):]

    def token_bytes(self) -> list[bytes]:
        """What each id stands for, by the byte-level alphabet: printable bytes stand for themselves, others follow 255."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        letters = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
        tokens = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        return [bytes(letters.get(c, 0) for c in token or "") for token in tokens]


class PieceEncoder:
    """Encodes texts with a sentencepiece model, which puts a space before them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)

    def ids(self, text: str) -> bytes:
        return np.array(self._model.encode(text), dtype="<u4").tobytes()

    def token_bytes(self) -> list[bytes]:
        """What each id stands for: its piece with spaces for U+2581, or one byte."""
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in pieces]


class Side:
    """One tokenizer's tokens of a block of texts."""

    def __init__(self, path: str):
        self._encoder = PieceEncoder(path) if path.endswith(".model") else PlainEncoder(path)
        each = self._encoder.token_bytes()
        self._bytes = np.frombuffer(b"".join(each), np.uint8)
        self._lengths = np.array([len(b) for b in each])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def tokens(self, texts: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each text, or None if they don't give back a space and the text."""
        tokens = [np.frombuffer(self._encoder.ids(text.decode()), "<u4") if text else None for text in texts]
        for i, ids in enumerate(tokens):
            if ids is not None:
                lengths = self._lengths[ids]
                if lengths.sum() != len(texts[i]) + 1 or not lengths.all():
                    tokens[i] = None
        kept = [i for i, ids in enumerate(tokens) if ids is not None]
        if kept:
            ids = np.concatenate([tokens[i] for i in kept])
            lengths = self._lengths[ids]
            place = np.repeat(self._starts[ids] - np.cumsum(lengths) + lengths, lengths)
            place += np.arange(len(place))
            same = self._bytes[place] == np.frombuffer(b" " + b" ".join(texts[i] for i in kept), np.uint8)
            starts = np.cumsum([0, *(len(texts[i]) + 1 for i in kept[:-1])])
            for wrong in np.flatnonzero(~np.logical_and.reduceat(same, starts)):
                tokens[kept[wrong]] = None
        return tokens

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._lengths[ids])


_SIDES: dict[str, Side] = {}


def _side(path: str) -> Side:
    """The worker's encoder for a file, kept from task to task."""
    if path not in _SIDES:
        _SIDES[path] = Side(path)
    return _SIDES[path]


@cache
def _numbers(digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of so many digits at most, with room for a mark behind them: their bytes, which of these are used, and how many."""
    numbers, powers = np.arange(10 ** digits)[:, None], 10 ** np.arange(digits - 1, -1, -1)
    text = np.zeros((len(numbers), digits + 1), np.uint8)
    text[:, :-1] = numbers // powers % 10 + ord("0")
    used = np.ones(text.shape, dtype=bool)
    used[:, :-2] = numbers >= powers[:-1]
    return text, used, used.sum(axis=1)


def _digits(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal digits followed by its mark, as bytes, and where each ends."""
    numbers, used, sizes = _numbers(len(str(int(ids.max()))))
    text = numbers.take(ids, axis=0)
    text[:, -1] = marks
    return text[used.take(ids, axis=0)], np.cumsum(sizes[ids])


def _group_digests(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, texts: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``. ``last_a`` and ``last_b`` end the groups, ``texts`` the texts."""
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    at_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)
    at_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = ids_a, ids_b
    marks[at_a[last_a]], marks[at_b[last_b]] = ord("|"), ord(";")
    written, ends = _digits(ids, marks)
    stops, start, digests = ends[at_b[texts]], 0, []
    for stop in stops.tolist():
        digests.append(hashlib.sha256(written[start:stop - 1]).hexdigest())
        start = stop
    return digests


def _align_block(batch: pa.RecordBatch, block: int, a: Side, b: Side) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each distinct pair of linked ids."""
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    tokens = [*zip(a.tokens(texts), b.tokens(texts))]
    some = np.array([x is not None and y is not None for x, y in tokens], dtype=bool)
    n = np.zeros((4, len(texts)), np.int64)
    digests, links = np.full(len(texts), "", object), np.full(len(texts), b"", object)
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if some.any():
        ids_a, ids_b = (np.concatenate(side) for side in zip(*(t for t, kept in zip(tokens, some) if kept)))
        sizes = np.array([[len(x), len(y)] for (x, y), kept in zip(tokens, some) if kept]).T
        bounds_a, bounds_b = np.pad(np.cumsum(sizes, axis=1), ((0, 0), (1, 0)))
        ends_a, ends_b = a.ends(ids_a), b.ends(ids_b)
        last_a = shared_ends(ends_a, ends_b, bounds_a, bounds_b)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        text_ends = ends_a[bounds_a[1:] - 1]
        digests[some] = _group_digests(ids_a, ids_b, last_a, last_b, bounds_b[1:] - 1)

        # Each stretch between two neighbouring ends of either side lies in one token of both: this is a link.
        both = np.concatenate([ends_a, np.delete(ends_b, last_b)])
        both.sort(kind="stable")
        pair = ids_a[np.searchsorted(ends_a, both)].astype(np.int64) << 32 | ids_b[np.searchsorted(ends_b, both)]
        pairs, place, times = np.unique(pair, return_inverse=True, return_counts=True)
        stops = np.searchsorted(both, text_ends, "right")
        place = place.astype("<u4")
        links[some] = [pa.compress(part, "zstd", asbytes=True) for part in np.split(place, stops[:-1])]
        groups = np.searchsorted(last_a, bounds_a[1:] - 1, "right")
        n[:, some] = [*sizes, np.diff(groups, prepend=0), np.diff(stops, prepend=0)]
    none = lambda kind, size: pa.nulls(size, kind)
    names = [field.partition(" ")[0] for field in ALIGNED.split(", ")]
    yield pa.record_batch([batch.column("id"), *map(pa.array, n), pa.array(digests, pa.string()), pa.array(np.full(len(texts), block)), pa.array(links, pa.binary()),
                           none(pa.int32(), len(texts)), none(pa.int32(), len(texts)), none(pa.int64(), len(texts))], names)
    yield pa.record_batch([*(none(pa.int64(), len(pairs)) for _ in range(5)), none(pa.string(), len(pairs)), pa.array(np.full(len(pairs), block)), none(pa.binary(), len(pairs)),
                           pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times)], names)


def _align(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                yield from _align_block(part, block, _side(path_a), _side(path_b))
                block += 1
    return run


def _sum_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """The counts of a block's pairs, added up over each text's links."""
    pairs = pairs.sort_by([("a", "ascending"), ("b", "ascending")])
    count, best = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    sums = []
    for packed, n in zip(texts.column("links"), texts.column("n_links").to_pylist()):
        place = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * n, "zstd"), "<u4") if n else np.zeros(0, np.int64)
        sums.append((int((count[place] == best[place]).sum()), int(count[place].sum())))
    n_best, count_sum = zip(*sums) if sums else ((), ())
    columns = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
    return pa.table({name: columns.get(name, texts.column(name) if name in texts.column_names else None)
                     for name in (field.partition(" ")[0] for field in RESULT.split(", "))})


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for each row of ``docs``.

    Texts are encoded with a space before them and without special tokens, whose strings are plain text. ``path_a`` and
    ``path_b`` are vocabulary files, a byte-level ``.json`` or a sentencepiece ``.model``. ``n_links`` counts the pairs of
    tokens that share bytes, ``count_sum`` adds up how often each link's ids are linked in all texts, and ``n_best`` counts
    the links whose ids are linked as often as any with that id of ``path_b``. ``groups`` is the SHA-256 of the ids by group.
    Null and empty texts, and those whose tokens don't give back the text, have zeros and an empty ``groups``. Repeated rows
    and ids are allowed, and each counts. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = materialize(texts.mapInArrow(_align(path_a, path_b), ALIGNED), "aligned-texts")
    pairs = rows.where("a IS NOT NULL").select("block", "a", "b", "times")
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("times").alias("count")), "pair-counts")
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    known = pairs.join(counts.join(best, "b"), ["a", "b"]).select(F.col("block").alias("of"), "a", "b", "count", "best")
    aligned = rows.where("a IS NULL").drop("a", "b", "times")
    return aligned.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(_sum_counts, RESULT)
