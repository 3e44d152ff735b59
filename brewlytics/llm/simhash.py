"""Groups of texts with nearly equal SimHash fingerprints, found by Golay-code fuzzy hashing.

The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one of 4096 codewords. Words that
differ in one bit therefore share a codeword: that of either is among the codewords of the other and its neighbours.
A fingerprint is cut into three segments, each short enough to be such a word. When two fingerprints differ in at most
three bits, either one segment is equal and another differs in one bit at most, or each segment differs in exactly one
bit. The keys of both cases hold 33 bits or more of a fingerprint, so few pairs meet that aren't close.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from brewlytics.functions.components import connected_components
from brewlytics.llm.words import small_batches
from brewlytics.session import materialize

SEED = 42
MAX_DISTANCE = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code
PIECE_BYTES = 1_000_000
FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, n: int) -> Iterator[list[bytes]]:
    """Runs of ``n`` words joined by a space, in lists of bounded size; a text with fewer words is one run."""
    at, words, short = 0, [], True
    while at < len(text):
        blank = BLANK.search(text, at + PIECE_BYTES)
        to = blank.start() if blank else len(text)
        words += text[at:to].split()
        at = to
        if len(words) >= n:
            joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
            yield [joined[a:b - 1] for a, b in zip([0, *ends], ends[n - 1:])]
            words, short = words[len(words) - n + 1:], False
    if short and words:
        yield [b" ".join(words)]


def fingerprint_of(text: str | None, n: int) -> int:
    """The bits that are set in more than half of the hashes of a text's runs of words; 0 without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for runs in _shingles((text or "").encode().translate(FOLD), n):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, itertools.repeat(SEED)), np.uint64, len(runs))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(runs)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, n: int = 3) -> Column:
    """The 64-bit SimHash of a text's runs of ``n`` words, A-Z folded and repeats included."""
    udf = F.arrow_udf(lambda texts: pa.array([fingerprint_of(text.as_py(), n) for text in texts], pa.int64()), LongType())
    return udf(text)


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each single bit, and the bits to correct for each remainder."""
    single = [1]
    while len(single) < 23:
        twice = single[-1] << 1
        single.append(twice ^ GENERATOR if twice >> 11 else twice)
    errors = np.zeros(1 << 11, np.int64)
    for wrong in itertools.chain.from_iterable(itertools.combinations(range(23), k) for k in range(1, 4)):
        errors[np.bitwise_xor.reduce([single[i] for i in wrong])] = sum(1 << i for i in wrong)
    return np.array(single), errors


SINGLE, ERRORS = _syndromes()


def codewords(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The index of each word's codeword, and a row with those of the word and of all words one bit away."""
    rest = np.bitwise_xor.reduce(np.where(words[:, None] >> np.arange(23) & 1, SINGLE, 0), axis=1)
    flips = np.array([0, *(1 << np.arange(width))])
    changed = np.array([0, *SINGLE[:width]])
    near = (words[:, None] ^ flips ^ ERRORS[rest[:, None] ^ changed]) >> 11
    return near[:, 0], near


def _several(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each distinct member of the rows."""
    near = np.sort(near, axis=1)
    new = np.ones(near.shape, dtype=bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return np.nonzero(new)[0], near[new]


def fuzzy_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``row, key, asks``: close fingerprints meet on a key that one of them asks for and the other answers to.

    Either can take either part.
    """
    bits = prints.view(np.uint64)
    words = [(bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    own, near = zip(*(codewords(word, width) for word, (_, width) in zip(words, SEGMENTS)))
    several = [_several(rows) for rows in near]
    rows = np.arange(len(prints))
    for kind, (same, other) in enumerate(itertools.permutations(range(3), 2)):
        key = (kind << 34 | words[same]) << 12
        yield several[other][0], key[several[other][0]] | several[other][1], True
        yield rows, key | own[other], False
    kind = 6 << 46
    row, last = several[2]
    yield row, kind | own[0][row] << 24 | own[1][row] << 12 | last, False
    row, first = several[0]
    each = np.bincount(several[1][0], minlength=len(prints))
    place = np.repeat((np.cumsum(each) - each)[row], each[row]) + np.concatenate([np.arange(k) for k in each[row]] or [rows])
    row, first = np.repeat(row, each[row]), np.repeat(first, each[row])
    yield row, kind | first << 24 | several[1][1][place] << 12 | own[2][row], True


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        for row, key, asks in fuzzy_keys(prints):
            yield pa.record_batch({"key": pa.array(key), "print": pa.array(prints[row]), "weight": batch.column("weight").take(pa.array(row)),
                                   "asks": pa.array(np.full(len(row), asks))})


def _close(one: str, two: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(two))) <= MAX_DISTANCE


def close_prints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct fingerprints ``print, weight`` that chains of close ones connect.

    In each bucket all are first compared with the one of most weight. Afterwards only those that are still in different
    groups are compared, so a crowd of near copies doesn't cost all its pairs. All tables grow with the fingerprints, so
    joins are merged: a side that is small when compressed could still overfill the driver on its way to all tasks.
    """
    keys = prints.mapInArrow(_keys, "key long, print long, weight long, asks boolean")
    top = F.max(F.struct("weight", "print"))
    met = keys.groupBy("key").agg(top.alias("top"), F.min("print").alias("low"), F.max("print").alias("high")).where("low < high")
    shared = materialize(keys.join(met.select("key", F.col("top.print").alias("centre")).hint("merge"), "key"), "buckets")
    links = materialize(shared.where("print <> centre").where(_close("print", "centre"))
                        .select(F.col("print").alias("a"), F.col("centre").alias("b")).distinct(), "links")

    groups = connected_components(links)
    placed = shared.join(groups.hint("merge"), F.col("print") == F.col("node"), "left").select("key", "print", "asks", F.coalesce("component", "print").alias("of"))
    placed = materialize(placed, "grouped-buckets")
    split = placed.groupBy("key").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("key")
    placed = placed.join(split.hint("merge"), "key", "left_semi")
    ask, answer = placed.where("asks").alias("ask"), placed.where("NOT asks").alias("answer")
    between = (ask.join(answer.hint("merge"), "key").where("ask.print < answer.print AND ask.of <> answer.of").where(_close("ask.print", "answer.print"))
               .select(F.col("ask.print").alias("a"), F.col("answer.print").alias("b")))
    return links.union(between.distinct())


def simhash_groups(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint, component`` for each row of ``docs``: its SimHash and the smallest id reachable by links.

    Texts are linked when their fingerprints differ in at most three bits. Null and empty texts have the fingerprint 0
    and are linked like any other. Repeated rows and ids are allowed; a null id names a group only if it has no other.
    Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(text_col, n).alias("print"))
    rows = materialize(texts, "fingerprints")
    prints = materialize(rows.groupBy("print").agg(F.count("*").alias("weight"), F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected_components(close_prints(prints.select("print", "weight")))
    named = prints.join(groups.hint("merge"), F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("of"))
    least = named.groupBy("of").agg(F.min("id").alias("component"))
    return (rows.join(named.join(least.hint("merge"), "of").select("print", "component").hint("merge"), "print")
            .select("id", F.col("print").alias("fingerprint"), "component"))
