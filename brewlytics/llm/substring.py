"""Removal of long passages that an earlier document already has, by relative Lempel-Ziv parsing.

The reference that documents are parsed against is every earlier document, indexed by content-defined blocks: runs of a
quarter of a window, chosen so that each window holds at least one, and equal windows hold the same ones.
Around a block lie all windows that hold it. If an earlier document has these whole surroundings, all of them belong to
a factor copied from there. Only at the boundaries of factors, where surroundings differ, are single windows compared.
Neighbouring windows then join greedily to maximal factors, and these are the duplicate spans. A text that several
documents have is parsed once, for the first of them; for all others it is one factor.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructType

from brewlytics.llm.words import Runs, slices, small_batches, words_of
from brewlytics.session import materialize

SMALL_ROWS = 1_000_000  # a table of this many pairs of numbers may be sent to every task
WHOLE = 1 << 40  # beyond the last word of any text


def block_words(window: int) -> int:
    return max(1, window // 4)


def _over(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values, by doubling."""
    done, span = values, 1
    while 2 * span <= width:
        done, span = pick(done[:-span], done[span:]), 2 * span
    return pick(done[:len(values) - width + 1], done[width - span:]) if width > span else done


def find_blocks(bounds: np.ndarray, runs: Runs, window: int) -> np.ndarray:
    """Positions of the chosen blocks: those with the least code in some window."""
    block, n = block_words(window), int(bounds[-1])
    places = window - block + 1
    if n < window:
        return np.zeros(0, np.int64)
    codes = runs.every(block)
    least = _over(codes, places, np.minimum)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    least = np.where(np.arange(len(least)) + window <= bounds[text + 1], least, np.uint64(0))  # within one text
    edge = np.zeros(places - 1, np.uint64)
    return np.flatnonzero(codes == _over(np.concatenate([edge, least, edge]), places, np.maximum))


def surroundings(at: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For blocks at these word positions: their text, and where the windows that hold them begin and end."""
    text = np.searchsorted(bounds, at, side="right") - 1
    before = window - block_words(window)
    return text, np.maximum(at - before, bounds[text]), np.minimum(at + window, bounds[text + 1])


def _blocks(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's blocks with their surroundings. Where these recur in a text, as in long repetitions, one row lists all places."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            runs = Runs(words.codes)
            at = find_blocks(words.bounds, runs, window)
            text, start, stop = surroundings(at, words.bounds, window)
            around = runs.code(start, stop) * np.uint64(2 * window + 1) + (at - start).astype(np.uint64)
            block = runs.code(at, at + block_words(window))
            order = np.lexsort((at, around, block, text))
            text, block, around, at = text[order], block[order], around[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(text) != 0) | (block[1:] != block[:-1]) | (around[1:] != around[:-1])
            heads = np.flatnonzero(new)
            rows, ends = pa.array(text[heads]), np.append(heads, len(at)).astype(np.int32)
            yield pa.record_batch({
                "id": part.column("id").take(rows), "body": part.column("body").take(rows),
                "places": pa.ListArray.from_arrays(ends, at - words.bounds[text]), "block": pa.array(block[heads].view(np.int64)),
                "around": pa.array(around[heads].view(np.int64))})


def _windows(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of all windows around the blocks listed in ``places``."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            runs, places = Runs(words.codes), part.column("places")
            listed = places.flatten()
            of = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy(zero_copy_only=False))
            at = listed.field("at").to_numpy(zero_copy_only=False) + words.bounds[of]
            _, start, stop = surroundings(at, words.bounds, window)
            n = stop - start - window + 1
            which = np.repeat(np.arange(len(at)), n)
            offset = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            begin = start[which] + offset
            rows = pa.array(which)
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(of[which])), "around": listed.field("around").take(rows),
                "block": listed.field("block").take(rows), "first": pa.array(begin - at[which]),
                "code": pa.array(runs.code(begin, begin + window).view(np.int64))})


RESULT = StructType().add("kept", StringType()).add("n_words", "long").add("n_removed", "long")


def _cut(window: int):
    """Each text without its factors. ``copied``: where copied windows begin, as pairs of first and last word."""
    def cut(texts: pa.Array, copied: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, pairs in zip(texts, copied):
            words = words_of(pa.array([text.as_py()], texts.type))
            n = len(words.codes)
            change = np.zeros(n + 1, np.int64)
            if pairs.is_valid and n >= window:
                pairs = pairs.values
                np.add.at(change, pairs.field("first").to_numpy(zero_copy_only=False), 1)
                np.add.at(change, np.minimum(pairs.field("last").to_numpy(zero_copy_only=False) + window, n), -1)
            gone = np.cumsum(change[:n]) > 0
            n_words.append(n)
            n_removed.append(int(gone.sum()))
            if not gone.any():
                kept.append(text.as_py())
                continue
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            data, at, parts = words.data.tobytes(), 0, []
            for start, stop in turns.reshape(-1, 2):  # the white space after a factor goes with it
                parts.append(data[at:words.starts[start]])
                at = words.starts[stop] if stop < n else len(data)
            kept.append(b"".join([*parts, data[at:]]).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                          ["kept", "n_words", "n_removed"])
    return cut


def copied_windows(texts: DataFrame, window: int) -> DataFrame:
    """``id, body, copied``: for each text with windows that an earlier one has, where these begin, as ranges.

    ``texts`` has a numeric ``id``, the ``text`` and ``body``, a code of the text that tells rows of one id apart.
    """
    blocks = materialize(texts.where("id IS NOT NULL").select("id", "body", "text").mapInArrow(
        functools.partial(_blocks, window), "id long, body long, places array<long>, block long, around long"), "blocks")
    first = F.min(F.struct("id", "body", F.col("places")[0].alias("at")))
    seen = blocks.groupBy("block", "around").agg(first.alias("first"), F.max("id").alias("last_id"))
    seen = materialize(seen.select("block", "around", "first.*", "last_id"), "surroundings")

    # Boundaries: blocks with several surroundings, of which each is looked at in the first document that has it.
    torn = seen.groupBy("block").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("block")
    edges = (seen.join(torn, "block", "left_semi").groupBy("id", "body")
             .agg(F.collect_list(F.struct("at", "block", "around")).alias("places")))
    windows = materialize(texts.join(edges, ["id", "body"]).select("id", "text", "places").mapInArrow(
        functools.partial(_windows, window), "id long, around long, block long, first long, code long"), "windows")
    earliest = windows.groupBy("code").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    edges = (windows.join(earliest, "code").where("id > low").groupBy("block", "around")
             .agg(F.collect_set("first").alias("firsts")))

    # A later document that has a whole surrounding has copied all of its windows.
    before = window - block_words(window)
    known = (seen.join(edges, ["block", "around"], "left").where("id < last_id OR firsts IS NOT NULL")
             .select("block", "around", F.col("id").alias("first_id"), "firsts"))
    known = materialize(known, "known-blocks")  # so that Spark can split the frequent keys of the next join
    found = blocks.join(known, ["block", "around"]).where("id > first_id OR firsts IS NOT NULL")
    some = F.flatten(F.transform("places", lambda at: F.transform("firsts", lambda x: F.struct((at + x).alias("first"), (at + x).alias("last")))))
    reach = F.transform("places", lambda at: F.struct(F.greatest(at - before, F.lit(0)).alias("first"), at.alias("last")))
    ranges = found.select("id", "body", F.when(F.col("id") > F.col("first_id"), reach).otherwise(some).alias("ranges"))
    return ranges.groupBy("id", "body").agg(F.flatten(F.collect_list("ranges")).alias("copied"))


def _repeated_texts(texts: DataFrame) -> DataFrame:
    """``body, owner``: the first document of each text that several have."""
    first = texts.where("id IS NOT NULL").groupBy("body").agg(F.min("id").alias("owner"), F.max("id").alias("last_id"))
    repeated = materialize(first.where("owner < last_id").select("body", "owner"), "repeated-texts")
    return F.broadcast(repeated) if repeated.count() <= SMALL_ROWS else repeated


def remove_copied_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without every word inside ``window`` consecutive words that also stand in a document of smaller id.

    The text column holds what is left, with its own white space; ``n_words`` (before) and ``n_removed`` are added and
    replace columns of these names. What counts is the input, not what is left of earlier documents. Null texts stay
    null and have 0 words. Rows that share an id keep the passages they share with each other; a row with a null id is
    neither changed nor looked at. Other columns pass through.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop(*{"n_words", "n_removed"} - {id_col, text_col})
    body = F.xxhash64(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), body.alias("body"), F.col(text_col).alias("text"))
    repeated = _repeated_texts(texts)
    ranges = copied_windows(texts.join(repeated, "body", "left").where("owner IS NULL OR id = owner").drop("owner"), window)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("id"), body.alias("body"))
    cut = F.arrow_udf(_cut(window), RESULT)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(WHOLE).alias("last")))
    copied = F.when(F.col("id") > F.col("owner"), whole).otherwise(F.col("copied"))
    done = row.join(ranges, ["id", "body"], "left").join(repeated, "body", "left").select("row", cut(F.col("row")[text_col], copied).alias("cut"))
    names = [F.col("cut.kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return done.select(*names, "cut.n_words", "cut.n_removed")
