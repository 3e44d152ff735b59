"""Groups of texts whose sets of word n-grams have at least a given Jaccard similarity.

This is a T-occurrence search: two sets are similar when one occurs on at least T of the other's inverted lists. As
in DivideSkip, each text's lists are divided into few short ones (its rarest n-grams), which are merged, and the long
rest, which is only probed by binary search for candidates met on enough short lists. Spark's shuffle merges the
short lists; the long ones are never built, as probing a candidate's own sorted set answers the same question.

Equal sets count as one. In a crowd of near copies the texts are first compared with a few centres per list, and
afterwards only texts that are still in different groups are compared, so a crowd doesn't cost all its pairs and yet
no link between two groups is lost. Each text's short lists carry a small digest of its whole set, which tells most pairs
that can't be similar apart before their lists are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from brewlytics.functions.components import connected_components
from brewlytics.llm.words import Runs, mix, slices, small_batches, words_of
from brewlytics.session import discard, materialize

SHORT_MATCHES = 3  # shared short lists that a candidate must have; the method's threshold less its long lists
CENTRES = 8  # texts of a list that all others on it are compared with first
FREQUENT = 1 << 18  # frequent n-grams that are ranked by how many texts have them
COUNTED_GRAMS = 2_000_000  # n-grams of a task that are counted together; those met REPEATED times are reported
REPEATED = 3
MARKS = 4  # 64-bit integers in the digest of a set
SUMMARY = ["id", "n", "code", "gram", "times"]


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, gram)`` for each text's distinct n-grams; a text of fewer than ``n`` words has one, all of it."""
    words = words_of(texts, lower=True)
    sizes = np.diff(words.bounds)
    runs, text = Runs(words.codes), np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(text))
    stop = np.minimum(start + n, words.bounds[text + 1])
    whole = (stop - start == n) | (start == words.bounds[text])
    text, gram = text[whole], runs.code(start[whole], stop[whole])
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
    return text[new], gram[new]


def set_codes(text: np.ndarray, gram: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The size and a code of each text's set."""
    size = np.bincount(text, minlength=n_texts)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(size)
    return size, mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def set_marks(text: np.ndarray, gram: np.ndarray, n_texts: int) -> np.ndarray:
    """A row of ``MARKS`` integers per text: each bit is the parity of the number of its n-grams that fall on this bit.

    An n-gram that only one of two sets has changes one bit, so sets differ by at least as many n-grams as bits.
    """
    bits = 64 * MARKS
    falls = np.bincount(text * bits + (gram % np.uint64(bits)).astype(np.int64), minlength=n_texts * bits)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64).reshape(n_texts, MARKS)


def _repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
    """N-grams that several texts have, and how many."""
    gram, times = np.unique(np.concatenate(parts or [np.zeros(0, np.uint64)]), return_counts=True)
    gram, times = gram[times >= REPEATED], times[times >= REPEATED]
    none = pa.nulls(len(gram), pa.int64())
    return pa.record_batch([none, none, none, pa.array(gram.view(np.int64)), pa.array(times.astype(np.int64))], SUMMARY)


def _summaries(n: int):
    """Per text: id, set size and set code. Besides, n-grams that many texts have, and in how many they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n_seen = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                text, gram = gram_sets(part.column("text"), n)
                size, code = set_codes(text, gram, len(part))
                none = pa.nulls(len(part), pa.int64())
                yield pa.record_batch([part.column("id"), pa.array(size.astype(np.int64)), pa.array(code), none, none], SUMMARY)
                seen, n_seen = [*seen, gram], n_seen + len(gram)
                if n_seen > COUNTED_GRAMS:
                    yield _repeated(seen)
                    seen, n_seen = [], 0
        yield _repeated(seen)
    return run


def rare_first(gram: np.ndarray, frequent: np.ndarray, level: np.ndarray) -> np.ndarray:
    """N-grams as numbers that sort the rarely used before the frequent."""
    rank = np.zeros(len(gram), np.uint64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
        rank = np.where(frequent[at] == gram, level[at], rank)
    return rank << np.uint64(57) | gram >> np.uint64(7)


def needed(size, percent: int):
    """The least overlap of a set of this size with any set as similar as ``percent``; for arrays and columns."""
    return F.ceil(size * percent / 100 - 1e-9) if isinstance(size, Column) else -(-size * percent // 100)


def _short_lists(n: int, percent: int, frequent: np.ndarray, level: np.ndarray):
    """Per text: those of its n-grams, rarest first, that go into the merged inverted lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, gram = gram_sets(part.column("text"), n)
                size, code = set_codes(text, gram, len(part))
                key = rare_first(gram, frequent, level)
                order = np.lexsort((key, text))
                least = needed(size, percent)
                short = size - least + np.minimum(SHORT_MATCHES, least)
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                marks = set_marks(text, gram, len(part))
                keep = place < short[text]
                text, key = text[keep], key[order][keep]
                yield pa.record_batch({"gram": pa.array(key.view(np.int64)), "code": pa.array(code[text]),
                                       "n": pa.array(size[text].astype(np.int64)),
                                       "marks": pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * MARKS, marks[text].ravel())})
    return run


def _bags(n: int):
    """Per text: the code of its set and its n-grams, sorted, as packed 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, gram = gram_sets(part.column("text"), n)
                size, code = set_codes(text, gram, len(part))
                ends = np.cumsum(size)
                bags = [gram[a:b].tobytes() for a, b in zip(ends - size, ends)]
                yield pa.record_batch({"code": pa.array(code), "bag": pa.array(bags, pa.binary())})
    return run


@F.arrow_udf(LongType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Common members of two sorted sets: each member of the smaller is looked up in the larger."""
    counts = []
    for a, b in zip(left, right):
        a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
        counts.append(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) else 0)
    return pa.array(counts, pa.int64())


def _similar(pairs: DataFrame, texts: DataFrame, firsts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, n_a, n_b) that reach the similarity."""
    codes = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    ids = firsts.join(codes, "code", "left_semi").select("id")
    wanted = texts.join(ids, "id", "left_semi").union(texts.where("id IS NULL"))  # null never joins
    bags = wanted.select("text").mapInArrow(_bags(n), "code long, bag binary")
    bags = materialize(bags.join(codes, "code", "left_semi").groupBy("code").agg(F.first("bag").alias("bag")), "bags")
    both = (pairs.join(bags.select(F.col("code").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("code").alias("b"), F.col("bag").alias("bag_b")), "b")
            .select("a", "b", "n_a", "n_b", overlap("bag_a", "bag_b").alias("common")))
    return both.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def common(n_a: Column, n_b: Column, percent: int) -> Column:
    """The least number of n-grams that two similar sets of these sizes share."""
    return F.ceil((n_a + n_b) * percent / (100 + percent) - 1e-9)


def enough(n_a: Column, n_b: Column, percent: int) -> Column:
    """On how many common short lists two sets of these sizes must be met to be similar.

    Take the set whose short lists end first in the order of n-grams. All that these have in common with the other set
    is met there, and its long lists can add no more than their number.
    """
    most = F.greatest(needed(n_a, percent), needed(n_b, percent))
    return common(n_a, n_b, percent) - most + F.least(F.lit(SHORT_MATCHES), most)


def _meet(one: DataFrame, two: DataFrame, condition: str, percent: int) -> DataFrame:
    """Pairs ``a, b, n_a, n_b`` (a < b) of texts from either table that are met on enough common lists.

    ``condition`` compares a row of ``one`` and of ``two`` and must hold for one order of a pair only on each list.
    A list of ``one`` stands for ``times`` lists.
    """
    n_a, n_b = F.col("one.n"), F.col("two.n")
    fitting = (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (F.least("one.n_lists", "two.n_lists") >= enough(n_a, n_b, percent))
    differing = sum(F.bit_count(F.col("one.marks")[i].bitwiseXOR(F.col("two.marks")[i])) for i in range(MARKS))
    fitting &= differing <= n_a + n_b - 2 * common(n_a, n_b, percent)
    pairs = one.alias("one").join(two.alias("two"), "gram").where(condition).where(fitting)
    first = F.col("one.code") < F.col("two.code")
    pick = lambda name, a, b: F.when(first, F.col(f"{a}.{name}")).otherwise(F.col(f"{b}.{name}"))
    pairs = pairs.select(pick("code", "one", "two").alias("a"), pick("code", "two", "one").alias("b"),
                         pick("n", "one", "two").alias("n_a"), pick("n", "two", "one").alias("n_b"), "one.times")
    return (pairs.groupBy("a", "b", "n_a", "n_b").agg(F.sum("times").alias("met"))
            .where(F.col("met") >= enough(F.col("n_a"), F.col("n_b"), percent)).drop("met"))


def one_of_like_lists(shared: DataFrame) -> DataFrame:
    """The lists without those that repeat the texts of another, each with the number of lists that it stands for (``times``).

    Near copies have hundreds of n-grams in common that no other text has. Their lists are all alike, and one of them
    tells what the others would. Each text gets the number of its lists and the sum of their lengths, repeats included.
    """
    length = shared.groupBy("gram").agg(F.count("*").alias("length"), F.bit_xor("code").alias("texts"))
    on_lists = shared.join(length, "gram").groupBy("code").agg(F.count("*").alias("n_lists"), F.sum("length").alias("weight"))
    unlike = length.groupBy("length", "texts").agg(F.min("gram").alias("gram"), F.count("*").alias("times")).select("gram", "times")
    return shared.join(unlike, "gram").join(on_lists, "code")


def _to_centres(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of each text with the texts of its lists that share most with others, one from each part of a list."""
    centres = lists.groupBy("gram", F.pmod("code", F.lit(CENTRES))).agg(F.max(F.struct("weight", "code", "n", "n_lists", "marks")).alias("centre"))
    return _meet(lists, centres.select("gram", "centre.*"), "one.code <> two.code", percent)


def _between_groups(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs on a common list of texts that are in different groups so far."""
    lists = materialize(lists.join(groups, F.col("code") == F.col("node"), "left")
                        .select("gram", "times", "code", "n", "n_lists", "marks", F.coalesce("component", "code").alias("of")), "grouped-lists")
    largest = (lists.groupBy("gram", "of").agg(F.count("*").alias("length")).groupBy("gram")
               .agg(F.max(F.struct("length", "of")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("gram", F.col("top.of").alias("top")))
    lists = lists.join(largest, "gram").withColumn("other", F.col("of") != F.col("top"))
    return _meet(lists.where("other"), lists, "one.of <> two.of AND (NOT two.other OR one.code < two.code)", percent)


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, n_grams, component`` for each row of ``docs``: its set's size and the smallest id reachable by links.

    A text's set holds its distinct runs of ``n`` words, A-Z folded; a text with fewer words has one, the whole. Two
    texts are linked when their sets share at least ``percent`` % of their union. Null and empty texts have no set and
    form groups of their own. Repeated rows and ids are allowed; a null id never names a group unless its group has no
    other. Other columns are ignored. Sets are known by 64-bit codes: among a billion different sets, the odds that
    any two share a code are below 3 %.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = materialize(texts.mapInArrow(_summaries(n), "id long, n long, code long, gram long, times long"), "sets")
    sets = rows.where("gram IS NULL").select("id", "n", "code")
    often = (rows.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "gram").limit(FREQUENT).toPandas().sort_values("gram"))
    frequent = often["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    level = np.log2(often["times"].to_numpy(np.float64)).astype(np.uint64)[order]

    every = materialize(texts.mapInArrow(_short_lists(n, percent, frequent[order], level), "gram long, code long, n long, marks array<long>"), "lists")
    several = every.groupBy("gram").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low <> high")
    shared = materialize(every.join(several, "gram", "left_semi").distinct(), "shared-lists")
    discard(every)
    lists = materialize(one_of_like_lists(shared), "weighed-lists")
    discard(shared)

    firsts = sets.where("n > 0").groupBy("code").agg(F.min("id").alias("id"))
    links = materialize(_similar(materialize(_to_centres(lists, percent), "pairs"), texts, firsts, n, percent), "links")
    pairs = materialize(_between_groups(lists, connected_components(links), percent), "pairs")
    discard(lists)
    links = links.union(_similar(pairs, texts, firsts, n, percent))

    groups = connected_components(links)
    named = (firsts.join(groups, F.col("code") == F.col("node"), "left")
             .select("code", "id", F.coalesce("component", "code").alias("of")))
    least = named.groupBy("of").agg(F.min("id").alias("component"))
    named = named.join(least, "of").select("code", "component")
    return (sets.join(named, "code", "left")
            .select("id", F.col("n").alias("n_grams"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component")))
