"""A mix of sources at target weights, with whole blocks of words apportioned by the Sainte-Laguë method.

Everything is built from DataFrame functions. Tables with one row per source or shard are the only ones ranked as a
whole; a source is dealt over more shards the larger it is, so the largest source doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from brewlytics.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: Sequence[str], votes: str, seats: str) -> DataFrame:
    """Add ``won``: each party's seats, given in order of the highest quotients votes / 1, votes / 3, votes / 5 ...

    ``seats`` (one number for each ``group``) are shared out by ``votes``; ties go to the party with the smaller
    ``party``, which tells parties of a group apart. Rounding votes / (all votes / seats) comes within a known distance
    of each party's final number, so only quotients inside this distance are ranked, a few for each party.
    """
    whole = Window.partitionBy(*group)
    total, n = F.sum(votes).over(whole), F.count("*").over(whole)
    share = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    near = F.ceil(1.5 * n * share) + 1
    near_seats = F.floor(share * F.col(seats) + 0.5)
    parties = parties.withColumn("_sure", F.greatest(near_seats - near, F.lit(0))).withColumn("_most", near_seats + near)
    left = parties.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    rows = left.where(f"{votes} > 0").select(*group, "party", "_open", F.col(votes).alias("_votes"), F.explode(F.sequence(F.col("_sure") + 1, "_most")).alias("_seat"))
    order = Window.partitionBy(*group).orderBy(F.desc(F.col("_votes") / (2 * F.col("_seat") - 1)), "party", "_seat")
    keys = [*group, "party"]
    extra = (rows.withColumn("_rank", F.row_number().over(order)).where("_rank <= _open")
             .groupBy(*(F.col(c).alias(f"_{c}") for c in keys)).agg(F.count("*").alias("_extra")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    won = F.col("_sure") + F.coalesce("_extra", F.lit(0))
    return parties.join(extra, same, "left").select(*(c for c in parties.columns if c[0] != "_"), won.alias("won"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources by code point, null last, take the weights in turn and share ``share`` times all sizes by weight. No
    target exceeds ``limit`` times its source's size; what this cuts off goes to the others by weight, again and
    again. With the sources in the order in which they reach their limit, the level at which the rest is shared is the
    highest of the levels after each.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").isNull(), "source")) - 1
    rows = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
            .withColumn("most", limit * F.col("source_size")))
    earlier = every.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return rows.select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: int = 2,
                block_words: int = 32, seed: int = 17, source_col: str = "source", size_col: str = "size",
                id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``: how many of each row's words the mix takes.

    Words taken more than once count each time, and no document gives more than ``limit`` times its size. A source's
    documents are dealt over shards and laid end to end in seeded order; each shard takes its quota of blocks of
    ``block_words`` from the front, and from the front again once all are taken. So at most one document per shard is
    taken in part: its first words. Sizes must not be null; 0 is allowed and takes nothing. Null sources form one
    source, rows may repeat, and equal input gives an equal mix in any order of rows. Columns that have the names of
    added ones are replaced.
    """
    docs = docs.drop(*{"source_size", "target", "taken"} - {source_col, size_col, id_col})
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(size_col))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"),
                       F.col(size_col).cast("long").alias("size"), key.alias("key"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights, share, limit).withColumn("party", F.col("source"))
    sources = sources.withColumn("all", F.lit(0)).withColumn("seats", F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long"))
    sources = apportion(sources, ["all"], "target", "seats").select("source", "source_size", "target", F.col("won").alias("blocks"))
    # Both the number of shards and the size of one grow with the square root of the source.
    sources = materialize(sources.withColumn("shards", F.ceil(F.sqrt(F.col("source_size")) / block_words).cast("long") + 1), "sources")

    same = F.col("source").eqNullSafe(F.col("of"))
    dealt = (rows.join(sources.withColumnRenamed("source", "of"), same).drop("of")
             .withColumn("party", F.pmod(F.shiftright("key", 20), "shards")))
    shards = dealt.groupBy("source", "party").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("seats"))
    shards = materialize(apportion(shards, ["source"], "shard_size", "seats").select("source", "party", "shard_size", "won"), "shards")
    shards = shards.withColumnRenamed("source", "of").withColumnRenamed("party", "shard")

    line = Window.partitionBy("source", "party").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
    placed = placed.join(shards, same & (F.col("party") == F.col("shard"))).select(
        "row", "size", "start", "source_size", "target", "shard_size", (F.col("won") * block_words).alias("words"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", F.col("words") - rounds * F.col("shard_size") - F.col("start")))
    taken = F.least(rounds * F.col("size") + part, limit * F.col("size"))
    return placed.select("row.*", "source_size", "target", taken.cast("long").alias("taken"))


def take_words(mixed: DataFrame, text_col: str = "text", size_col: str = "size") -> DataFrame:
    """The rows of :func:`mix_sources` as often as they were taken, the last time cut after the words taken."""
    whole = F.floor(F.col("taken") / F.greatest(F.col(size_col), F.lit(1)))
    part = (F.col("taken") - whole * F.col(size_col)).cast("int")
    times = F.when(F.col("taken") > 0, F.sequence(F.lit(1), (whole + F.when(part > 0, 1).otherwise(0)).cast("int")))
    rows = mixed.withColumn("_cut", F.when(part > 0, part)).withColumn("_whole", whole).withColumn("_time", F.explode(times))
    # Splitting off that many words leaves the rest as the last part.
    rest = F.element_at(F.split(F.ltrim(F.translate(text_col, "\t\n\u000b\f\r", "     ")), " +", F.col("_cut") + 1), -1)
    head = F.substring(F.col(text_col), F.lit(1), F.length(text_col) - F.length(rest))
    text = F.when(F.col("_time") > F.col("_whole"), head).otherwise(F.col(text_col))
    return rows.withColumn(text_col, text).drop("_cut", "_whole", "_time")
