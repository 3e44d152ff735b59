"""Quotas against seats given one by one, and mixes against their targets."""

import heapq
import random

from pyspark.sql import functions as F

from brewlytics.llm.mixing import apportion, mix_sources, take_words, word_count


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    parties = [(g, p, v, 37 * g + 5) for g in range(4) for p, v in enumerate([rng.choice([0, 1, 5, rng.randrange(1, 9000)]) for _ in range(3 + 9 * g)])]
    parties += [(9, p, 7, 3) for p in range(5)]
    want = {}
    for g in {row[0] for row in parties}:
        own = [row for row in parties if row[0] == g]
        heap = [(-v, p, 1, v) for _, p, v, _ in own if v]
        heapq.heapify(heap)
        want |= {(g, p): 0 for _, p, _, _ in own}
        for _ in range(own[0][3] if heap else 0):
            _, p, n, v = heapq.heappop(heap)
            want[g, p] += 1
            heapq.heappush(heap, (-v / (2 * n + 1), p, n + 1, v))
    won = apportion(spark.createDataFrame(parties, "g int, party int, votes long, seats long"), ["g"], "votes", "seats")
    assert {(r.g, r.party): r.won for r in won.collect()} == want


def test_mix_comes_to_its_targets_and_repeats(spark):
    """Documents and sources are made up; one source is small, one null and one empty."""
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(200)), rng.choice(["a", "b", "b", "b", "c", None]), 1) for i in range(900)] + [(1000, None, "void", 1), (3, "x y", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").withColumn("size", word_count(F.col("text")))
    mixed = mix_sources(docs).cache()
    sums = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("of"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    for r in sums:
        assert r["size"] == r.of and r.target <= 2 * r.of and abs(r.taken - r.target) <= 0.03 * r.target + 32
    assert abs(sum(r.target for r in sums) - 1.5 * sum(r.of for r in sums)) < 1e-6
    assert mixed.where("taken > 2 * size").isEmpty()
    again = mix_sources(docs.repartition(7)).select("doc_id", "taken")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.select("doc_id", "taken").collect()))
    words = take_words(mixed).select(F.sum(word_count(F.col("text")))).first()[0]
    assert words == sum(r.taken for r in sums)
    assert mix_sources(docs.limit(0)).collect() == []
