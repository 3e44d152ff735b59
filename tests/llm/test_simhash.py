"""SimHash groups against all pairs of fingerprints compared one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from brewlytics.functions.components import _to_root, _to_smallest
from brewlytics.llm.simhash import close_prints, codewords, fingerprint_of, fuzzy_keys, simhash_groups
from brewlytics.session import materialize


def simple_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(rows):
    prints = [simple_print(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            ids[g] = min(key, ids.get(g, key))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    return sorted(((key, p, ids.get(g)) for (key, _), p, g in zip(rows, signed, group)), key=repr)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE\ntwo", "É one two three", "é one two three", "x " * 4000]
    for _ in range(25):  # originals and chains of copies that differ in few words
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([60, 400, 900]))]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    rng.shuffle(texts)
    rows = list(enumerate(texts, 3)) + [(3, texts[0]), (None, texts[20]), (None, "alone without id")]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, print int, key string").repartition(3)
    found = sorted(map(tuple, simhash_groups(docs).collect()), key=repr)
    assert found == brute_force(rows)
    assert len({component for _, _, component in found}) < len(texts) / 2


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 3000)
    flips = np.zeros(len(base), np.int64)
    for _ in range(3):
        flips |= np.int64(1) << rng.integers(0, 63, len(base))
    asked, answered = set(), set()
    for prints, asks_here, keep in ((base, True, asked), (base ^ flips, False, answered)):
        for row, key, asks in fuzzy_keys(prints):
            if asks == asks_here:
                keep.update(zip(row.tolist(), key.tolist()))
    assert {row for row, _ in asked & answered} == set(range(len(base)))


def test_golay_code_is_perfect():
    words = np.random.default_rng(1).integers(0, 1 << 23, 20_000)
    own, near = codewords(words, 23)
    assert set(np.unique([len(set(row)) for row in near.tolist()])) == {1, 6}
    assert (own[:, None] == near).any(axis=1).all() and near.max() < 4096


def test_long_text_is_read_to_its_end():
    words = [f"word{i}" for i in range(300_000)]
    assert fingerprint_of(" ".join(words), 3) & (1 << 64) - 1 == simple_print(" ".join(words))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(2, "same text here"), (2, "same text here")]])
def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash_groups(docs).collect())) == brute_force(rows)


def test_tables_that_grow_with_the_documents_are_not_sent_to_every_task(spark, capsys):
    """Made-up texts, so few that Spark would broadcast them if it were left to it."""
    docs = spark.createDataFrame([(i, f"w{i // 2} x{i // 2} y{i // 2} z{i // 2}") for i in range(20)], "doc_id long, text string")
    prints = spark.createDataFrame([(i, 1) for i in range(20)], "print long, weight long")
    links = materialize(spark.createDataFrame([(i + 1, i) for i in range(20)], "node long, near long"), "links")
    for table in (simhash_groups(docs), close_prints(prints), _to_smallest(_to_root(links))):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
