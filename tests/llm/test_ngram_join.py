"""Groups of similar texts against all pairs compared one by one."""

import random
import re

import numpy as np
import pytest

from brewlytics.llm.ngram_join import one_of_like_lists, set_marks, similar_groups


def brute_force(rows, n, percent):
    """Smallest reachable id per row position, and set sizes."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            ids[g] = min(key, ids.get(g, key))
    return sorted(((key, len(s), ids.get(g)) for (key, _), s, g in zip(rows, sets, group)), key=repr)


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, n, percent):
    rng = random.Random(n)
    texts = [None, "", "  \n", "one", "One", "one two", "one\ttwo", "É one two three", "é one two three"]
    for _ in range(12):  # originals with copies from nearly equal to merely related, and copies of copies
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 40, 150]))]
        texts += [" ".join(words)] * 2 + [edited(rng, words, k) for k in (1, 1, 2, 3, 5, 8)]
        for _ in range(5):
            texts.append(edited(rng, texts[-1].split(), 1))
    texts += ["same line again " * k for k in (1, 3, 50, 51)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 7)) + [(7, texts[0]), (None, texts[20]), (None, "alone without id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, code int").repartition(3)
    assert sorted(map(tuple, similar_groups(docs, n, percent).collect()), key=repr) == brute_force(rows, n, percent)


def test_crowd_of_near_copies_that_differ_from_each_other(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, edited(rng, words, 2)) for i in range(200)] + [(500, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs, 3, 90).collect()), key=repr) == brute_force(rows, 3, 90)


def test_lists_of_the_same_texts_are_joined_once(spark):
    lists = {**dict.fromkeys(range(100, 400), (1, 2)), **dict.fromkeys((5, 6), (1, 2, 3)), 7: (2, 3)}
    shared = spark.createDataFrame([(gram, code) for gram, codes in lists.items() for code in codes], "gram long, code long")
    found = {(r.gram, r.code): (r.times, r.n_lists, r.weight) for r in one_of_like_lists(shared).collect()}
    of_text = {1: (302, 606), 2: (303, 608), 3: (3, 8)}
    assert found == {(gram, code): (times, *of_text[code]) for gram, times in ((100, 300), (5, 2), (7, 1)) for code in lists[gram]}


def test_text_without_id_links_others(spark):
    rows = [(key, " ".join(f"w{i}" for i in range(first, first + 100))) for key, first in ((1, 0), (None, 5), (2, 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, similar_groups(docs, 1, 90).collect()), key=repr)
    assert found == brute_force(rows, 1, 90) == [(1, 100, 1), (2, 100, 1), (None, 100, 1)]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_marks_never_differ_in_more_bits_than_sets_in_members():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 900).astype(np.uint64)
    sets = [np.sort(rng.choice(codes, size, replace=False)) for size in (0, 1, 40, 41, 300, 800)]
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    marks = set_marks(text, np.concatenate(sets), len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            bits = sum(int(x).bit_count() for x in (marks[i] ^ marks[j]).view(np.uint64))
            assert bits <= len(np.setxor1d(a, b))
    assert not (marks[0].any() or (marks[2] == marks[3]).all())
