"""Removed passages against every window of every document compared one by one."""

import random
import re

from brewlytics.llm.substring import remove_copied_passages


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    first = {}
    for key, text in rows:
        words = split(text)
        for i in range(len(words) - window + 1):
            if key is not None:
                run = tuple(words[i:i + window])
                first[run] = min(key, first.get(run, key))
    out = []
    for key, text in rows:
        words = split(text)
        gone = set()
        for i in range(len(words) - window + 1):
            if key is not None and first[tuple(words[i:i + window])] < key:
                gone.update(range(i, i + window))
        out.append((key, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return sorted(out, key=repr)


def made_up_rows(rng):
    """Documents of shared passages, their parts and fillers; invented for this test."""
    word = lambda: f"w{rng.randrange(300)}é"
    shared = [[word() for _ in range(rng.choice([11, 12, 30, 90]))] for _ in range(8)]
    texts = [None, "", " \n ", "x " * 100, "x " * 9, "x " * 60 + "y"]
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(shared)
            a = rng.randrange(len(part))
            words += rng.choice([part, part[a:], part[:a], [word() for _ in range(rng.randrange(30))]])
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[6:20]
    texts += ["a b c " * 70, "start " + "a b c " * 50, "b c " + "a b c " * 40 + "end"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(5, texts[9]), (5, texts[5]), (None, texts[12])]


def test_removes_exactly_the_copied_windows(spark):
    for seed, window in ((1, 10), (2, 13)):
        rows = made_up_rows(random.Random(seed))
        docs = spark.createDataFrame([(i, t, 3, "b") for i, t in rows], "doc_id long, text string, n_words int, block string").repartition(3)
        done = remove_copied_passages(docs, window)
        assert done.columns == ["doc_id", "text", "block", "n_words", "n_removed"]
        got = [(r.doc_id, r.n_words, r.n_removed, split(r.text)) for r in done.collect()]
        assert sorted(got, key=repr) == brute_force(rows, window)


def test_keeps_white_space_of_what_is_left(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, passage), (2, f"Before\tthis,\n{passage}\nafter  it.\n"), (3, " untouched \n")]
    left = dict(remove_copied_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert left == {1: passage, 2: "Before\tthis,\nafter  it.\n", 3: " untouched \n"}


def test_empty_table(spark):
    assert remove_copied_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
