"""Held-out accuracy of the quality filter, shrinkage of rates, and rendered dialogues. All texts are made up."""

import random

from pyspark.sql import functions as F

from brewlytics.llm.chat import rotate_perspectives
from brewlytics.llm.quality import evidence, fit_on_labels, judge_documents, site_rates


def test_rejects_bad_documents_that_it_has_not_seen(spark):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 80))]
        kind = i % 6
        if kind == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["nasty", "vile"]))
        docs.append((i, " ".join(w.upper() + "!!" if kind == 1 else w for w in words), f"host{i % 7}", None if i % 9 == 0 else "p"))
        labels.append((i, int(kind != 1), int(kind == 0)))
    table = spark.createDataFrame(docs + [(900, None, None, None), (901, "", "new", "p")], "doc_id long, text string, source string, lang string")
    model = fit_on_labels(table, spark.createDataFrame(labels[:300] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int"))
    judged = {r.doc_id: r.score > 0 for r in judge_documents(table, model).collect()}
    assert len(judged) == 602
    assert sum(judged[i] == (i % 6 > 1) for i in range(300, 600)) >= 294
    none = fit_on_labels(table, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert judge_documents(table, none).where("score < 0").isEmpty() and judge_documents(table.limit(0), none).isEmpty()
    assert table.select(evidence(none, "text")).distinct().count() == 1


def test_small_sites_move_less_than_large_ones(spark):
    rows = [("bad", "p", -4.0)] * 200 + [("tiny", "p", -4.0)] + [(f"good{i % 9}", "p", 4.0) for i in range(900)]
    shift = {r.host: r.shift for r in site_rates(spark.createDataFrame(rows, "host string, path string, evidence double")).collect()}
    assert shift["bad"] < shift["tiny"] < 0 < shift["good1"]


def test_each_participant_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello Ann"), (1, 2, "bob", "Hello Ann"), (1, 3, "ann", None), (1, 70, "cy", "Late"),
             (2, 0, None, "?"), (None, 0, "ann", "x"), (3, None, "ann", "x")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {(r.conv_id, r.participant): [r.text[m.start:m.start + m.length] for m in r["mask"]] for r in rows}
    assert said == {(1, "ann"): ["Hi<|end|>\n", "<|end|>\n"], (1, "bob"): ["Hello Ann<|end|>\n"], (1, "cy"): ["Late<|end|>\n"], (2, "unknown"): ["?<|end|>\n"]}
    text = next(r.text for r in rows if r.participant == "bob")
    assert text == "<|system|>\nBe kind.<|end|>\n<|user ann|>\nHi<|end|>\n<|assistant|>\nHello Ann<|end|>\n<|user ann|>\n<|end|>\n<|user cy|>\nLate<|end|>\n"


def test_long_dialogues_with_gaps_are_whole_for_everyone(spark):
    turns = [(0, "system", "Be kind."), *((50 * i, "ann" if i % 3 else "bob", f"Turn {i}") for i in range(1, 200)), (20000, "cy", "Bye")]
    rows = rotate_perspectives(spark.createDataFrame([(1, *turn) for turn in turns], "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.participant for r in rows) == ["ann", "bob", "cy"]
    for r in rows:
        heads = {"system": "system", r.participant: "assistant"}
        assert r.text == "".join(f"<|{heads.get(role, 'user ' + role)}|>\n{text}<|end|>\n" for _, role, text in turns)
        assert [r.text[m.start:m.start + m.length] for m in r["mask"]] == [f"{text}<|end|>\n" for _, role, text in turns if role == r.participant]
