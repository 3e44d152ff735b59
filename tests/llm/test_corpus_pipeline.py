"""The stages in a row, on a few made-up documents with odd rows, and on none."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_copies_and_keep_the_rest(spark, tmp_path):
    source = str(tmp_path)
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = text("s", 60)
    texts = {1: text("a", 80), 2: text("a", 80), 3: text("a", 80) + " more", 4: text("b", 30) + " " + shared, 5: shared + " " + text("c", 40), 6: shared, 7: None, 8: ""}
    rows = [(i, t, "en", None if i == 4 else "web", len(t or "")) for i, t in texts.items()]
    rows += [(None, text("n", 20), None, None, None), rows[3]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")

    docs, left = spark.read.parquet(f"{source}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, source), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left.append(sorted((r.doc_id or 0 for r in docs.collect())))
    assert left == [[0, 1, 2, 3, 4, 4, 5, 6, 7, 8], [0, 1, 4, 5, 6, 7, 8], [0, 1, 4, 5, 7, 8]]
    assert {r.doc_id: r.text for r in docs.collect()}[5] == text("c", 40)
    packed = corpus_pipeline.run(spark, source)
    assert {1, 5} <= {r.doc_id for r in packed.collect()}


def test_stages_leave_other_columns_alone(spark, tmp_path):
    """Columns named like those that the stages add and read come out as they went in."""
    names = ["score", "evidence", "n_words", "n_removed", "target", "taken", "source_size", "words_in_text", "id", "body"]
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(i, f"{shared} " + " ".join(f"{i}w{j}" for j in range(90)), "en", "web", 9, *[f"{name}{i}" for name in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {name} string" for name in names))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        done = stage(spark, docs, str(tmp_path))
        assert done.columns == docs.columns
        got = {r.doc_id: tuple(r[name] for name in names) for r in done.collect()}
        assert got and all(values == tuple(f"{name}{i}" for name in names) for i, values in got.items())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
