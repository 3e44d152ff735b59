"""From raw documents to packed training sequences, in stages that each write their result for the next.

Every stage takes the session, the documents that are left and the folder of tables, and returns a DataFrame: the
documents it passes on, with the columns of ``documents``, or at the end the packed pieces.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from brewlytics.llm.mixing import mix_sources, take_words, word_count
from brewlytics.llm.ngram_join import similar_groups
from brewlytics.llm.packing import pack_documents
from brewlytics.llm.quality import fit_on_labels, judge_documents
from brewlytics.llm.substring import remove_copied_passages
from brewlytics.llm.tokens import tokenizer_path
from brewlytics.session import materialize


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _leaves_others_alone(stage):
    """Keep columns that the stages don't know out of its sight, so that none clashes with a column that it adds."""
    @functools.wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, source)
        done = stage(spark, docs.select(*COLUMNS, F.struct(*others).alias("_others")), source)
        return done.select(*[F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])
    return apart


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with lengths that fit the changed texts."""
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@_leaves_others_alone
def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that are of low quality or toxic by their text and their site."""
    model = fit_on_labels(docs, spark.read.parquet(f"{source}/labels.parquet"))
    return judge_documents(docs, model).where("score > 0").select(docs.columns)


@_leaves_others_alone
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its runs of five words.

    A row that is repeated in full stays once; rows without an id can't be told apart and all stay.
    """
    groups = similar_groups(docs, n=5, percent=80)
    first = groups.where("id = component").select(F.col("id").alias("doc_id")).distinct()
    return docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").distinct().union(docs.where("doc_id IS NULL")).select(docs.columns)


@_leaves_others_alone
def cut_copied_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document has, and drop documents of which nothing is left."""
    rest = remove_copied_passages(docs, window=50)
    return _as_documents(rest.where("n_removed = 0 OR n_removed < n_words"), docs)


@_leaves_others_alone
def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat, cut and leave out documents so that the sources come to their target weights."""
    mixed = mix_sources(docs.withColumn("words_in_text", word_count(F.col("text"))), size_col="words_in_text")
    return _as_documents(take_words(mixed, size_col="words_in_text"), docs)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_copied_passages),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
