"""Token counts of texts, kept in a cache that is looked up by digests of the content and of the tokenizer."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType

from brewlytics.llm.tokens import encoder
from brewlytics.llm.words import small_batches

CACHE = "digest binary, n_tokens long, tokenizer string"


def read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    """The stored counts of one tokenizer version; none where nothing has been stored yet."""
    try:
        stored = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count(path: str):
    def count(texts: pa.Array) -> pa.Array:
        known = encoder(path)
        return pa.array([len(known.ids(text.as_py())) // 4 for text in texts], pa.int64())
    return F.arrow_udf(count, LongType())


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``, as the ``tokenizer`` file gives them without added tokens.

    Content is normalised by reading null as the empty text, and by nothing else, since white space and case may change
    a count. Each distinct text that ``cache`` (a Parquet folder) lacks for this version of the file is encoded once
    and appended. Runs that add the same text at the same time leave equal rows, which count as one. The text column
    isn't returned; other columns are, but for those named like the added ones.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    missing = texts.join(read_cache(spark, cache, version), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    (missing.select("digest", _count(tokenizer)("text").alias("n_tokens"), F.lit(version).alias("tokenizer"))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    rest = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    rows = docs.select(F.struct(*rest).alias("row"), digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.join(read_cache(spark, cache, version), "digest").select("row.*", "n_bytes", "n_tokens")
