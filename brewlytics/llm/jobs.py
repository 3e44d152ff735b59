"""Ready-made jobs over a folder of tables: each takes the session and the folder, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from brewlytics.llm.alignment import align_tokenizers
from brewlytics.llm.box_trees import highest_inner_products
from brewlytics.llm.chat import rotate_perspectives
from brewlytics.llm.main_text import main_text
from brewlytics.llm.mixing import mix_sources, word_count
from brewlytics.llm.ngram_join import similar_groups
from brewlytics.llm.packing import pack_documents
from brewlytics.llm.quality import fit_on_labels, judge_documents
from brewlytics.llm.simhash import simhash_groups
from brewlytics.llm.small_world import nearest_by_cosine
from brewlytics.llm.substring import remove_copied_passages
from brewlytics.llm.token_counts import count_tokens
from brewlytics.llm.tokens import tokenizer_path
from brewlytics.llm.words import small_batches
from brewlytics.session import new_work_dir

CONTEXT_TOKENS = 512


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def dedupe_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has, as counts and a digest."""
    done = remove_copied_passages(_table(spark, source, "documents").select("doc_id", "text"), window=50)
    blank = r"[\x20\x09-\x0D]+"
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn and is half as large again."""
    docs = _table(spark, source, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, source, "documents").select("doc_id", "text")
    counted = count_tokens(docs, new_work_dir(spark, "token-counts"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def pack_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(_table(spark, source, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of each document under links of at least 90 % common runs of three words."""
    groups = similar_groups(_table(spark, source, "documents"), n=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def fingerprint_groups(spark: SparkSession, source: str) -> DataFrame:
    """The fingerprint of each document and its group under links of at most three differing bits."""
    groups = simhash_groups(_table(spark, source, "documents"), n=3)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def tokenizer_alignment(spark: SparkSession, source: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, and how usual its links between their ids are."""
    aligned = align_tokenizers(_table(spark, source, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return aligned.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Five near neighbours by cosine of every fiftieth embedding, among all others."""
    rows = _table(spark, source, "embeddings")
    found = nearest_by_cosine(rows, rows.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def highest_products(spark: SparkSession, source: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in whole numbers."""
    rows = _table(spark, source, "embeddings")
    found = highest_inner_products(rows, rows.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    small_batches(spark)
    pages = _table(spark, source, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Whether each document is worth keeping, with the evidence of its text and its score within its source."""
    docs = _table(spark, source, "documents")
    model = fit_on_labels(docs, _table(spark, source, "labels"))
    judged = judge_documents(docs.select("doc_id", "source", "lang", "text"), model)
    return judged.select("doc_id", "source", "lang", "evidence", "score", (F.col("score") > 0).alias("keep"))


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Each conversation as training text from the perspective of each participant."""
    return rotate_perspectives(_table(spark, source, "conversations"))
