"""Shared steps of searches over vectors that are split into shards, each with an index of its own.

Rows that share an id count as one, with the least of their vectors. Vectors are compared with those of their own length
only, so a shard holds vectors of one length.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

SHARD_ROWS = (4096, 65536)  # least and most
QUERY_ROWS = 2048


def usable(rows: DataFrame, id_col: str, vector_col: str, value: Callable[[Column], Column] = lambda x: x,
           label_col: str | None = None) -> DataFrame:
    """``id, vector`` of the rows whose vector has finite components only; ``value`` maps each component.

    With ``label_col``, a column ``label`` is added, and rows without one are left out.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = [] if label_col is None else [F.col(label_col).alias("label")]
    rows = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), *label)
    rows = rows.where("vector IS NOT NULL").where(finite).withColumn("vector", F.transform("vector", value))
    return rows if label_col is None else rows.where("label IS NOT NULL")


def shard_count(n_rows: int, shard_rows: int | None = None) -> int:
    """How many shards to make. Shards and their number grow alike, as each query is put to every shard."""
    if shard_rows is None:
        least, most = SHARD_ROWS
        shard_rows = min(max(int(16 * math.sqrt(n_rows)), least), most)
    return n_rows // shard_rows + 1


def _in_shard(number: Column) -> Column:
    return F.size("vector").cast("long") * (1 << 32) + number


def in_own_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    """One row per id, with the column ``shard`` that its id falls into."""
    others = [c for c in rows.columns if c not in ("id", "vector")]
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards))).repartition("shard")
    rows = rows.groupBy("shard", "id").agg(F.min(F.struct("vector", *others)).alias("row"))
    return rows.select("shard", "id", "row.*").withColumn("shard", _in_shard(F.col("shard")))


def in_every_shard(queries: DataFrame, n_shards: int) -> DataFrame:
    """A row of each query for each ``shard`` with vectors of its length."""
    numbers = F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")
    return queries.withColumn("shard", F.explode(F.transform(numbers, _in_shard)))


def matrix(vectors: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), -1).astype(kind)


def without_copies(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct vectors, all ids by vector and then in order, and where each vector's ids begin."""
    rows = np.ascontiguousarray(vectors).view([("", vectors.dtype)] * vectors.shape[1]).ravel()
    _, first, which = np.unique(rows, return_index=True, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(first)))])
    return vectors[first], ids[np.lexsort((ids, which))], starts


def best(scores: np.ndarray, found: np.ndarray, ids: np.ndarray, starts: np.ndarray, own: int, k: int) -> list[tuple]:
    """The ``k`` highest ``(score, id)`` among all copies of the found vectors but the query's own row."""
    rows = [(s, i) for s, v in zip(scores.tolist(), found.tolist()) for i in ids[starts[v]:min(starts[v] + k + 1, starts[v + 1])].tolist() if i != own]
    return sorted(rows, key=lambda row: (-row[0], row[1]))[:k]


def ask_shards(indexes: DataFrame, queries: DataFrame, n_queries: int, search, schema: str) -> DataFrame:
    """Run ``search(indexes, queries)`` for each shard and block of queries. Both tables have a column ``shard``."""
    blocks = n_queries // QUERY_ROWS + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    indexes = indexes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    return indexes.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, schema)


def merge_ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all shards' results for each query; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
