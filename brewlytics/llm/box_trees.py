"""Exact search for the highest inner products with KD-trees, one per shard."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brewlytics.llm.vectors import ask_shards, best, in_every_shard, in_own_shard, matrix, merge_ranked, shard_count, usable, without_copies
from brewlytics.session import materialize

LEAF_ROWS = 64
INDEX = "shard long, size long, ids binary, starts binary, vectors binary, nodes binary, low binary, high binary"
FOUND = "query_id long, id long, score long"


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``order, nodes, low, high``: a node has the rows ``order[nodes[i, 0]:nodes[i, 1]]``, the left child
    ``nodes[i, 2]`` and the right one after that (0: a leaf), and the tight box from ``low[i]`` to ``high[i]``."""
    order, nodes, low, high = np.arange(len(vectors)), [[0, len(vectors), 0]], [], []
    at = 0
    while at < len(nodes):
        start, stop, _ = nodes[at]
        inside = vectors[order[start:stop]]
        low.append(inside.min(axis=0))
        high.append(inside.max(axis=0))
        if stop - start > LEAF_ROWS:
            widest, middle = int(np.argmax(high[-1] - low[-1])), (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(inside[:, widest], middle)]
            nodes[at][2] = len(nodes)
            nodes += [[start, start + middle, 0], [start + middle, stop, 0]]
        at += 1
    return order, np.array(nodes), np.array(low), np.array(high)


def search_tree(vectors: np.ndarray, nodes: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray,
                query: np.ndarray, k: int, floor: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and rows that can be among the ``k`` highest; boxes that can't reach the k-th score are left out.

    ``floor`` is a k-th score known from another shard. Rows that equal the k-th score are returned too, since ids
    decide between them.
    """
    above = high @ np.maximum(query, 0) + low @ np.minimum(query, 0)
    copies = np.minimum(np.diff(starts), k + 1)
    ahead, kept, found = [(-int(above[0]), 0)], [], []
    while ahead:
        bound, node = heapq.heappop(ahead)
        if floor is not None and -bound < floor:
            break
        start, stop, child = nodes[node]
        if child:
            for x in (child, child + 1):
                heapq.heappush(ahead, (-int(above[x]), int(x)))
            continue
        scores = vectors[start:stop] @ query
        rows = np.arange(start, stop)
        if floor is not None:
            scores, rows = scores[scores >= floor], rows[scores >= floor]
        found.append((scores, rows))
        kept = sorted(kept + np.repeat(scores, copies[rows]).tolist(), reverse=True)[:k + 1]  # one may be the query's own
        if len(kept) > k and (floor is None or kept[k] > floor):
            floor = kept[k]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    scores, rows = map(np.concatenate, zip(*found))
    return (scores, rows) if floor is None else (scores[scores >= floor], rows[scores >= floor])


def _index(key: tuple, rows: pa.Table) -> pa.Table:
    vectors, ids, starts = without_copies(rows.column("id").to_numpy(), matrix(rows.column("vector"), np.int64))
    order, nodes, low, high = build_tree(vectors)
    copies = np.diff(starts)[order]  # ids move with their vectors into the tree's order
    ends = np.cumsum(copies)
    ids = ids[np.repeat(starts[order] - (ends - copies), copies) + np.arange(len(ids))]
    parts = [ids, np.concatenate([[0], ends]), vectors[order], nodes, low, high]
    columns = [pa.array([key[0].as_py()]), pa.array([len(vectors)])] + [pa.array([x.tobytes()], pa.binary()) for x in parts]
    return pa.Table.from_arrays(columns, ["shard", "size", "ids", "starts", "vectors", "nodes", "low", "high"])


def _search(k: int):
    def run(indexes: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        for index in indexes.to_pylist() if len(queries) else []:
            read = lambda name: np.frombuffer(index[name], np.int64)
            ids, starts, nodes = read("ids"), read("starts"), read("nodes").reshape(-1, 3)
            vectors, low, high = read("vectors").reshape(index["size"], -1), read("low").reshape(len(nodes), -1), read("high").reshape(len(nodes), -1)
            for own, query, floor in zip(queries.column("id").to_pylist(), matrix(queries.column("vector"), np.int64), queries.column("floor").to_pylist()):
                scores, rows = search_tree(vectors, nodes, low, high, starts, query, k, floor)
                out += [(own, i, score) for score, i in best(scores, rows, ids, starts, own, k)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("query_id", "id", "score"), columns)})
    return run


def highest_inner_products(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, shard_rows: int | None = None,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` rows of highest inner product, without that of its own id.

    Components count as floor(scale * x), so scores are whole numbers, and the result is exact; equal scores go by id.
    A query first searches one shard, and its k-th score there then bounds the search of all others. Vectors that are
    null or have a null or non-finite component take no part, and those of different lengths have no product. Rows that
    share an id count as one. Inner products must fit into 64 bits.
    """
    rows, queries = (usable(t, id_col, vector_col, lambda x: F.floor(x * scale)).where(F.size("vector") > 0) for t in (rows, queries))
    n_shards = shard_count(rows.count(), shard_rows)
    indexes = materialize(in_own_shard(rows, n_shards).groupBy("shard").applyInArrow(_index, INDEX), "trees")
    home = materialize(in_own_shard(queries, n_shards).withColumn("floor", F.lit(None).cast("long")), "queries")
    n_queries = home.count()
    first = materialize(ask_shards(indexes, home, n_queries, _search(k), FOUND), "first-shards")
    floors = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
    others = home.drop("floor").withColumnRenamed("shard", "home").join(floors, F.col("id") == F.col("query_id"), "left")
    others = in_every_shard(others, n_shards).where("shard <> home").select("shard", "id", "vector", F.col("least").alias("floor"))
    return merge_ranked(first.union(ask_shards(indexes, others, n_queries, _search(k), FOUND)), k)
