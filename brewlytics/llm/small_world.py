"""Approximate nearest neighbours by cosine: one hierarchical navigable small-world graph per shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brewlytics.llm.vectors import ask_shards, best, in_every_shard, in_own_shard, matrix, merge_ranked, shard_count, usable, without_copies
from brewlytics.session import materialize

INDEX = "shard long, size long, ids binary, starts binary, vectors binary, rows binary, links binary"
FOUND = "query_id long, id long, score double"


class Graph:
    """A layered graph in flat arrays: node i's neighbours on layer l are ``links[rows[i] + l]``, filled up with -1.

    ``rows`` has one more entry, so node i is on ``rows[i + 1] - rows[i]`` layers. Vectors have length one.
    """

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, links: np.ndarray):
        self.vectors, self.rows, self.links = vectors, rows, links
        self._seen, self._now = np.zeros(len(vectors), np.int32), 0
        self.top = int(np.argmax(np.diff(rows))) if len(vectors) else 0

    def near(self, query: np.ndarray, start: int, layer: int, width: int) -> list[tuple[float, int]]:
        """Up to ``width`` nodes close to ``query`` on one layer, nearest first, by walking from ``start``."""
        self._now += 1
        seen, now, vectors, links, rows = self._seen, self._now, self.vectors, self.links, self.rows
        seen[start] = now
        first = float(vectors[start] @ query)
        ahead, found = [(-first, start)], [(first, start)]
        while ahead:
            closeness, node = heapq.heappop(ahead)
            if -closeness < found[0][0] and len(found) >= width:
                break
            nodes = links[rows[node] + layer]
            nodes = nodes[nodes >= 0]
            nodes = nodes[seen[nodes] != now]
            seen[nodes] = now
            for closeness, node in zip((vectors[nodes] @ query).tolist(), nodes.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (closeness, node))
                elif closeness > found[0][0]:
                    heapq.heapreplace(found, (closeness, node))
                else:
                    continue
                heapq.heappush(ahead, (-closeness, node))
        return sorted(found, reverse=True)

    def search(self, query: np.ndarray, width: int, down_to: int = 0, start: int | None = None) -> list[tuple[float, int]]:
        """Descend from the top layer, then look around widely on layer ``down_to``."""
        node = self.top if start is None else start
        for layer in range(int(self.rows[node + 1] - self.rows[node]) - 1, down_to, -1):
            node = self.near(query, node, layer, 1)[0][1]
        return self.near(query, node, down_to, width)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions: none is closer to a chosen one than to the node; then the nearest."""
        nodes = np.array([node for _, node in found])
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen, rest = [], []
        for i, (closeness, _) in enumerate(found):
            (chosen if not chosen or between[i, chosen].max() < closeness else rest).append(i)
            if len(chosen) == most:
                break
        return nodes[(chosen + rest)[:most]].tolist()

    def link(self, node: int, layer: int, found: list[tuple[float, int]], most: int) -> None:
        """Join a new node to some of those found near it, in both directions."""
        chosen = self._spread(found, most)
        self.links[self.rows[node] + layer, :len(chosen)] = chosen
        for other in chosen:
            theirs = self.links[self.rows[other] + layer]
            free = np.flatnonzero(theirs < 0)
            if len(free):
                theirs[free[0]] = node
            else:
                nodes = np.append(theirs, node)
                ranked = sorted(zip((self.vectors[nodes] @ self.vectors[other]).tolist(), nodes.tolist()), reverse=True)
                kept = self._spread(ranked, len(theirs))
                theirs[:] = -1
                theirs[:len(kept)] = kept


def build_graph(vectors: np.ndarray, most: int = 12, width: int = 64, seed: int = 5) -> Graph:
    """Insert the vectors one after another. Each layer has about 1 / ``most`` of the nodes of the one below."""
    draws = np.random.default_rng(seed).random(len(vectors))
    layers = (-np.log(1 - draws) / math.log(most)).astype(np.int64) + 1
    rows = np.concatenate([[0], np.cumsum(layers)])
    graph = Graph(vectors, rows, np.full((int(rows[-1]), 2 * most), -1, np.int32))
    top = 0
    for node in range(1, len(vectors)):
        query, at = vectors[node], top
        for layer in range(int(layers[top]) - 1, -1, -1):
            found = graph.near(query, at, layer, width if layer < layers[node] else 1)
            at = found[0][1]
            if layer < layers[node]:
                graph.link(node, layer, found, most)
        if layers[node] > layers[top]:
            top = node
    return graph


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))).astype(np.float32)


def _index(key: tuple, rows: pa.Table) -> pa.Table:
    vectors, ids, starts = without_copies(rows.column("id").to_numpy(), matrix(rows.column("vector"), np.float64))
    graph = build_graph(unit(vectors))
    parts = [ids, starts, vectors, graph.rows, graph.links]
    columns = [pa.array([key[0].as_py()]), pa.array([len(vectors)])] + [pa.array([x.tobytes()], pa.binary()) for x in parts]
    return pa.Table.from_arrays(columns, ["shard", "size", "ids", "starts", "vectors", "rows", "links"])


def _search(k: int, width: int):
    def run(indexes: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        for index in indexes.to_pylist() if len(queries) else []:
            ids, starts, rows = (np.frombuffer(index[c], np.int64) for c in ("ids", "starts", "rows"))
            vectors = np.frombuffer(index["vectors"]).reshape(index["size"], -1)
            graph = Graph(unit(vectors), rows, np.frombuffer(index["links"], np.int32).reshape(int(rows[-1]), -1))
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            asked = matrix(queries.column("vector"), np.float64)
            for own, query, direction in zip(queries.column("id").to_pylist(), asked, unit(asked)):
                found = np.array([node for _, node in graph.search(direction, width)])
                scores = (vectors[found] * query).sum(axis=1) / (lengths[found] * np.sqrt((query * query).sum()))
                out += [(own, i, score) for score, i in best(scores, found, ids, starts, own, k)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})
    return run


def nearest_by_cosine(rows: DataFrame, queries: DataFrame, k: int = 5, width: int = 96, shard_rows: int | None = None,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` nearest rows found, without the row of its own id.

    Every row is in the graph of its shard, and each query is put to all shards; ``width`` is how many nodes a search
    keeps in view, more for a higher recall. Scores are exact cosines of the original vectors in double precision, and
    equal ones go by id. Vectors that are null or zero, or have a null or non-finite component, take no part, and vectors
    of different lengths are never neighbours. Rows that share an id count as one. Equal vectors are one node.
    """
    some = F.exists("vector", lambda x: x != 0)
    rows, queries = (usable(t, id_col, vector_col).where(some) for t in (rows, queries))
    n_shards, queries = shard_count(rows.count(), shard_rows), materialize(in_own_shard(queries, 1), "queries")
    indexes = materialize(in_own_shard(rows, n_shards).groupBy("shard").applyInArrow(_index, INDEX), "graphs")
    return merge_ranked(ask_shards(indexes, in_every_shard(queries, n_shards), queries.count(), _search(k, width), FOUND), k)
