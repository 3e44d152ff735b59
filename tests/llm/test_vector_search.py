"""Vector searches against all inner products computed at once."""

import numpy as np
import pytest

from brewlytics.llm.box_trees import highest_inner_products
from brewlytics.llm.small_world import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<float>, shard string"


def made_up_vectors():
    """Clustered vectors with many copies, and rows that must take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    return vectors, rows + [(2000 + 10 * i, v, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), "x")]


def ranked(scores, ids, k):
    return {q: [(int(i), s[i].item()) for i in sorted((i for i in range(len(s)) if i != q), key=lambda i: (-s[i], i))[:k]]
            for q, s in zip(ids, scores)}


def test_highest_inner_products_are_exact(spark):
    vectors, rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    asked = list(range(0, 1500, 10))
    got = {}
    for r in highest_inner_products(table, table.where("vec_id % 10 = 0"), 10, shard_rows=300).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got == ranked(whole[asked] @ whole.T, asked, 10)


def test_near_neighbours_reach_the_recall(spark):
    vectors, rows = made_up_vectors()
    rows.append((3000, [0.0] * 16, "zero"))
    table = spark.createDataFrame(rows, SCHEMA)
    v = vectors.astype(np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    asked = list(range(0, 1500, 10))
    true = ranked(np.round(v[asked] @ v.T, 12), asked, 5)
    hits, found = 0, nearest_by_cosine(table, table.where("vec_id % 10 = 0"), 5, shard_rows=300).collect()
    for r in found:
        assert r.query_id != r.id and r.score == pytest.approx(v[r.query_id] @ v[r.id], abs=1e-12)
        hits += r.id in dict(true[r.query_id])
    assert len(found) == 5 * len(asked) and hits >= 0.95 * len(found)


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [-1.0, 0.0], "")], SCHEMA)
    assert [(r.rank, r.id) for r in nearest_by_cosine(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert [(r.rank, r.id, r.score) for r in highest_inner_products(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1, 1 << 20), (2, 2, -(1 << 20))]
    assert nearest_by_cosine(few.limit(0), few.limit(0)).collect() == []
    assert highest_inner_products(few.limit(0), few.limit(0)).collect() == []


def test_repeated_ids_and_other_lengths(spark):
    rows = [(i, [1.0, i / 8], "") for i in range(8)] + [(0, [1.0, 0.0], "")] * 2 + [(3, [1.0, 3 / 8], "again"), (20, [5.0], ""), (30, [4.0], ""), (40, [], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    asked = table.where("vec_id IN (0, 20)")
    for search in (nearest_by_cosine, highest_inner_products):
        found = [(r.query_id, r.rank, r.id) for r in search(table, asked, 5).orderBy("query_id", "rank").collect()]
        assert [f for f in found if f[0] == 20] == [(20, 1, 30)]
        assert sorted(i for q, _, i in found if q == 0) == [1, 2, 3, 4, 5] and len(found) == 6
