"""Hard negatives against all products computed at once."""

import numpy as np
import pytest

from brewlytics.llm.hard_negatives import Lists, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"


def made_up_rows():
    """Clustered vectors with many copies and mixed labels, and rows that must take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 20))
    which = rng.integers(0, 12, 900)
    vectors = (centres[which] + 0.5 * rng.normal(size=(900, 20))).astype(np.float32)
    vectors[::5] = vectors[0]
    vectors[7] = 0
    labels = np.where(rng.random(900) < 0.2, rng.integers(0, 4, 900), which % 4)
    labels[:3] = 9  # with few of its kind
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, ""), (1010, [float("nan")] * 20, 1, ""), (1020, [None] * 20, 1, ""), (1030, vectors[0].tolist(), None, ""),
           (None, vectors[0].tolist(), 1, ""), (1050, [1.0, 2.0], 1, ""), (1060, [], 1, ""), rows[10], rows[20]]
    return rows, rows + odd


def brute_force(rows, anchors, n_positives=5, k=10):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    out = set()
    for a in anchors:
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:n_positives]:
            fits = (labels[order] != labels[a]) & (30 * score[p] <= 100 * score[order]) & (100 * score[order] <= 90 * score[p])
            for rank, n in enumerate(order[fits][:k], 1):
                out.add((int(ids[a]), int(ids[p]), rank, int(ids[n]), int(score[p]), int(score[n])))
    return out


@pytest.mark.parametrize("shard_rows", [100, 5000])
def test_negatives_match_all_products(spark, shard_rows):
    good, rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(table, table.where("vec_id % 10 = 0"), shard_rows=shard_rows).collect()
    expected = brute_force(good, range(0, 900, 10))
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_lists_give_all_rows_at_any_threshold():
    rng = np.random.default_rng(8)
    vectors = np.floor(200 * rng.normal(size=(500, 19)) * np.linspace(3, 0, 19))
    lists, query = Lists(vectors), vectors[3]
    products = vectors @ query
    for least in (products.max() + 1, products.max(), np.median(products), 0, -1, products.min()):
        rows, scores = lists.reaching(query, least)
        assert rows.tolist() == np.flatnonzero(products >= least).tolist() and (scores == products[rows]).all()


def test_positive_with_negative_score_has_no_negatives(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [-1.0, 0.0], 1, ""), (2, [-0.5, 0.0], 2, ""), (3, [0.0, 1.0], 1, ""), (4, [0.0, 2.0], 2, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert list(map(tuple, hard_negatives(table, table.where("vec_id = 0")).collect())) == [(0, 3, 1, 4, 0, 0)]


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(table, table).collect() == []
