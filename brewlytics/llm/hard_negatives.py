"""Hard negatives for contrastive training: rows of another label that are close to an anchor, but not too close.

Both the positives and the negatives of an anchor are found by threshold joins over inverted lists. A vector is cut into
parts of a few dimensions, and each part has a list of the rows it matters for: once the norms of what is left of a row
and of the anchor can't make up a threshold any more, the row is omitted from all further lists. The lists are sorted by
that norm, so one index serves every threshold. Partial products add up from list to list, rows that can't reach the
threshold with the norms that remain are pruned, and only the others are compared in full. The threshold of a window
starts at its upper end and is lowered until the window holds as many rows as wanted, or ends. This is done in the anchor's
own shard; all others then look for rows above the threshold that was reached there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from brewlytics.llm.vectors import ask_shards, in_every_shard, in_own_shard, matrix, shard_count, usable
from brewlytics.session import materialize

PART = 8  # dimensions that share an inverted list
INDEX = "shard long, size long, ids binary, labels binary, vectors binary, dims binary"
WINDOWS = "windows array<struct<of:long, low:double, high:double>>"
FOUND = "anchor_id long, of long, id long, score long"


def _rests(vectors: np.ndarray) -> np.ndarray:
    """For each row the norm of what is left from each part on, and 0 at the end."""
    parts = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], PART), axis=1)
    return np.sqrt(np.hstack([np.cumsum(parts[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1))]))


class Lists:
    """Inverted lists over the parts of whole-number vectors: rows by falling norm of what is left, with their values."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, rests = vectors, _rests(vectors)
        self.most = rests[:, 0].max()
        self._lists = []
        for part in range(rests.shape[1] - 1):
            rows = np.argsort(-rests[:, part], kind="stable")
            self._lists.append((rows, -rests[rows, part], vectors[rows, part * PART:(part + 1) * PART], rests[rows, part + 1]))

    def reaching(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows whose inner product with the query is ``least`` or more, and the products."""
        left, bound = _rests(query[None])[0], least - 0.5  # products are whole numbers
        score, alive = np.zeros(len(self.vectors)), np.zeros(len(self.vectors), dtype=bool)
        for part, (rows, norms, values, after) in enumerate(self._lists):
            n = len(rows) if bound <= 0 else int(np.searchsorted(norms, -bound / left[part], "right")) if left[part] else 0
            rows = rows[:n]
            now = score[rows] + values[:n] @ query[part * PART:(part + 1) * PART]
            score[rows] = now
            reach = now + after[:n] * left[part + 1] >= bound
            alive[rows] = reach & alive[rows] if part else reach
            if np.count_nonzero(alive) * PART < len(alive):
                break  # so few are cheaper to compare in full
        rows = np.flatnonzero(alive)
        score = self.vectors[rows] @ query
        return rows[score >= least], score[score >= least]


def fill_windows(lists: Lists, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, windows: list[dict], k: int,
                 lower: bool) -> list[tuple]:
    """``(of, id, score)`` of the first ``k`` allowed rows whose product lies in each window; ties go to the smaller id.

    ``lower``: let the threshold fall step by step, instead of starting with the least one.
    """
    most = float(np.ceil(np.sqrt(query @ query) * lists.most))
    found, known = [], (np.inf, np.zeros(0, np.int64), np.zeros(0))
    for window in sorted(windows, key=lambda w: w["low"]):
        high, low = min(window["high"], most), max(window["low"], -most)
        least, step = (high, most / 8) if lower else (low, 0)
        while high >= low:
            least, step = max(low, least - step), 2 * step
            if least < known[0]:
                known = (least, *lists.reaching(query, least))
            _, rows, scores = known
            inside = allowed[rows] & (scores <= high) & (scores >= low)
            if inside.sum() >= k or least == low:
                rows, scores = rows[inside], scores[inside]
                first = np.lexsort((ids[rows], -scores))[:k]
                found += [(window["of"], i, int(s)) for i, s in zip(ids[rows[first]].tolist(), scores[first].tolist())]
                break
    return found


def _index(key: tuple, rows: pa.Table) -> pa.Table:
    """A shard's rows with their dimensions in falling order of weight, so that norms are used up early."""
    vectors = matrix(rows.column("vector"), np.float64)
    dims = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
    parts = [rows.column("id").to_numpy(), rows.column("label").to_numpy(), np.ascontiguousarray(vectors[:, dims]), dims]
    columns = [pa.array([key[0].as_py()]), pa.array([len(rows)])] + [pa.array([x.tobytes()], pa.binary()) for x in parts]
    return pa.Table.from_arrays(columns, ["shard", "size", "ids", "labels", "vectors", "dims"])


def _search(k: int, same_label: bool, lower: bool):
    def run(indexes: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        for index in indexes.to_pylist() if len(anchors) else []:
            ids, labels, dims = (np.frombuffer(index[name], np.int64) for name in ("ids", "labels", "dims"))
            lists = Lists(np.frombuffer(index["vectors"]).reshape(index["size"], -1))
            for own, label, query, windows in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(),
                                                  matrix(anchors.column("vector"), np.float64), anchors.column("windows").to_pylist()):
                allowed = ((labels == label) == same_label) & (ids != own)
                out += [(own, *row) for row in fill_windows(lists, query[dims], allowed, ids, windows, k, lower)]
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("anchor_id", "of", "id", "score"), columns)})
    return run


def _first_in_windows(indexes: DataFrame, anchors: DataFrame, n_shards: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, of, id, score, rank``: the first ``k`` rows in each window of each anchor.

    An anchor first searches its own shard. If that fills a window, its last score there is the lower end for all others.
    """
    n_anchors = anchors.count()
    home = materialize(ask_shards(indexes, anchors, n_anchors, _search(k, same_label, True), FOUND), "own-shards")
    floors = (home.groupBy("anchor_id", "of").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
              .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("of", F.col("least").cast("double")))).alias("floors")))
    raised = F.transform("windows", lambda w: w.withField("low", F.greatest(w.low, F.try_element_at("floors", w.of))))
    others = (anchors.withColumnRenamed("shard", "home").join(floors, F.col("id") == F.col("anchor_id"), "left")
              .select("home", "id", "label", "vector", raised.alias("windows")))
    others = in_every_shard(others, n_shards).where("shard <> home").drop("home")
    found = home.union(ask_shards(indexes, others, n_anchors, _search(k, same_label, False), FOUND))
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, k: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, shard_rows: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each anchor and positive.

    An anchor's positives are the ``n_positives`` other rows of its label with the highest scores. For each, the negatives
    are the first ``k`` rows of other labels whose score is from ``percent[0]`` to ``percent[1]`` % of the positive's, so a
    positive with a negative score has none. Components count as floor(scale * x), and scores are inner products, which
    must stay below 2**45; the result is exact, and equal scores go by id. Rows without a label or vector, or with a null or
    non-finite component, take no part; rows that share an id count as one, and vectors of different lengths are never
    compared. Labels are whole numbers.
    """
    low, high = percent
    rows, anchors = (usable(t, id_col, vector_col, lambda x: F.floor(x * scale), label_col).withColumn("label", F.col("label").cast("long"))
                     .where(F.size("vector") > 0) for t in (rows, anchors))
    n_shards = shard_count(rows.count(), shard_rows)
    indexes = materialize(in_own_shard(rows, n_shards).groupBy("shard").applyInArrow(_index, INDEX), "inverted-lists")
    anchors = materialize(in_own_shard(anchors, n_shards), "anchors")

    window = F.struct(F.lit(0).cast("long").alias("of"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    found = _first_in_windows(indexes, anchors.withColumn("windows", F.array(window)), n_shards, n_positives, True)
    positives = materialize(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    window = F.struct(F.col("positive_id").alias("of"), F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
                      F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"))
    windows = positives.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    asked = materialize(anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "windows")
    found = _first_in_windows(indexes, asked, n_shards, k, False)
    return (found.withColumnRenamed("of", "positive_id").join(positives, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
