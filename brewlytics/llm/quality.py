"""A filter for good documents that joins evidence from the text with what is known of its site.

A classifier fitted on labelled documents gives each text its evidence. Sites form two levels, hosts and the paths on
them. The rate of good documents of a host is shrunk towards that of the corpus and a path's towards its host's, the
more so the fewer documents there are and the less hosts (or paths) differ: hierarchical empirical Bayes. A document's
score is its own evidence moved by what its path's rate says beyond the corpus's.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from brewlytics.llm.words import small_batches
from brewlytics.session import materialize

BUCKETS = 1 << 18
MOST_LABELLED = 20_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct words and punctuation, and of a few coarse properties of the whole."""
    tokens = TOKEN.findall(text or "")
    distinct = set(tokens)
    capitals = sum(token.isupper() and len(token) > 1 for token in tokens)
    marks = sum(not token[0].isalnum() for token in tokens)
    tenth = lambda part: 10 * part // max(1, len(tokens))
    whole = [f"\0distinct {tenth(len(distinct)) if len(tokens) >= 20 else 10}", f"\0capitals {tenth(capitals)}", f"\0marks {tenth(marks)}", f"\0digits {tenth(sum(t.isdigit() for t in tokens))}"]
    return np.unique([zlib.crc32(x.encode()) % BUCKETS for x in {t.lower() for t in distinct} | set(whole)]).astype(np.int32)


@dataclass
class Model:
    """Log-odds that a text is good: ``bias`` plus the weights of its features; ``rate`` of good ones in the sample."""

    weights: np.ndarray
    bias: float
    rate: float


def fit(samples: Sequence[np.ndarray], good: np.ndarray, rounds: int = 300) -> Model:
    """Logistic regression on the features whose use by good and bad texts differs beyond chance.

    With labels of one kind only, or none, nothing tells good from bad, and the model calls every text good.
    """
    n, n_good = len(good), int(good.sum())
    rate = (n_good + 1) / (n + 2)
    if not 0 < n_good < n:
        return Model(np.zeros(BUCKETS, np.float32), 1.0, rate)
    column = np.concatenate(samples)
    row = np.repeat(np.arange(n), [len(s) for s in samples])
    used, with_good = np.bincount(column, minlength=BUCKETS), np.bincount(column, weights=good[row], minlength=BUCKETS)
    expected = used * n_good / n
    spread = np.maximum(used * (n_good / n) * (1 - n_good / n) * (1 - used / n), 0.25)
    telling = (with_good - expected) ** 2 / spread > 12
    row, column = row[telling[column]], column[telling[column]]
    weights, bias = np.zeros(BUCKETS), np.log(rate / (1 - rate))
    past, past_bias = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds):  # gradient steps, scaled for each weight
        z = bias + np.bincount(row, weights=weights[column], minlength=n)
        error = good - 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        slope = np.bincount(column, weights=error[row], minlength=BUCKETS) - 0.05 * weights
        past, past_bias = past + slope ** 2, past_bias + error.sum() ** 2
        weights, bias = weights + 0.5 * slope / np.sqrt(past), bias + 0.5 * error.sum() / np.sqrt(past_bias)
    return Model(weights.astype(np.float32), float(bias), rate)


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Fit on up to ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id, quality, toxic``; good is of quality and not toxic. Rows with a null label are left out. With
    at most ``most`` pairs of an id and a label, they can be sent to all tasks instead of shuffling the texts.
    """
    small_batches(docs.sparkSession)
    known = (labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")).where("doc_id IS NOT NULL AND good IS NOT NULL")
             .groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    listed = F.arrow_udf(lambda texts: pa.array([features(x.as_py()) for x in texts], pa.list_(pa.int32())), ArrayType(IntegerType()))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "good", listed("text").alias("features")).toArrow().sort_by("doc_id")
    return fit([np.array(x) for x in rows.column("features").to_pylist()], rows.column("good").to_numpy().astype(np.float64))


def evidence(model: Model, text: Column | str) -> Column:
    """Log-odds of each text under the model; a null text counts as empty."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.bias + float(model.weights[features(x.as_py())].sum()) for x in texts], pa.float64())
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, DoubleType())(text)


def shrunk_rates(sums: DataFrame, group: list[str], above: Column) -> DataFrame:
    """Add ``rate``: good documents per document of each row, drawn towards ``above``.

    ``sums`` has ``n`` and ``good``. How strongly is estimated from the rows of a ``group``: the more they differ beyond
    chance, the fewer documents outweigh the prior.
    """
    mean = F.sum("good") / F.sum("n")
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), 2)) / F.sum("n")
    chance = mean * (1 - mean) * F.count("*") / F.sum("n")
    strength = F.least(F.lit(1e6), F.greatest(F.lit(1.0), mean * (1 - mean) / F.greatest(spread - chance, F.lit(1e-9))))
    rows = sums.withColumn("above", above)
    strengths = rows.groupBy(*(F.col(c).alias(f"of_{c}") for c in group)).agg(strength.alias("strength"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group] or F.lit(True)
    return (rows.join(strengths, same).withColumn("rate", (F.col("good") + F.col("strength") * F.col("above")) / (F.col("n") + F.col("strength")))
            .drop("above", "strength", *(f"of_{c}" for c in group)))


def site_rates(scored: DataFrame) -> DataFrame:
    """``host, path, shift``: what a path's rate adds to the log-odds of its documents. ``scored`` has their ``evidence``."""
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("good")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = shrunk_rates(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), [], F.lit(total))
    hosts = hosts.select(F.col("host").alias("on"), F.col("rate").alias("host_rate"))
    paths = shrunk_rates(paths.join(hosts, F.col("host").eqNullSafe(F.col("on"))).drop("on"), ["host"], F.col("host_rate"))
    odds = lambda rate: F.log(rate / (1 - rate))
    bounded = F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), "rate"))
    return paths.select("host", "path", (odds(bounded) - odds(F.lit(min(max(total, 1e-6), 1 - 1e-6)))).alias("shift"))


def judge_documents(docs: DataFrame, model: Model, host_col: str = "source", path_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` with ``evidence`` and ``score``, both log-odds that the document is good: above 0 it is.

    Null hosts and paths form a site of their own, null texts count as empty, and rows may repeat. Columns named like the
    added ones are replaced.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop(*{"evidence", "score"} - {host_col, path_col, text_col})
    rows = materialize(docs.select(F.struct(*docs.columns).alias("row"), evidence(model, text_col).alias("evidence")), "judged-texts")
    scored = rows.select(F.col("row")[host_col].alias("host"), F.col("row")[path_col].alias("path"), "evidence")
    sites = materialize(site_rates(scored), "sites")
    same = F.col("row")[host_col].eqNullSafe(F.col("host")) & F.col("row")[path_col].eqNullSafe(F.col("path"))
    return rows.join(sites, same).select("row.*", "evidence", (F.col("evidence") + F.col("shift")).alias("score"))
