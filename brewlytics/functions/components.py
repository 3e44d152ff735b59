"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from brewlytics.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = links.join(least.hint("merge"), "node").where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.union(least.select("node", F.col("least").alias("near")))


def _to_root(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))
    return both.join(least.hint("merge"), "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns, nodes of one type), by its smallest reachable node.

    Alternates two steps that turn each component into a star around its smallest node; the number of rounds grows
    with the logarithm of the longest path. Each round is written to the shared folder, so a lost executor costs one
    round at most. Both sides of a join grow with the graph, so joins are merged and nothing passes through the driver.
    Links from a node to itself and rows with null are ignored; no links give no rows.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where(f"{a} <> {b}").distinct()
    pairs, before = materialize(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before or not state[0]:
            return pairs.select("node", F.col("near").alias("component"))
        before = state
        pairs = materialize(_to_smallest(_to_root(pairs)).distinct(), "links")
