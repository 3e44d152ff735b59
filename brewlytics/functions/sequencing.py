"""Per-key sequence helpers that stay parallel when one key is hot.

A window partitioned by a key puts all of that key's rows in one task. The
previous-row lookup here is split by a time chunk instead: a lag inside each
(key, chunk) partition, plus each chunk's last value carried to the next
chunk through a small per-(key, chunk) table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: list[str], value: str, chunk: Column,
                  name: str = "previous") -> DataFrame:
    """Add ``name``: ``value`` of the preceding row of the same ``key`` in ``order``.

    ``chunk`` must not decrease along ``order`` (for example the day of the
    first order column). The first row of a key gets null.
    """
    d = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    d = d.withColumn("_prev_in", F.lag(F.struct(F.col(value).alias("v"))).over(in_chunk))
    last = (d.groupBy(key, "_chunk")
            .agg(F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order)).alias("_last")))
    last = last.withColumn("_prev_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")))
    d = d.join(last.select(key, "_chunk", "_prev_chunk"), [key, "_chunk"])
    prev = F.when(F.col("_prev_in").isNotNull(), F.col("_prev_in.v")).otherwise(F.col("_prev_chunk.v"))
    return d.withColumn(name, prev).drop("_chunk", "_prev_in", "_prev_chunk")


def with_latest(df: DataFrame, key: str, order: list[str], values: dict[str, str], chunk: Column) -> DataFrame:
    """Add a column for each of ``values`` (new name: column): its last non-null value up to and including each row.

    ``key``, ``order`` and ``chunk`` are those of :func:`with_previous`.
    """
    d = df.withColumn("_chunk", chunk)
    upto = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = d.groupBy(key, "_chunk").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_last_{name}") for name, c in values.items()])
    last = last.select(key, "_chunk", *[F.last(f"_last_{name}", ignorenulls=True).over(before).alias(f"_last_{name}") for name in values])
    d = d.select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_in_{name}") for name, c in values.items()]).join(last, [key, "_chunk"])
    found = {name: F.coalesce(f"_in_{name}", f"_last_{name}") for name in values}
    return d.withColumns(found).drop("_chunk", *[f"_{part}_{name}" for part in ("in", "last") for name in values])
