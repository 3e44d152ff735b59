"""Continuous order-status consumers: the live pending badge and the live product rollup.

Status changes stream in against the stored orders, and Spark's streaming
aggregates keep per order what the batch result depends on, so late changes
(older ``ts`` than changes already seen) apply in ``(ts, seq)`` order rather
than arrival order:

* the pending badge keeps the order's last change, which a late one can't be;
* the rollup keeps the order's valid changes, because a late change can move
  which of them newly complete the order.

Each batch gets the new value of the orders it changes, writes it to a sink
partitioned by the month of the order, and reads only these months back for
the values before. What changed between the two is the batch's output. State
is bounded by an order's own history, and no Python runs per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewlytics.functions.numbers import badge
from brewlytics.operators import lifecycle, rollup
from brewlytics.operators.sales import distinct_lines
from brewlytics.streaming.common import read_if_present, read_sink, run_until_caught_up, write_batch

COMPLETED, PENDING = "completed", "pending"
ROLLUP_SCHEMA = "product_id long, order_date date, order_count long, total_quantity long, total_revenue decimal(20,2)"
VALUE_SCHEMA = "order_id long, value long"
MONTH = "_month string"


def changed_orders(now: DataFrame, orders: DataFrame, first: Column, out_dir: str, batch_id: int) -> DataFrame:
    """``order_id, delta``: by how much the batch changes the value of each order in ``now`` (``order_id, value``).

    ``first`` gives the value of an order in ``orders`` before any change. Values are kept in ``<out_dir>/values``.
    """
    spark, sink = now.sparkSession, f"{out_dir}/values"
    of_order = orders.select(F.col("id").alias("order_id"), first.cast("long").alias("_first"),
                             F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none")).alias("_month"))
    write_batch(now.join(of_order, "order_id").select("order_id", F.col("value").cast("long").alias("value"), "_month"), sink, batch_id, ["_month"])
    values = read_sink(spark, sink, VALUE_SCHEMA, before=batch_id + 1, partitions=MONTH)
    new = values.filter(F.col("batch_id") == batch_id)
    months = [r[0] for r in new.select("_month").distinct().collect()]
    before = (values.filter(F.col("_month").isin(months) & (F.col("batch_id") < batch_id))
              .groupBy("order_id").agg(F.max_by("value", "batch_id").alias("_before")))
    return (new.join(before, "order_id", "left").join(of_order.drop("_month"), "order_id")
            .select("order_id", (F.col("value") - F.coalesce("_before", "_first")).alias("delta")).filter("delta <> 0"))


def _start(changed: DataFrame, batch, checkpoint: str, trigger: dict | None):
    writer = changed.writeStream.outputMode("update").foreachBatch(batch)
    if trigger is None:
        return run_until_caught_up(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


# ---------------------------------------------------------------- pending badge

def last_statuses(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, status``: of each order with valid changes, the last one's status."""
    valid, _ = lifecycle.classify_status_changes(orders, requests)
    return valid.groupBy("order_id").agg(F.max(F.struct("ts", "seq", "status")).alias("last")).select("order_id", "last.status")


def start_pending_count(requests: DataFrame, orders: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None):
    """Stream badge changes into ``<out_dir>/deltas``: +1 when an order enters ``pending``, -1 when it leaves.

    Live use polls every 30 seconds.
    """
    def batch(statuses: DataFrame, batch_id: int) -> None:
        now = statuses.select("order_id", (F.col("status") == PENDING).cast("long").alias("value"))
        first = F.coalesce(F.col("status") == PENDING, F.lit(False))
        write_batch(changed_orders(now, orders, first, out_dir, batch_id), f"{out_dir}/deltas", batch_id)

    return _start(last_statuses(requests, orders), batch, checkpoint, trigger)


def pending_count(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """The stored pending count plus every emitted change, with the badge label."""
    stored = orders.select(F.when(F.col("status") == PENDING, 1).otherwise(0).alias("d"))
    moved = read_sink(spark, f"{out_dir}/deltas", "order_id long, delta long").select(F.col("delta").alias("d"))
    total = stored.unionByName(moved).agg(F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("pending_count"))
    return total.select("pending_count", badge(F.col("pending_count")).alias("badge"))


# ---------------------------------------------------------------- product rollup

def all_changes(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, changes``: the valid changes of each order that has any."""
    valid, _ = lifecycle.classify_status_changes(orders, requests)
    return valid.groupBy("order_id").agg(F.collect_set(F.struct("ts", "seq", "status")).alias("changes"))


def completions(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, value``: how many of an order's changes complete it anew, from its stored status on."""
    stored = orders.select(F.col("id").alias("order_id"), F.coalesce("status", F.lit("")).alias("stored"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.col("stored").alias("status"))
    step = lambda sofar, change: F.struct(
        (sofar.n + ((change.status == COMPLETED) & (sofar.status != COMPLETED)).cast("long")).alias("n"), change.status.alias("status"))
    return (changes.join(stored, "order_id")
            .select("order_id", F.aggregate(F.array_sort("changes"), start, step, lambda sofar: sofar.n).alias("value")))


def rollup_batch(deltas: DataFrame, batch_id: int, orders: DataFrame, items: DataFrame, products: DataFrame,
                 out_dir: str) -> None:
    """Weight the lines of orders whose completion count changed and write the rollup delta of the batch."""
    days = orders.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("order_date"))
    touched = deltas.join(days, "order_id")
    lines = items.join(touched.select("order_id"), "order_id", "left_semi")
    weighted = distinct_lines(lines).join(touched, "order_id")
    delta, _ = rollup.rollup_delta(weighted, products)
    write_batch(delta, f"{out_dir}/deltas", batch_id)


def start_product_stats(requests: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                        out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write the stored-completion backfill once, then stream completion deltas into the rollup."""
    spark = orders.sparkSession
    whole = read_if_present(spark, f"{out_dir}/base_written", StructType.fromDDL("id bigint"))
    if whole is None or whole.isEmpty():  # never begun, or interrupted
        base, _ = rollup.merge_product_stats(None, orders, items, products, None)
        base.write.mode("overwrite").parquet(f"{out_dir}/base")
        spark.range(1).write.mode("overwrite").parquet(f"{out_dir}/base_written")

    def batch(changes: DataFrame, batch_id: int) -> None:
        deltas = changed_orders(completions(changes, orders), orders, F.lit(0), out_dir, batch_id)
        rollup_batch(deltas.withColumnRenamed("delta", "weight"), batch_id, orders, items, products, out_dir)

    return _start(all_changes(requests, orders), batch, checkpoint, trigger)


def current_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored rollup: the backfill plus every batch delta, merged additively."""
    base = spark.read.schema(ROLLUP_SCHEMA).parquet(f"{out_dir}/base")
    deltas = read_sink(spark, f"{out_dir}/deltas", ROLLUP_SCHEMA).drop("batch_id")
    return rollup.merge_rollup(base, deltas)
