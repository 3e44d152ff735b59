"""Order lifecycle: staff status changes and order deletion as set operations.

A command table holds one row per staff request (``seq`` unique, ``ts`` event
time). Applying any number of requests at once gives the result of applying
them one by one in ``(ts, seq)`` order. A status change is valid when the
method is ``PUT``, the order exists and the trimmed status is one of the four
statuses exactly; any transition is accepted. Reopening a completed order
reverses nothing, and completing it again counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.ordering import ordered_index
from brewlytics.functions.sequencing import with_previous
from brewlytics.functions.text import trim_blanks
from brewlytics.sources.schemas import ORDER_STATUSES

# Transitions the staff screen offers; anything else is flagged by the audit.
WORKFLOW = [("pending", "approved"), ("pending", "rejected"), ("approved", "completed")]


def classify_status_changes(orders: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split PUT requests into valid changes (``order_id, seq, ts, status``) and rejects with a reason."""
    puts = requests.filter(F.col("method") == "PUT").withColumn("status", trim_blanks(F.col("status")))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    tagged = puts.join(known, "order_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("unknown order"))
        .when(F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES), F.lit("invalid status")))
    valid = tagged.filter(F.col("reason").isNull()).select("order_id", "seq", "ts", "status")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("seq", "ts", "order_id", "method", "status", "reason")
    return valid, rejected


def apply_status_changes(orders: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The last valid change per order wins.

    Returns ``(summary, updated_orders, rejected)``: one summary row per order
    (stored status, final status, number of valid changes), the orders table
    with the final statuses, and the rejected PUT requests.
    """
    valid, rejected = classify_status_changes(orders, requests)
    last = (valid.groupBy("order_id")
            .agg(F.max_by("status", F.struct("ts", "seq")).alias("_last"),
                 F.max_by("ts", F.struct("ts", "seq")).alias("_last_ts"),
                 F.count(F.lit(1)).alias("change_count")))
    joined = orders.join(last, orders["id"] == last["order_id"], "left")
    summary = joined.select(orders["id"], F.col("status").alias("previous_status"),
                            F.coalesce(F.col("_last"), F.col("status")).alias("status"),
                            F.coalesce(F.col("change_count"), F.lit(0)).cast("bigint").alias("change_count"))
    updated = joined.select(*[F.coalesce(F.col("_last"), orders["status"]).alias("status") if c == "status"
                              else F.coalesce(F.col("_last_ts"), orders["updated_at"]).alias("updated_at")
                              if c == "updated_at" else orders[c] for c in orders.columns])
    return summary, updated, rejected


def sequenced_changes(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid changes with ``previous_status``: the prior valid change's status, or the stored one.

    The previous-row lookup is chunked by day, so an order with a very long
    change history is not sorted in a single task.
    """
    return with_previous_status(orders, classify_status_changes(orders, requests)[0])


def with_previous_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid changes (``order_id, seq, ts, status``) with the status of their order before them."""
    with_prev = with_previous(changes, "order_id", ["ts", "seq"], "status", F.to_date("ts"), "_prior")
    stored = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_stored"))
    return (with_prev.join(stored, "order_id")
            .withColumn("previous_status", F.when(F.col("_prior").isNotNull(), F.col("_prior"))
                        .otherwise(F.col("_stored")))
            .drop("_prior", "_stored"))


def completion_events(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid changes to ``completed`` whose previous status is not exactly ``completed``."""
    return newly_completed(sequenced_changes(orders, requests))


def newly_completed(changes: DataFrame) -> DataFrame:
    newly = (F.col("status") == "completed") & ~F.col("previous_status").eqNullSafe("completed")
    return changes.filter(newly).select("seq", "order_id", "ts")


def audit_transitions(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid changes outside the staff workflow, including repeats of the same status."""
    seq = sequenced_changes(orders, requests)
    allowed = F.lit(False)
    for before, after in WORKFLOW:
        allowed = allowed | (F.col("previous_status").eqNullSafe(before) & (F.col("status") == after))
    return seq.filter(~allowed).select("seq", "order_id", "previous_status", "status")


def delete_orders(orders: DataFrame, items: DataFrame, requests: DataFrame
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete orders and their lines; the first DELETE of an existing order finds it.

    Returns ``(outcomes, remaining_orders, remaining_items)``. Rollups, stock
    and logs are not touched.
    """
    deletes = requests.filter(F.col("method") == "DELETE").select("seq", "ts", "order_id")
    first = deletes.groupBy("order_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    lines = (items.join(deletes.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.count_distinct("id").alias("_lines")))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    found = (deletes.join(first, "order_id").join(known, "order_id", "left").join(lines, "order_id", "left")
             .withColumn("found", F.coalesce(F.col("_known"), F.lit(False))
                         & (F.struct("ts", "seq") == F.col("_first"))))
    outcomes = found.select("seq", "order_id", "found",
                            F.when(F.col("found"), F.coalesce(F.col("_lines"), F.lit(0))).otherwise(F.lit(0))
                            .cast("bigint").alias("lines_removed"))
    removed = deletes.select(F.col("order_id").alias("id")).distinct()
    remaining_orders = orders.join(removed, "id", "left_anti")
    remaining_items = items.join(removed.withColumnRenamed("id", "order_id"), "order_id", "left_anti")
    return outcomes, remaining_orders, remaining_items


def order_turnaround(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Per hour of ordering: how many orders were answered and completed, and the waits that half and nine tenths don't exceed.

    Only orders that are stored as pending count, since for others the first changes are unknown. Waits are put in order
    over all tasks and read at their positions, so the figures are exact for any number of orders.
    """
    valid, _ = classify_status_changes(orders, requests)
    when = lambda condition: F.min(F.when(condition, F.col("ts")))
    first = valid.groupBy("order_id").agg(when(F.col("status") != "pending").alias("answer"), when(F.col("status") == "completed").alias("completion"))
    placed = (orders.filter("status = 'pending' AND order_date IS NOT NULL").select(F.col("id").alias("order_id"), "order_date")
              .join(first, "order_id", "left").withColumn("hour", F.hour("order_date")))
    seconds = lambda end: F.expr(f"CAST(CAST({end} - order_date AS INTERVAL SECOND) AS DECIMAL(18,6))").cast("double")
    waits = placed.select("order_id", "hour", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.when(F.col(kind).isNotNull(), F.greatest(seconds(kind) / 60, F.lit(0.0))).alias("minutes")) for kind in ("answer", "completion")])).alias("wait"))
    waits = ordered_index(waits.select("order_id", "hour", "wait.*").filter("minutes IS NOT NULL"), [F.col("minutes"), F.col("order_id")], groups=["hour", "kind"])
    counts = waits.groupBy("hour", "kind").agg(F.count("*").alias("n"))
    at = lambda tenths: F.max(F.when(F.col("position") == F.expr(f"(n * {tenths} + 9) DIV 10"), F.col("minutes")))
    figures = waits.join(counts, ["hour", "kind"]).groupBy("hour", "kind").agg(at(5).alias("median"), at(9).alias("p90"))
    of = lambda kind, figure: F.max(F.when(F.col("kind") == kind, F.col(figure)))
    figures = figures.groupBy("hour").agg(*[of(kind, figure).alias(f"{figure}_{kind}_minutes") for kind in ("answer", "completion") for figure in ("median", "p90")])
    totals = placed.groupBy("hour").agg(F.count("*").alias("orders"), F.count("answer").alias("answered"), F.count("completion").alias("completed"))
    return totals.join(figures, "hour", "left").select("hour", "orders", "answered", "completed", *figures.columns[1:])
