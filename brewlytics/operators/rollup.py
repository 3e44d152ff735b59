"""The per-product, per-day sales rollup and its reports.

Every line of a completed order adds to the row of its product and the day
the order was *placed*: ``order_count`` + 1 (lines, not orders), plus its
quantity and subtotal. Orders stored as completed contribute once, and each
completion event contributes again, so an order completed twice counts
twice. Lines of unknown products are reported, not rolled up.

Contributions are weighted rather than repeated: each order gets a
multiplicity (stored completion plus its completion events), computed by a
grouped count, and one join attaches it to the order's lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.numbers import MONEY_SUM
from brewlytics.operators import lifecycle
from brewlytics.operators.sales import top_k_positions, distinct_lines, is_completed
from brewlytics.session import materialize

ROLLUP_KEY = ["product_id", "order_date"]


def order_multiplicity(orders: DataFrame, events: DataFrame | None) -> DataFrame:
    """``order_id, weight, order_date``: how many times each order's lines count, and its day."""
    stored = orders.filter(is_completed()).select(F.col("id").alias("order_id"), F.lit(1).alias("weight"))
    parts = stored
    if events is not None:
        parts = parts.unionByName(events.select("order_id", F.lit(1).alias("weight")))
    weights = parts.groupBy("order_id").agg(F.sum("weight").cast("bigint").alias("weight"))
    days = orders.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("order_date"))
    return weights.join(days, "order_id")


def completion_weights(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``order_id, weight, order_date`` counting only completion events (for merging into a stored rollup)."""
    weights = events.groupBy("order_id").agg(F.count(F.lit(1)).alias("weight"))
    days = orders.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("order_date"))
    return weights.join(days, "order_id")


def new_contributions(orders: DataFrame, requests: DataFrame, applied: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """What orders and status requests add to a rollup that already has the contributions of ``applied``.

    Returns ``(fresh, weights)``: the rows to add to ``applied`` (``order_id, seq, ts, status``: valid status changes, and
    orders stored as completed without a ``seq``), and ``order_id, weight, order_date`` of the orders whose number of
    completions they change. A change that arrives late may show that a later one completed nothing, so a weight can be
    negative. Orders must have the status from before all requests.
    """
    changes, _ = lifecycle.classify_status_changes(orders, requests)
    stored = orders.filter(is_completed()).select(F.col("id").alias("order_id"), F.lit(None).cast("bigint").alias("seq"),
                                                  F.lit(None).cast("timestamp_ntz").alias("ts"), "status")
    if applied is not None:
        changes = changes.join(applied.select("seq"), "seq", "left_anti")
        stored = stored.join(applied.filter("seq IS NULL").select("order_id"), "order_id", "left_anti")
    columns = ["order_id", "seq", "ts", "status"]
    fresh = materialize(changes.select(*columns).unionByName(stored.select(*columns)), "new-contributions")

    def completions(rows: DataFrame, weight: int) -> DataFrame:
        changed = lifecycle.newly_completed(lifecycle.with_previous_status(orders, rows.filter("seq IS NOT NULL")))
        return changed.select("order_id").unionByName(rows.filter("seq IS NULL").select("order_id")).withColumn("weight", F.lit(weight))

    if applied is None:
        weights = completions(fresh, 1)
    else:
        before = applied.join(fresh.select("order_id"), "order_id", "left_semi")
        weights = completions(before.unionByName(fresh), 1).unionByName(completions(before, -1))
    weights = weights.groupBy("order_id").agg(F.sum("weight").alias("weight")).filter("weight <> 0")
    days = orders.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("order_date"))
    return fresh, weights.join(days, "order_id")


def weighted_lines(orders: DataFrame, items: DataFrame, events: DataFrame | None) -> DataFrame:
    """Distinct lines of counted orders with their weight and the order's day."""
    return distinct_lines(items).join(order_multiplicity(orders, events), "order_id")


def rollup_delta(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate weighted lines by (product, day); lines of unknown products are returned apart."""
    known = products.select(F.col("id").alias("product_id"))
    good = lines.join(known, "product_id", "left_semi")
    rejects = lines.join(known, "product_id", "left_anti")
    w = F.col("weight")
    delta = (good.groupBy(*ROLLUP_KEY)
             .agg(F.sum(w).cast("bigint").alias("order_count"),
                  F.sum(w * F.col("quantity")).cast("bigint").alias("total_quantity"),
                  F.sum(w * F.col("subtotal")).cast(MONEY_SUM).alias("total_revenue")))
    return delta, rejects


def merge_rollup(stats: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add ``delta`` into ``stats`` by (product, day); merging batches equals one backfill."""
    if stats is None:
        return delta
    both = stats.select(*ROLLUP_KEY, "order_count", "total_quantity", "total_revenue").unionByName(delta)
    return (both.groupBy(*ROLLUP_KEY)
            .agg(F.sum("order_count").cast("bigint").alias("order_count"),
                 F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                 F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
            .filter("order_count <> 0"))  # nothing is left of a contribution that was taken back


def merge_product_stats(stats: DataFrame | None, orders: DataFrame, items: DataFrame, products: DataFrame,
                        events: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Merge the contributions of stored completions and ``events`` into ``stats``.

    Pass ``stats=None`` for a full backfill. Returns ``(stats, rejected_lines)``.
    """
    delta, rejects = rollup_delta(weighted_lines(orders, items, events), products)
    return merge_rollup(stats, delta), rejects


def _in_range(stats: DataFrame, start: str, end: str) -> DataFrame:
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return stats.filter(F.col("order_date").between(F.lit(lo), F.lit(hi)))


def _names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category")


def product_stats_daily(stats: DataFrame, products: DataFrame, start: str, end: str,
                        product_id: int | None = None) -> DataFrame:
    """Rollup rows in ``[start, end]`` with product name and category; newest day first."""
    rows = _in_range(stats, start, end)
    if product_id:
        rows = rows.filter(F.col("product_id") == product_id)
    return (rows.join(_names(products), "product_id")
            .select("product_id", "order_date", "product_name", "category", "order_count", "total_quantity",
                    "total_revenue")
            .orderBy(F.col("order_date").desc(), F.col("total_revenue").desc(), "product_id"))


def product_stats_monthly(stats: DataFrame, products: DataFrame, start: str, end: str,
                          product_id: int | None = None) -> DataFrame:
    """Monthly totals per product of rollup rows already filtered to ``[start, end]``."""
    rows = _in_range(stats, start, end)
    if product_id:
        rows = rows.filter(F.col("product_id") == product_id)
    monthly = (rows.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "product_id")
               .agg(F.sum("order_count").cast("bigint").alias("total_orders"),
                    F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                    F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")))
    return (monthly.join(_names(products), "product_id")
            .select("month", "product_id", "product_name", "category", "total_orders", "total_quantity",
                    "total_revenue"))


def product_stats_summary(stats: DataFrame, products: DataFrame, start: str, end: str) -> DataFrame:
    """Range totals for every product, zero for products without rollup rows in range."""
    totals = (_in_range(stats, start, end).groupBy("product_id")
              .agg(F.sum("order_count").alias("o"), F.sum("total_quantity").alias("q"),
                   F.sum("total_revenue").alias("r")))
    return (_names(products).join(totals, "product_id", "left")
            .select("product_id", "product_name", "category",
                    F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("total_quantity"),
                    F.coalesce(F.col("r"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue")))


def top_products_by_quantity(stats: DataFrame, products: DataFrame, start: str, end: str,
                             limit: int = 10) -> DataFrame:
    """The ``limit`` products with most units in range by the rollup; ties by lower id."""
    summary = product_stats_summary(stats, products, start, end).filter(F.col("total_orders") > 0)
    ranked = top_k_positions(summary, limit, [F.col("total_quantity").desc(), F.col("product_id").asc()])
    return ranked.select("position", "product_id", "product_name", "category", "total_orders", "total_quantity",
                         "total_revenue")
