"""Sales reports over orders and order lines.

Order-level revenue (KPIs, payments, customers, trend) is after discount,
taken from ``final_amount``; product and category revenue is the sum of line
``subtotal`` before discounts, so the two do not reconcile by design.
Completed means ``status`` exactly ``completed``.

Every operator aggregates partially before its shuffle, so a hot product or
a hot day costs one partial row per task, and dimension joins are left to
adaptive execution, which broadcasts the catalog when its measured size is
under the threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.functions.numbers import MONEY_SUM, mean_money, round_money, zero_money

COMPLETED = "completed"

# Bucket format and number of buckets kept per trend range.
TREND_RANGES = {
    "day": ("yyyy-MM-dd HH:00", 24),
    "week": ("yyyy-MM-dd", 7),
    "month": ("yyyy-MM-dd", 30),
    "year": ("yyyy-MM", 12),
}


def is_completed(col: str = "status") -> Column:
    return F.col(col) == F.lit(COMPLETED)


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with exact copies removed.

    Copies share their ``order_id``, so rows are hash-partitioned by order once
    and de-duplicated inside those partitions; the joins to orders that follow
    reuse the same partitioning instead of shuffling the lines again.
    """
    return items.repartition("order_id").dropDuplicates(["order_id", "id"])


def day_range(start: str | dt.date, end: str | dt.date, col: str = "order_date") -> Column:
    """Inclusive calendar-day range on a timestamp, written as bounds the scan can use."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    lo = F.lit(dt.datetime.combine(start_d, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end_d + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def completed_lines(orders: DataFrame, items: DataFrame, order_filter: Column | None = None) -> DataFrame:
    """Distinct lines of completed orders (optionally filtered further on the order)."""
    done = orders.filter(is_completed())
    if order_filter is not None:
        done = done.filter(order_filter)
    return distinct_lines(items).join(done.select(F.col("id").alias("order_id")), "order_id", "left_semi")


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product id: line count, units and line revenue (aggregated before any catalog join)."""
    return (lines.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("subtotal").cast(MONEY_SUM).alias("total_revenue")))


def with_product(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Attach name, category and base price; totals of unknown products drop out."""
    cat = products.select(F.col("id").alias("product_id"), "name", "category", "base_price")
    return totals.join(cat, "product_id", "inner")


def top_k_positions(df: DataFrame, k: int, order: list[Column], pos_type: str = "int") -> DataFrame:
    """Keep the first ``k`` rows in ``order`` and number them from 1 (top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast(pos_type))


def top_products_by_revenue(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue over completed orders; ties by lower id."""
    agg = with_product(product_totals(completed_lines(orders, items)), products)
    ranked = top_k_positions(agg, k, [F.col("total_revenue").desc(), F.col("product_id").asc()])
    return ranked.select("position", "product_id", "name", "category", "sales_count", "total_quantity",
                         "total_revenue")


def category_performance(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Line count and line revenue per stored category over completed orders."""
    per_product = with_product(product_totals(completed_lines(orders, items)), products)
    return (per_product.groupBy("category")
            .agg(F.sum("sales_count").cast("bigint").alias("sales_count"),
                 F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")))


def payment_distribution(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per payment method; null and '' are ``Not specified``."""
    label = F.when(F.col("payment_method").isNull() | (F.col("payment_method") == ""),
                   F.lit("Not specified")).otherwise(F.col("payment_method"))
    return (orders.filter(is_completed())
            .groupBy(label.alias("method"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("final_amount").cast(MONEY_SUM).alias("total_revenue")))


def customer_distribution(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and average spend for students versus visitors."""
    kind = F.when(F.col("is_student") == F.lit(True), F.lit("Student")).otherwise(F.lit("Visitor"))
    return (orders.filter(is_completed())
            .groupBy(kind.alias("type"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("final_amount").cast(MONEY_SUM).alias("total_revenue"),
                 round_money(mean_money(F.col("final_amount"))).alias("avg_spent")))


def order_kpis(orders: DataFrame) -> DataFrame:
    """One row of headline figures, computed in a single pass over the orders."""
    status = F.col("status")
    done = is_completed()
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == "pending").alias("pending_orders"),
        F.count_if(status == "approved").alias("approved_orders"),
        F.count_if(done).alias("completed_orders"),
        F.count_if(status == "rejected").alias("rejected_orders"),
        F.coalesce(F.sum(F.when(done, F.col("final_amount"))), zero_money()).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(round_money(mean_money(F.when(done, F.col("final_amount")))), zero_money()).alias("avg_order_value"),
    )


def sales_trend(orders: DataFrame, range_: str = "month") -> DataFrame:
    """Completed orders and revenue for the latest non-empty buckets of ``range_``, oldest first.

    The range sets only the bucket size and count; there is no date filter and
    no gap filling. Unknown ranges behave as ``month``.
    """
    fmt, n = TREND_RANGES.get(range_, TREND_RANGES["month"])
    buckets = (orders.filter(is_completed() & F.col("order_date").isNotNull())
               .groupBy(F.date_format("order_date", fmt).alias("period"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_amount").cast(MONEY_SUM).alias("revenue")))
    return buckets.orderBy(F.col("period").desc()).limit(n).orderBy("period")


def daily_summary(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per-day counts and completed revenue from midnight of ``as_of`` minus 7 days on, newest first.

    The window spans eight dates and has no upper bound, so later days appear too.
    """
    since = dt.datetime.combine(dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=7), dt.time())
    done = is_completed()
    return (orders.filter(F.col("order_date") >= F.lit(since).cast("timestamp_ntz"))
            .groupBy(F.to_date("order_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(done).alias("completed_orders"),
                 F.count_if(F.col("status") == "pending").alias("pending_orders"),
                 F.coalesce(F.sum(F.when(done, F.col("final_amount"))), zero_money())
                 .cast(MONEY_SUM).alias("daily_revenue"))
            .orderBy(F.col("date").desc()))


def peak_hours(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest hours of day for completed orders; ties by lower hour."""
    hours = (orders.filter(is_completed() & F.col("order_date").isNotNull())
             .groupBy(F.hour("order_date").alias("hour"))
             .agg(F.count(F.lit(1)).alias("order_count")))
    top = hours.orderBy(F.col("order_count").desc(), F.col("hour").asc()).limit(k)
    label = F.format_string("%02d:00-%02d:00", F.col("hour"), F.col("hour") + 1)
    return top.select(F.col("hour").cast("int").alias("hour"), label.alias("time_range"), "order_count")


def pending_order_count(orders: DataFrame) -> DataFrame:
    """Orders awaiting action and the staff badge label."""
    from brewlytics.functions.numbers import badge
    counted = orders.agg(F.count_if(F.col("status") == "pending").alias("pending_count"))
    return counted.select("pending_count", badge(F.col("pending_count")).alias("badge"))


def sales_report(orders: DataFrame, items: DataFrame, start: str, end: str) -> DataFrame:
    """Orders of any status placed in ``[start, end]`` with amounts and distinct line count.

    Lines are first reduced to the orders in range (a semi join, which also
    lets Spark add a runtime filter to the line scan), then counted per order
    before the join back, so the join sees one row per order.
    """
    in_range = orders.filter(day_range(start, end))
    ids = in_range.select(F.col("id").alias("order_id"))
    counts = (items.join(ids, "order_id", "left_semi")
              .groupBy("order_id").agg(F.count_distinct("id").alias("item_count")))
    return (in_range.join(counts, in_range["id"] == counts["order_id"], "left")
            .select("id", "order_number", "customer_name", "order_date", "status", "total_amount",
                    "discount_amount", "final_amount", "payment_method",
                    F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count")))


def product_report(products: DataFrame, items: DataFrame, orders: DataFrame, start: str, end: str) -> DataFrame:
    """Units sold and line revenue per product over completed orders placed in ``[start, end]``."""
    totals = product_totals(completed_lines(orders, items, order_filter=day_range(start, end)))
    return (with_product(totals, products)
            .select("product_id", "name", "category", "base_price",
                    F.col("total_quantity").alias("total_sold"), "total_revenue"))


STUDENT_RATE = "0.10"


def order_total_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose client-sent amounts disagree with their lines or with the student discount rule.

    Client totals are stored as sent, so this lists every order with lines
    where the total differs from the sum of its distinct line subtotals, the
    discount differs from 10% of the total (students) or 0 (others), or the
    final amount differs from total minus discount. ``issues`` names the
    failed checks in that order.
    """
    lines = (distinct_lines(items).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"), F.sum("subtotal").cast(MONEY_SUM).alias("line_total")))
    joined = orders.join(lines, orders["id"] == lines["order_id"])
    expected = (F.when(F.col("is_student") == F.lit(True),
                       F.round(F.col("total_amount") * F.lit(STUDENT_RATE).cast("decimal(3,2)"), 2))
                .otherwise(F.lit(0)).cast(MONEY_SUM))
    discount = F.coalesce("discount_amount", zero_money())  # the column's default
    checks = [("total", ~F.col("total_amount").eqNullSafe(F.col("line_total"))),
              ("discount", ~discount.eqNullSafe(expected)),
              ("final", ~F.col("final_amount").eqNullSafe(F.col("total_amount") - discount))]
    issues = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return (joined.select(orders["id"], "order_number", "is_student", "total_amount", "line_total", "line_count",
                          "discount_amount", expected.alias("expected_discount"), "final_amount",
                          issues.alias("issues"))
            .filter(F.col("issues") != ""))


def weekday_hour_sales(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per weekday (1 = Sunday) and hour of day, for staffing."""
    return (orders.filter(is_completed() & F.col("order_date").isNotNull())
            .groupBy(F.dayofweek("order_date").alias("weekday"), F.hour("order_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("final_amount").cast(MONEY_SUM).alias("revenue")))
