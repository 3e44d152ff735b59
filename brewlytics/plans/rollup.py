"""Product rollup jobs: the daily rollup built from completions and its reports.

The rollup is built from orders stored as completed plus the completion
events of the staff status changes; the reports read it for the first half
of 2025.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import lifecycle, rollup
from brewlytics.operators.sales import distinct_lines
from brewlytics.sources.results import save_results, stored_table
from brewlytics.sources.tables import Tables

RANGE = ("2025-01-01", "2025-06-30")


def build_rollup(t: Tables) -> DataFrame:
    events = lifecycle.completion_events(t.orders, t.order_requests)
    stats, _ = rollup.merge_product_stats(None, t.orders, t.items, t.products, events)
    return stats


def merge_product_stats(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Add what is new since the last run into ``output`` to the rollup stored there, and keep a record of it."""
    t = Tables(spark, source)
    fresh, weights = rollup.new_contributions(t.orders, t.order_requests, stored_table(spark, output, "applied", adds=True))
    delta, rejects = rollup.rollup_delta(distinct_lines(t.items).join(weights, "order_id"), t.products)
    stats = rollup.merge_rollup(stored_table(spark, output, "result"), delta)
    return save_results("merge-product-stats", output, stats, grown={"applied": fresh, "rejects": rejects})


def product_stats_daily(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return rollup.product_stats_daily(build_rollup(t), t.products, *RANGE)


def product_stats_monthly(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return rollup.product_stats_monthly(build_rollup(t), t.products, *RANGE)


def product_stats_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return rollup.product_stats_summary(build_rollup(t), t.products, *RANGE)


def top_products_by_quantity(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return rollup.top_products_by_quantity(build_rollup(t), t.products, *RANGE, limit=10)


def _rollup_sql() -> str:
    from brewlytics.plans.lifecycle import _SEQUENCED_CHANGES
    return f"""
    {_SEQUENCED_CHANGES},
    events AS (SELECT seq, order_id FROM seqd WHERE status = 'completed' AND previous_status IS DISTINCT FROM 'completed'),
    weights AS (
        SELECT order_id, sum(w) AS w FROM (
            SELECT id AS order_id, 1 AS w FROM shop_orders WHERE status = 'completed'
            UNION ALL SELECT order_id, 1 FROM events) GROUP BY order_id),
    lines AS (SELECT DISTINCT id, order_id, product_id, quantity, subtotal FROM order_items),
    stats AS (
        SELECT l.product_id, CAST(o.order_date AS DATE) AS order_date, CAST(sum(w.w) AS BIGINT) AS order_count,
               CAST(sum(w.w * l.quantity) AS BIGINT) AS total_quantity,
               CAST(sum(w.w * l.subtotal) AS DECIMAL(20,2)) AS total_revenue
        FROM lines l JOIN weights w ON w.order_id = l.order_id JOIN shop_orders o ON o.id = l.order_id
        WHERE l.product_id IN (SELECT id FROM products)
        GROUP BY 1, 2)"""


MERGE_PRODUCT_STATS_SQL = f"WITH {_rollup_sql()}\nSELECT * FROM stats"

PRODUCT_STATS_DAILY_SQL = f"""
WITH {_rollup_sql()}
SELECT s.product_id, s.order_date, p.name AS product_name, p.category, s.order_count, s.total_quantity, s.total_revenue
FROM stats s JOIN products p ON p.id = s.product_id
WHERE s.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

PRODUCT_STATS_MONTHLY_SQL = f"""
WITH {_rollup_sql()}
SELECT strftime(s.order_date, '%Y-%m') AS month, s.product_id, p.name AS product_name, p.category,
       CAST(sum(order_count) AS BIGINT) AS total_orders, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM stats s JOIN products p ON p.id = s.product_id
WHERE s.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY 1, 2, 3, 4
"""

_SUMMARY = f"""
WITH {_rollup_sql()},
    summary AS (
        SELECT p.id AS product_id, p.name AS product_name, p.category,
               CAST(coalesce(sum(s.order_count), 0) AS BIGINT) AS total_orders,
               CAST(coalesce(sum(s.total_quantity), 0) AS BIGINT) AS total_quantity,
               CAST(coalesce(sum(s.total_revenue), 0) AS DECIMAL(20,2)) AS total_revenue
        FROM products p LEFT JOIN stats s ON s.product_id = p.id
             AND s.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
        GROUP BY 1, 2, 3)"""

PRODUCT_STATS_SUMMARY_SQL = _SUMMARY + "\nSELECT * FROM summary"

TOP_PRODUCTS_BY_QUANTITY_SQL = _SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INTEGER) AS position, *
FROM summary WHERE total_orders > 0 ORDER BY total_quantity DESC, product_id LIMIT 10
"""
