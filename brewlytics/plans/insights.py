"""Operational reports built on the core jobs: amount audit, stock cover and staffing grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import ledger, recipes, sales
from brewlytics.plans.stock_ledger import completion_demand
from brewlytics.sources.tables import Tables

COVER_WINDOW_DAYS = 28


def order_total_audit(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return sales.order_total_audit(t.orders, t.items)


def weekday_hour_sales(spark: SparkSession, source: str) -> DataFrame:
    return sales.weekday_hour_sales(Tables(spark, source).orders)


def stock_cover(spark: SparkSession, source: str) -> DataFrame:
    """Cover of each ingredient's ledger closing balance at its last four weeks of completion demand."""
    t = Tables(spark, source)
    _, closing, _ = ledger.stock_ledger(t.ingredients, t.stock_movements)
    return recipes.stock_cover(closing, completion_demand(t), t.ingredients, COVER_WINDOW_DAYS)


ORDER_TOTAL_AUDIT_SQL = """
WITH lines AS (SELECT order_id, count(*) AS line_count, CAST(sum(subtotal) AS DECIMAL(20,2)) AS line_total
               FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
    j AS (SELECT o.*, l.line_count, l.line_total,
                 CAST(CASE WHEN o.is_student THEN round(o.total_amount * 0.10, 2) ELSE 0 END AS DECIMAL(20,2))
                     AS expected_discount
          FROM shop_orders o JOIN lines l ON l.order_id = o.id),
    f AS (SELECT *, concat_ws(',',
                CASE WHEN total_amount IS DISTINCT FROM line_total THEN 'total' END,
                CASE WHEN coalesce(discount_amount, 0) IS DISTINCT FROM expected_discount THEN 'discount' END,
                CASE WHEN final_amount IS DISTINCT FROM total_amount - coalesce(discount_amount, 0) THEN 'final' END) AS issues
          FROM j)
SELECT id, order_number, is_student, total_amount, line_total, line_count, discount_amount, expected_discount,
       final_amount, issues
FROM f WHERE issues <> ''
"""

WEEKDAY_HOUR_SALES_SQL = """
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(20,2)) AS revenue
FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY 1, 2
"""
