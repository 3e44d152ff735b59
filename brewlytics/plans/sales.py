"""Sales report jobs: read a table folder and run one report.

Each job takes ``(spark, source)``, where ``source`` holds one
``<table>.parquet`` per table, and returns the report DataFrame. The SQL
constants state the same reports for DuckDB over views named like the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import sales
from brewlytics.sources.tables import Tables

REPORT_START = "2025-01-01"
REPORT_END = "2025-06-30"
SUMMARY_AS_OF = "2025-12-24"


def top_products_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return sales.top_products_by_revenue(t.orders, t.items, t.products, k=10)


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return sales.category_performance(t.orders, t.items, t.products)


def payment_distribution(spark: SparkSession, source: str) -> DataFrame:
    return sales.payment_distribution(Tables(spark, source).orders)


def customer_distribution(spark: SparkSession, source: str) -> DataFrame:
    return sales.customer_distribution(Tables(spark, source).orders)


def order_kpis(spark: SparkSession, source: str) -> DataFrame:
    return sales.order_kpis(Tables(spark, source).orders)


def sales_trend(spark: SparkSession, source: str) -> DataFrame:
    return sales.sales_trend(Tables(spark, source).orders, "month")


def daily_summary(spark: SparkSession, source: str) -> DataFrame:
    return sales.daily_summary(Tables(spark, source).orders, SUMMARY_AS_OF)


def peak_hours(spark: SparkSession, source: str) -> DataFrame:
    return sales.peak_hours(Tables(spark, source).orders, k=5)


def pending_order_count(spark: SparkSession, source: str) -> DataFrame:
    return sales.pending_order_count(Tables(spark, source).orders)


def sales_report(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return sales.sales_report(t.orders, t.items, REPORT_START, REPORT_END)


def product_report(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return sales.product_report(t.products, t.items, t.orders, REPORT_START, REPORT_END)


_DISTINCT_COMPLETED_LINES = """
    lines AS (SELECT DISTINCT id, order_id, product_id, quantity, subtotal FROM order_items),
    done_lines AS (SELECT * FROM lines WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 'completed'))"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_DISTINCT_COMPLETED_LINES},
    totals AS (
        SELECT product_id, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
               CAST(sum(subtotal) AS DECIMAL(20,2)) AS total_revenue
        FROM done_lines GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, t.product_id) AS INTEGER) AS position,
       t.product_id, p.name, p.category, t.sales_count, t.total_quantity, t.total_revenue
FROM totals t JOIN products p ON p.id = t.product_id
ORDER BY total_revenue DESC, t.product_id
LIMIT 10
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_DISTINCT_COMPLETED_LINES}
SELECT p.category, count(*) AS sales_count, CAST(sum(l.subtotal) AS DECIMAL(20,2)) AS total_revenue
FROM done_lines l JOIN products p ON p.id = l.product_id
GROUP BY p.category
"""

PAYMENT_DISTRIBUTION_SQL = """
SELECT CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'Not specified' ELSE payment_method END AS method,
       count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders WHERE status = 'completed'
GROUP BY 1
"""

CUSTOMER_DISTRIBUTION_SQL = """
SELECT CASE WHEN is_student THEN 'Student' ELSE 'Visitor' END AS type,
       count(*) AS order_count, CAST(sum(final_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(sum(final_amount) * 1.0 / count(*), 2) AS DECIMAL(20,2)) AS avg_spent
FROM shop_orders WHERE status = 'completed'
GROUP BY 1
"""

ORDER_KPIS_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status = 'approved') AS approved_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE status = 'rejected') AS rejected_orders,
       CAST(coalesce(sum(final_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(round(CAST(sum(final_amount) FILTER (WHERE status = 'completed') AS DECIMAL(38,6))
                 / nullif(count(*) FILTER (WHERE status = 'completed'), 0), 2), 0) AS DECIMAL(20,2))
           AS avg_order_value
FROM shop_orders
"""

SALES_TREND_SQL = """
SELECT period, orders, revenue FROM (
    SELECT strftime(order_date, '%Y-%m-%d') AS period, count(*) AS orders,
           CAST(sum(final_amount) AS DECIMAL(20,2)) AS revenue
    FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY 1 ORDER BY 1 DESC LIMIT 30)
ORDER BY period
"""

DAILY_SUMMARY_SQL = """
SELECT CAST(order_date AS DATE) AS date, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       CAST(coalesce(sum(final_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2)) AS daily_revenue
FROM shop_orders WHERE order_date >= TIMESTAMP '2025-12-17 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
"""

PEAK_HOURS_SQL = """
SELECT CAST(hour(order_date) AS INTEGER) AS hour,
       printf('%02d:00-%02d:00', hour(order_date), hour(order_date) + 1) AS time_range,
       count(*) AS order_count
FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY order_count DESC, hour LIMIT 5
"""

PENDING_ORDER_COUNT_SQL = """
SELECT n AS pending_count, CASE WHEN n = 0 THEN '' WHEN n > 99 THEN '99+' ELSE CAST(n AS VARCHAR) END AS badge
FROM (SELECT count(*) FILTER (WHERE status = 'pending') AS n FROM shop_orders)
"""

SALES_REPORT_SQL = """
WITH counts AS (SELECT order_id, count(DISTINCT id) AS n FROM order_items GROUP BY order_id)
SELECT o.id, o.order_number, o.customer_name, o.order_date, o.status, o.total_amount, o.discount_amount,
       o.final_amount, o.payment_method, CAST(coalesce(c.n, 0) AS BIGINT) AS item_count
FROM shop_orders o LEFT JOIN counts c ON c.order_id = o.id
WHERE CAST(o.order_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

PRODUCT_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT id, order_id, product_id, quantity, subtotal FROM order_items),
    done AS (SELECT id FROM shop_orders WHERE status = 'completed'
             AND CAST(order_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
SELECT p.id AS product_id, p.name, p.category, p.base_price,
       CAST(sum(l.quantity) AS BIGINT) AS total_sold, CAST(sum(l.subtotal) AS DECIMAL(20,2)) AS total_revenue
FROM lines l JOIN done d ON d.id = l.order_id JOIN products p ON p.id = l.product_id
GROUP BY p.id, p.name, p.category, p.base_price
"""
