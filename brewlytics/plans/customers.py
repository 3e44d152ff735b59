"""Customer jobs: revenue of returning customers, and how many of each month's new customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import customers
from brewlytics.sources.tables import Tables


def _orders(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return customers.customer_orders(t.orders, t.order_customers)


def repeat_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.repeat_customers(_orders(spark, source))


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_retention(_orders(spark, source))


def link_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.link_customers(Tables(spark, source).orders)


_ORDERS = """
    placed AS (SELECT o.id, o.order_date, o.final_amount, nullif(c.customer_id, 0) AS customer_id
               FROM shop_orders o LEFT JOIN order_customers c ON c.order_id = o.id WHERE o.status = 'completed')"""

REPEAT_CUSTOMERS_SQL = f"""
WITH {_ORDERS},
    kinds AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'unknown'
                             WHEN row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, id) = 1 THEN 'new'
                             ELSE 'returning' END AS kind FROM placed),
    periods AS (SELECT 'all' AS month, * FROM kinds
                UNION ALL SELECT strftime(order_date, '%Y-%m'), * FROM kinds WHERE order_date IS NOT NULL),
    sums AS (SELECT month, coalesce(sum(final_amount), 0) AS total, coalesce(sum(final_amount) FILTER (kind = 'new'), 0) AS fresh,
                    coalesce(sum(final_amount) FILTER (kind = 'returning'), 0) AS returning_,
                    coalesce(sum(final_amount) FILTER (kind = 'unknown'), 0) AS unknown,
                    count(DISTINCT customer_id) FILTER (kind = 'returning') AS customers
             FROM periods GROUP BY 1)
SELECT month, total, fresh, returning_, unknown, customers, CAST(returning_ AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) FROM sums"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_ORDERS},
    months AS (SELECT customer_id, date_trunc('month', order_date) AS month FROM placed
               WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1),
    sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m'), CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since, any_value(s.n),
       count(DISTINCT m.customer_id), count(DISTINCT m.customer_id) / any_value(s.n)
FROM months m JOIN firsts f ON f.customer_id = m.customer_id JOIN sizes s ON s.cohort = f.cohort GROUP BY f.cohort, 2"""
