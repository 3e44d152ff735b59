"""Data-quality jobs: typed loading, rule checks, email labels and text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import constraints, orders
from brewlytics.sources import tables as table_io
from brewlytics.sources.tables import Tables

CART_TEXT_COLUMNS = ["customer_name", "customer_phone", "room_number", "payment_proof"]


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Rows read and null cells given a default, per stored table."""
    return table_io.load_report(spark, source)


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return constraints.check_constraints({
        "products": t.products, "ingredients": t.ingredients, "product_ingredients": t.product_ingredients,
        "shop_orders": t.orders, "order_items": t.items})


def audit_emails(spark: SparkSession, source: str) -> DataFrame:
    return orders.audit_emails(Tables(spark, source).orders)


def clean_text_columns(spark: SparkSession, source: str) -> DataFrame:
    carts = Tables(spark, source).carts.select("cart_id", *CART_TEXT_COLUMNS)
    return orders.clean_text_columns(carts, CART_TEXT_COLUMNS)


LOAD_TABLES_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE is_available IS NULL) AS defaulted_cells
FROM products
UNION ALL
SELECT 'ingredients', count(*), count(*) FILTER (WHERE bottles_count IS NULL) + count(*) FILTER (WHERE bottle_capacity IS NULL)
       + count(*) FILTER (WHERE min_threshold IS NULL) FROM ingredients
UNION ALL
SELECT 'product_ingredients', count(*), 0 FROM product_ingredients
UNION ALL
SELECT 'shop_orders', count(*), count(*) FILTER (WHERE status IS NULL) + count(*) FILTER (WHERE payment_status IS NULL)
       + count(*) FILTER (WHERE is_student IS NULL) + count(*) FILTER (WHERE discount_amount IS NULL) FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), 0 FROM order_items
"""

CLEAN_TEXT_COLUMNS_SQL = """
SELECT cart_id,
""" + ",\n".join(
    f"""    replace(replace(replace(replace(replace(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)),
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;') AS {c}"""
    for c in CART_TEXT_COLUMNS) + """
FROM carts
"""


def _count(table, rule, column, predicate):
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {predicate}) AS BIGINT) AS violations FROM {table}")


def _repeated(table, column, cols):
    return (f"SELECT '{table}', 'primary_key' , '{column}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
            f"(SELECT count(*) AS n FROM {table} GROUP BY {cols} HAVING count(*) > 1)")


def _check_constraints_sql() -> str:
    parts = []
    for table, cols in constraints.NOT_NULL.items():
        parts += [_count(table, "not_null", c, f"{c} IS NULL") for c in cols]
    for table, enums in constraints.ENUMS.items():
        for c, allowed in enums.items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(_count(table, "enum", c, f"{c} IS NOT NULL AND {c} NOT IN ({values})"))
    for table, lengths in constraints.LENGTHS.items():
        parts += [_count(table, "length", c, f"length({c}) > {n}") for c, n in lengths.items()]
    for table in constraints.TABLES:
        parts.append(_repeated(table, "id", "id"))
    parts.append(_repeated("shop_orders", "order_number", "order_number").replace("'primary_key'", "'unique'")
                 .replace("FROM shop_orders", "FROM shop_orders WHERE order_number IS NOT NULL"))
    parts.append(_repeated("product_ingredients", "product_id,ingredient_id", "product_id, ingredient_id")
                 .replace("'primary_key'", "'unique'"))
    parts.append("SELECT 'order_items', 'foreign_key', 'order_id', CAST(count(*) AS BIGINT) FROM order_items "
                 "WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)")
    parts.append("SELECT 'product_ingredients', 'foreign_key', 'product_id', CAST(count(*) AS BIGINT) "
                 "FROM product_ingredients WHERE product_id IS NOT NULL "
                 "AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)")
    parts.append("SELECT 'product_ingredients', 'foreign_key', 'ingredient_id', CAST(count(*) AS BIGINT) "
                 "FROM product_ingredients WHERE ingredient_id IS NOT NULL "
                 "AND ingredient_id NOT IN (SELECT id FROM ingredients WHERE id IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()

AUDIT_EMAILS_SQL = r"""
SELECT id,
       CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'missing'
            WHEN length(split_part(customer_email, '@', 1)) BETWEEN 1 AND 64
                 AND regexp_full_match(customer_email,
                     '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+[A-Za-z]{2,63}')
                 THEN 'valid'
            ELSE 'invalid' END AS email_status
FROM shop_orders
"""
