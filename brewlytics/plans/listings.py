"""Listing jobs: searches, the public menu, recipes and order views.

Parameters are the shop's standard screens: pending orders matching ``O'``,
milk drinks matching ``latte``, ingredients matching ``milk`` and the recipe
of product 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import orders as order_ops
from brewlytics.operators import search
from brewlytics.sources.tables import Tables

ORDER_SEARCH = ("pending", "O'")
PRODUCT_SEARCH = ("milk", "latte")
INGREDIENT_SEARCH = "milk"
RECIPE_PRODUCT = 1


def search_orders(spark: SparkSession, source: str) -> DataFrame:
    return search.search_orders(Tables(spark, source).orders, *ORDER_SEARCH)


def search_products(spark: SparkSession, source: str) -> DataFrame:
    return search.search_products(Tables(spark, source).products, *PRODUCT_SEARCH)


def search_ingredients(spark: SparkSession, source: str) -> DataFrame:
    return search.search_ingredients(Tables(spark, source).ingredients, INGREDIENT_SEARCH)


def public_menu(spark: SparkSession, source: str) -> DataFrame:
    return search.public_menu(Tables(spark, source).products)


def product_recipe(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return search.product_recipe(t.product_ingredients, t.ingredients, RECIPE_PRODUCT)


def recipe_catalog(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return search.recipe_catalog(t.product_ingredients, t.products, t.ingredients)


def orders_with_items(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return order_ops.orders_with_items(t.orders, t.items)


def lookup_orders(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return order_ops.lookup_orders(t.orders, t.order_requests)


def order_receipts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return order_ops.order_receipts(t.orders, t.items)


SEARCH_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_date DESC NULLS LAST, id) AS BIGINT) AS position,
       id, order_number, customer_name, order_date
FROM shop_orders
WHERE status = 'pending'
  AND (coalesce(order_number ILIKE '%O&#039;%', false) OR coalesce(customer_name ILIKE '%O&#039;%', false)
       OR coalesce(customer_email ILIKE '%O&#039;%', false))
"""

SEARCH_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS BIGINT) AS position,
       id, name, category, base_price, is_available
FROM products
WHERE category = 'milk' AND (coalesce(name ILIKE '%latte%', false) OR coalesce(description ILIKE '%latte%', false))
"""

SEARCH_INGREDIENTS_SQL = """
WITH u AS (
    SELECT *, CAST(round(available_quantity * 100) AS HUGEINT) AS a_c, CAST(coalesce(bottles_count, 0) AS HUGEINT) AS b
    FROM ingredients WHERE name ILIKE '%milk%')
SELECT CAST(row_number() OVER (ORDER BY lower(name), id) AS BIGINT) AS position, id, name, unit,
       CAST(CASE WHEN b > 0 THEN
                CASE WHEN 100 * b - a_c >= 0 THEN (2 * (100 * b - a_c) + b) // (2 * b)
                     ELSE -((2 * (a_c - 100 * b) + b) // (2 * b)) END
            ELSE 0 END AS BIGINT) AS usage
FROM u
"""

PRODUCT_RECIPE_SQL = """
SELECT r.id, r.product_id, r.ingredient_id, r.quantity_needed, i.name AS ingredient_name, i.unit
FROM product_ingredients r JOIN ingredients i ON i.id = r.ingredient_id
WHERE r.product_id = 1
"""

RECIPE_CATALOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(p.name), lower(i.name), r.id) AS BIGINT) AS position,
       r.id, r.product_id, p.name AS product_name, r.ingredient_id, i.name AS ingredient_name, i.unit,
       r.quantity_needed
FROM product_ingredients r JOIN products p ON p.id = r.product_id JOIN ingredients i ON i.id = r.ingredient_id
"""

LOOKUP_ORDERS_SQL = """
SELECT k.order_id, o.id IS NOT NULL AS found, o.order_number, o.customer_name, o.status, o.final_amount
FROM (SELECT DISTINCT order_id FROM order_requests) k LEFT JOIN shop_orders o ON o.id = k.order_id
"""

ORDER_RECEIPTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT l.id AS line_id, o.order_number, strftime(o.order_date, '%m/%d/%Y') AS date_text,
       upper(substr(o.status, 1, 1)) || substr(o.status, 2) AS status_text,
       CASE WHEN o.payment_method IS NULL OR o.payment_method = '' THEN 'Cash'
            ELSE upper(substr(o.payment_method, 1, 1)) || substr(o.payment_method, 2) END AS payment_text,
       CASE WHEN o.customer_phone IS NULL OR o.customer_phone = '' THEN 'N/A' ELSE o.customer_phone END AS phone_text,
       '₱' || CAST(o.final_amount AS VARCHAR) AS total_text,
       l.product_name
         || CASE WHEN l.size IS NULL OR l.size = '' THEN '' ELSE ' (' || l.size || ')' END
         || CASE WHEN l.temperature IS NULL OR l.temperature = '' THEN '' ELSE ' - ' || l.temperature END
         AS item_label,
       '₱' || CAST(l.subtotal AS VARCHAR) AS subtotal_text
FROM lines l JOIN shop_orders o ON o.id = l.order_id
"""

ORDERS_WITH_ITEMS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
    nested AS (
        SELECT order_id, list({'id': id, 'product_id': product_id, 'product_name': product_name, 'size': size,
                               'temperature': temperature, 'quantity': quantity, 'unit_price': unit_price,
                               'subtotal': subtotal, 'customizations': customizations} ORDER BY id) AS items
        FROM lines GROUP BY order_id)
SELECT o.id, o.order_number, o.status, CAST(coalesce(len(n.items), 0) AS INTEGER) AS items_count,
       coalesce(n.items, []) AS items
FROM shop_orders o LEFT JOIN nested n ON n.order_id = o.id
"""
