"""Checkout jobs over the browser cart table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import checkout
from brewlytics.sources.results import save_results, stored_table
from brewlytics.sources.tables import Tables


def price_cart_lines(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return checkout.price_cart_lines(t.carts, t.products)


def checkout_totals(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return checkout.checkout_totals(t.carts, t.products)


def checkout_violations(spark: SparkSession, source: str) -> DataFrame:
    return checkout.checkout_violations(Tables(spark, source).carts)


def checkout_carts(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Check out the carts that no earlier run into ``output`` has."""
    t = Tables(spark, source)
    carts, done = t.carts, stored_table(spark, output, "result", adds=True)
    if done is not None:
        carts = carts.join(done.select("cart_id"), "cart_id", "left_anti")
    summary, orders, lines, rejects = checkout.checkout_carts(carts, t.products)
    return save_results("checkout-carts", output, summary, adds=True, shop_orders=orders, order_items=lines, rejects=rejects)


_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"

_PRICED = f"""
    lines AS (
        SELECT c.cart_id, l.line_no, l.product_id, l.quantity, l.add_ons, l.custom_text
        FROM carts c, unnest(c.lines) AS u(l)),
    addons AS (
        SELECT cart_id, line_no, list_filter(list_transform(coalesce(add_ons, []), lambda x: trim(x, {_TRIM})),
                                             lambda x: x IN ('Extra Shot', 'Caramel', 'Vanilla', 'Whipped')) AS known
        FROM lines),
    priced AS (
        SELECT l.cart_id, l.line_no, l.product_id, p.name AS product_name, 'medium' AS size, 'iced' AS temperature,
               CAST(CASE WHEN l.quantity IS NULL OR l.quantity < 1 THEN 1 ELSE l.quantity END AS INTEGER) AS quantity,
               CAST(p.base_price
                    + coalesce((SELECT sum(CASE x WHEN 'Extra Shot' THEN 20 WHEN 'Caramel' THEN 15
                                                  WHEN 'Vanilla' THEN 10 WHEN 'Whipped' THEN 15 END)
                                FROM unnest(a.known) AS t(x)), 0)
                    + CASE WHEN coalesce(trim(l.custom_text, {_TRIM}), '') <> '' THEN 20 ELSE 0 END
                    AS DECIMAL(10,2)) AS unit_price,
               array_to_string(CASE WHEN coalesce(trim(l.custom_text, {_TRIM}), '') <> ''
                                    THEN list_append(a.known, 'Custom: ' || trim(l.custom_text, {_TRIM}))
                                    ELSE a.known END, ', ') AS customizations
        FROM lines l JOIN addons a USING (cart_id, line_no) LEFT JOIN products p ON p.id = l.product_id)"""

PRICE_CART_LINES_SQL = f"""
WITH {_PRICED}
SELECT cart_id, line_no, product_id, product_name, size, temperature, quantity, unit_price,
       CAST(unit_price * quantity AS DECIMAL(12,2)) AS subtotal, customizations
FROM priced
"""

_TOTALS = f"""
    {_PRICED},
    sums AS (SELECT cart_id, sum(unit_price * quantity) AS s FROM priced GROUP BY cart_id),
    totals AS (
        SELECT c.cart_id, CAST(coalesce(len(c.lines), 0) AS INTEGER) AS line_count,
               CAST(coalesce(s.s, 0) AS DECIMAL(12,2)) AS total_amount,
               CAST(CASE WHEN c.is_student THEN round(CAST(coalesce(s.s, 0) AS DECIMAL(12,2)) * 0.10, 2) ELSE 0 END
                    AS DECIMAL(12,2)) AS discount_amount
        FROM carts c LEFT JOIN sums s ON s.cart_id = c.cart_id)"""

CHECKOUT_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT cart_id, line_count, total_amount, discount_amount,
       CAST(total_amount - discount_amount AS DECIMAL(12,2)) AS final_amount
FROM totals
"""

_BLANK = "({c} IS NULL OR trim({c}, " + _TRIM + ") = '')"
_VIOLATION = f"""
    CASE WHEN lines IS NULL OR len(lines) = 0 THEN 'no_lines'
         WHEN NOT coalesce(terms, false) THEN 'terms'
         WHEN {_BLANK.format(c="customer_name")} THEN 'customer_name'
         WHEN {_BLANK.format(c="customer_phone")} THEN 'customer_phone'
         WHEN {_BLANK.format(c="room_number")} THEN 'room_number'
         WHEN payment_method IN ('card', 'online') AND {_BLANK.format(c="payment_proof")} THEN 'payment_proof'
    END"""

CHECKOUT_VIOLATIONS_SQL = f"""
SELECT cart_id, violation FROM (SELECT cart_id, {_VIOLATION} AS violation FROM carts) WHERE violation IS NOT NULL
"""

CHECKOUT_CARTS_SQL = f"""
WITH {_TOTALS},
    v AS (SELECT cart_id, {_VIOLATION} AS violation FROM carts)
SELECT t.cart_id, v.violation IS NULL AS accepted, v.violation, t.line_count, t.total_amount, t.discount_amount,
       CAST(t.total_amount - t.discount_amount AS DECIMAL(12,2)) AS final_amount
FROM totals t JOIN v USING (cart_id)
"""
