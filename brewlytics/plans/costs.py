"""Cost jobs: what the stock is worth, and what each product earns after its ingredients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import costs, ledger
from brewlytics.plans.stock_ledger import STOCK_LEDGER_SQL
from brewlytics.session import materialize
from brewlytics.sources.tables import Tables


def _prices(t: Tables) -> DataFrame:
    return materialize(costs.unit_costs(t.ingredient_costs, t.ingredients, t.unit_conversions), "unit-costs")


def stock_valuation(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    _, closing, _ = ledger.stock_ledger(t.ingredients, t.stock_movements)
    return costs.stock_valuation(t.ingredients, closing, _prices(t))


def product_margins(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return costs.product_margins(t.orders, t.items, t.products, t.product_ingredients, _prices(t))


_PRICES = """
    known AS (SELECT upper(trim(unit)) AS unit, arg_min(base_unit, id) AS base_unit, CAST(arg_min(factor, id) AS DOUBLE) AS factor
              FROM unit_conversions WHERE factor > 0 GROUP BY 1),
    prices AS (SELECT c.ingredient_id, c.effective_at, c.id,
                      CASE WHEN s.base_unit = p.base_unit
                           THEN CAST(c.pack_price AS DOUBLE) * s.factor / (CAST(c.pack_quantity AS DOUBLE) * p.factor) END AS unit_cost
               FROM ingredient_costs c JOIN ingredients i ON i.id = c.ingredient_id
               LEFT JOIN known s ON s.unit = upper(trim(i.unit)) LEFT JOIN known p ON p.unit = upper(trim(c.pack_unit))
               WHERE c.pack_quantity > 0 AND c.pack_price > 0)"""

STOCK_VALUATION_SQL = STOCK_LEDGER_SQL.removesuffix("SELECT * FROM rows") + f""",
    closing AS (SELECT ingredient_id, arg_max(new_quantity, (created_at, seq)) AS q FROM rows GROUP BY 1),
    {_PRICES},
    latest AS (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY ingredient_id ORDER BY effective_at DESC, id DESC) = 1)
SELECT i.id, i.name, i.unit, CAST(coalesce(c.q, i.available_quantity) AS DECIMAL(20,2)) AS closing_quantity, l.unit_cost,
       CAST(coalesce(c.q, i.available_quantity) AS DOUBLE) * l.unit_cost AS stock_value
FROM ingredients i LEFT JOIN closing c ON c.ingredient_id = i.id LEFT JOIN latest l ON l.ingredient_id = i.id"""

# Each ingredient of each line looks up its price by itself. Sums of doubles are compared after rounding.
PRODUCT_MARGINS_SQL = f"""
WITH {_PRICES},
    lines AS (SELECT l.id, l.product_id, p.name, o.order_date, l.quantity, l.subtotal
              FROM (SELECT DISTINCT id, order_id, product_id, quantity, subtotal FROM order_items) l
              JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
              WHERE o.status = 'completed' AND o.order_date IS NOT NULL),
    used AS (SELECT l.id, l.quantity * r.quantity_needed AS amount,
                    (SELECT arg_max(struct_pack(c := c.unit_cost), (c.effective_at, c.id)) FROM prices c
                     WHERE c.ingredient_id = r.ingredient_id AND c.effective_at <= l.order_date).c AS unit_cost
             FROM lines l JOIN product_ingredients r ON r.product_id = l.product_id),
    cost AS (SELECT id, sum(CAST(amount AS DOUBLE) * unit_cost) AS cost, bool_or(unit_cost IS NULL) AS incomplete FROM used GROUP BY 1)
SELECT l.product_id, strftime(l.order_date, '%Y-%m') AS month, any_value(l.name) AS name, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(sum(l.subtotal) AS DECIMAL(20,2)) AS revenue, coalesce(sum(c.cost), 0) AS ingredient_cost,
       CAST(sum(l.subtotal) AS DOUBLE) - coalesce(sum(c.cost), 0) AS margin, count(*) FILTER (c.incomplete) AS incomplete_lines
FROM lines l LEFT JOIN cost c ON c.id = l.id GROUP BY 1, 2"""
