"""Planning jobs on the balances that the stock ledger leaves: purchases, the menu that can be served, and stock age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators import costs, ledger, planning
from brewlytics.plans.costs import _PRICES
from brewlytics.plans.stock_ledger import STOCK_LEDGER_SQL, _demand_sql, completion_demand
from brewlytics.session import materialize
from brewlytics.sources.tables import Tables

TODAY = dt.date(2025, 12, 31)
USE_DAYS = 28


def _closing(t: Tables) -> DataFrame:
    return ledger.stock_ledger(t.ingredients, t.stock_movements)[1]


def purchase_plan(spark: SparkSession, source: str, today: dt.date = TODAY) -> DataFrame:
    """What to buy to last as many days more as the last ``USE_DAYS`` up to ``today``."""
    t = Tables(spark, source)
    end = today + dt.timedelta(days=1)
    recent = (F.col("ts") >= F.lit(end - dt.timedelta(days=USE_DAYS))) & (F.col("ts") < F.lit(end))
    packs = costs.stock_packs(t.ingredient_costs, t.ingredients, t.unit_conversions)
    return planning.purchase_plan(t.ingredients, _closing(t), completion_demand(t).filter(recent), packs)


def sellable_menu(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return planning.sellable_menu(t.products, t.product_ingredients, _closing(t))


def stock_age(spark: SparkSession, source: str, today: dt.date = TODAY) -> DataFrame:
    t = Tables(spark, source)
    log = materialize(ledger.stock_ledger(t.ingredients, t.stock_movements)[0]
                      .select("seq", "ingredient_id", "change_type", "quantity_change", "new_quantity", "created_at"), "stock-log")
    closing = ledger.closing_from_log(log, t.ingredients, ["created_at", "seq"])
    return planning.stock_age(planning.stock_arrivals(t.ingredients, log), closing, today)


_CLOSING = STOCK_LEDGER_SQL.removesuffix("SELECT * FROM rows") + """,
    last AS (SELECT ingredient_id, arg_max(new_quantity, (created_at, seq)) AS q FROM rows GROUP BY 1),
    closing AS (SELECT i.id AS ingredient_id, CAST(coalesce(l.q, i.available_quantity) AS DECIMAL(20,2)) AS q, i.min_threshold, i.unit
                FROM ingredients i LEFT JOIN last l ON l.ingredient_id = i.id)"""

# Quantities are whole numbers of a ten-thousandth base unit here, so that packs are counted exactly.
PURCHASE_PLAN_SQL = f"""{_CLOSING}, {_PRICES}, {_demand_sql()},
    used AS (SELECT ingredient_id, sum(demand) AS n FROM demand
             WHERE CAST(ts AS DATE) BETWEEN DATE '2025-12-04' AND DATE '2025-12-31' GROUP BY 1),
    latest AS (SELECT * FROM ingredient_costs WHERE pack_quantity > 0 AND pack_price > 0
               QUALIFY row_number() OVER (PARTITION BY ingredient_id ORDER BY effective_at DESC, id DESC) = 1),
    short AS (SELECT c.*, coalesce(u.n, 0) AS used, greatest(coalesce(u.n, 0) + coalesce(c.min_threshold, 0) - c.q, 0) AS shortage
              FROM closing c LEFT JOIN used u ON u.ingredient_id = c.ingredient_id),
    sized AS (SELECT s.*, l.pack_price, CAST(s.shortage * 100 AS HUGEINT) * CAST(k.factor * 100 AS HUGEINT) AS need,
                     CASE WHEN k.base_unit = p.base_unit THEN CAST(l.pack_quantity * 100 AS HUGEINT) * CAST(p.factor * 100 AS HUGEINT) END AS pack
              FROM short s LEFT JOIN latest l ON l.ingredient_id = s.ingredient_id
              LEFT JOIN known k ON k.unit = upper(trim(s.unit)) LEFT JOIN known p ON p.unit = upper(trim(l.pack_unit))),
    plan AS (SELECT *, CASE WHEN shortage = 0 THEN 0 ELSE CAST((need + pack - 1) // pack AS BIGINT) END AS packs FROM sized)
SELECT ingredient_id, q, CAST(used AS DECIMAL(20,2)), CAST(shortage AS DECIMAL(20,2)), packs,
       CASE WHEN packs = 0 THEN 0 ELSE CAST(packs * pack_price AS DECIMAL(20,2)) END FROM plan"""

SELLABLE_MENU_SQL = f"""{_CLOSING},
    needs AS (SELECT product_id, ingredient_id, sum(quantity_needed) AS need FROM product_ingredients GROUP BY 1, 2 HAVING need > 0),
    allowed AS (SELECT n.product_id, n.ingredient_id,
                       CASE WHEN c.q <= 0 THEN 0 ELSE CAST(c.q * 100 AS BIGINT) // CAST(n.need * 100 AS BIGINT) END AS units
                FROM needs n JOIN closing c ON c.ingredient_id = n.ingredient_id
                QUALIFY row_number() OVER (PARTITION BY n.product_id ORDER BY units, n.ingredient_id) = 1)
SELECT p.id, a.units, a.ingredient_id, coalesce(p.is_available, false) AND coalesce(a.units, 1) <> 0
FROM products p LEFT JOIN allowed a ON a.product_id = p.id"""

STOCK_AGE_SQL = f"""{_CLOSING},
    arrivals AS (SELECT id AS ingredient_id, 0 AS seq, CAST(NULL AS TIMESTAMP) AS ts, available_quantity AS n FROM ingredients WHERE available_quantity > 0
                 UNION ALL
                 SELECT ingredient_id, seq, created_at, CASE change_type WHEN 'restock' THEN quantity_change ELSE new_quantity - previous_quantity END
                 FROM rows WHERE change_type = 'restock' OR (change_type = 'adjustment' AND new_quantity > previous_quantity)),
    aged AS (SELECT a.*, c.q - coalesce(sum(a.n) OVER (PARTITION BY a.ingredient_id ORDER BY a.ts DESC NULLS LAST, a.seq DESC
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS unused
             FROM arrivals a JOIN closing c ON c.ingredient_id = a.ingredient_id)
SELECT ingredient_id, seq, ts, CAST(n AS DECIMAL(20,2)), CAST(least(unused, n) AS DECIMAL(20,2)),
       CAST(date_diff('day', CAST(ts AS DATE), DATE '2025-12-31') AS INTEGER) FROM aged WHERE unused > 0"""
