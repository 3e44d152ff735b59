"""Demand jobs: products that sell together, and the units each product will sell per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import demand
from brewlytics.session import materialize
from brewlytics.sources.results import save_results
from brewlytics.sources.tables import Tables

KNOWN_UNTIL = dt.date(2025, 12, 31)
DAYS = 28


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return demand.products_bought_together(t.orders, t.items, t.products)


def forecast_product_demand(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The forecast of the last four weeks known beside what was sold; the forecast of the next four is stored with it."""
    t = Tables(spark, source)
    units = materialize(demand.daily_units(t.orders, t.items), "daily-units")
    tomorrow = KNOWN_UNTIL + dt.timedelta(days=1)
    return save_results("forecast-product-demand", output, demand.checked_forecast(units, t.products, tomorrow - dt.timedelta(days=DAYS), DAYS),
                        forecast=demand.forecast_demand(units, t.products, tomorrow, DAYS))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH has AS (SELECT DISTINCT l.order_id, l.product_id FROM order_items l JOIN shop_orders o ON o.id = l.order_id
             WHERE o.status = 'completed' AND l.product_id IN (SELECT id FROM products)),
    single AS (SELECT product_id, count(*) AS n FROM has GROUP BY 1),
    pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
              FROM has x JOIN has y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a, b, pairs.n, x.n, y.n, pairs.n * CAST((SELECT count(DISTINCT order_id) FROM has) AS DOUBLE) / (x.n * y.n)
FROM pairs JOIN single x ON x.product_id = a JOIN single y ON y.product_id = b"""
