"""Ingredient prices in stock units, the value of the stock, and what each sale cost to make.

Suppliers sell packs in units of their own. A price converts to the stock unit when both units have one base unit.
Prices, packs and conversions of zero or less are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.numbers import MONEY_SUM
from brewlytics.functions.periods import in_force, with_periods
from brewlytics.operators.sales import distinct_lines, is_completed


def _unit(col: str):
    return F.upper(F.trim(F.col(col)))


def stock_packs(costs: DataFrame, ingredients: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each price with ``pack_size`` and ``stock_size``, the base units in a pack and in one stock unit.

    Both sizes are exact decimals, and null where the two units have no common base.
    """
    known = (conversions.filter("factor > 0").groupBy(_unit("unit").alias("_unit"))
             .agg(F.min_by(F.struct("base_unit", "factor"), "id").alias("_is")))
    stock = ingredients.select(F.col("id").alias("ingredient_id"), _unit("unit").alias("_unit"))
    stock = stock.join(known, "_unit", "left").select("ingredient_id", F.col("_is").alias("_stock"))
    packs = costs.filter("pack_quantity > 0 AND pack_price > 0").withColumn("_unit", _unit("pack_unit"))
    packs = packs.join(known, "_unit", "left").join(stock, "ingredient_id")
    alike = F.col("_is.base_unit") == F.col("_stock.base_unit")
    return packs.select("ingredient_id", "effective_at", "id", "pack_price",
                        F.when(alike, F.col("pack_quantity") * F.col("_is.factor")).alias("pack_size"),
                        F.when(alike, F.col("_stock.factor")).alias("stock_size"))


def unit_costs(costs: DataFrame, ingredients: DataFrame, conversions: DataFrame) -> DataFrame:
    """``ingredient_id, effective_at, id, unit_cost``: each price per stock unit, null where units don't convert."""
    cost = F.col("pack_price").cast("double") * F.col("stock_size").cast("double") / F.col("pack_size").cast("double")
    return stock_packs(costs, ingredients, conversions).select("ingredient_id", "effective_at", "id", cost.alias("unit_cost"))


def stock_valuation(ingredients: DataFrame, closing: DataFrame, prices: DataFrame) -> DataFrame:
    """Each ingredient's closing balance at its latest price (``prices`` from :func:`unit_costs`)."""
    latest = prices.groupBy("ingredient_id").agg(F.max_by(F.struct("unit_cost"), F.struct("effective_at", "id")).alias("_last"))
    return (ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit")
            .join(closing, "ingredient_id").join(latest, "ingredient_id", "left")
            .select("ingredient_id", "name", "unit", "closing_quantity", F.col("_last.unit_cost").alias("unit_cost"),
                    (F.col("closing_quantity").cast("double") * F.col("_last.unit_cost")).alias("stock_value")))


def product_margins(orders: DataFrame, items: DataFrame, products: DataFrame, recipes: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly revenue, ingredient cost and margin per product, with each sale at the prices of its moment.

    Sales are the lines of completed orders with a date. A line with an ingredient that has no price then is incomplete, and
    its cost leaves that ingredient out; without a recipe it costs nothing.
    """
    dated = orders.filter(is_completed() & F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), "order_date")
    lines = (distinct_lines(items).join(dated, "order_id").join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
             .select(F.col("id").alias("line_id"), "product_id", "name", "order_date", "quantity", "subtotal"))
    used = lines.join(recipes.select("product_id", "ingredient_id", "quantity_needed"), "product_id")
    periods = with_periods(prices, ["ingredient_id"], "effective_at", ["id"]).drop("id", "effective_at")
    priced = in_force(used, periods, "ingredient_id", "order_date", "left", times=dated)
    cost = F.col("quantity") * F.col("quantity_needed").cast("double") * F.col("unit_cost")
    per_line = priced.groupBy("line_id", "product_id", "order_date").agg(F.sum(cost).alias("cost"), F.bool_or(F.col("unit_cost").isNull()).alias("incomplete"))
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    costs = per_line.groupBy("product_id", month).agg(F.sum("cost").alias("cost"), F.count_if("incomplete").alias("incomplete_lines"))
    sales = (lines.groupBy("product_id", month, "name")
             .agg(F.sum("quantity").cast("bigint").alias("units_sold"), F.sum("subtotal").cast(MONEY_SUM).alias("revenue")))
    cost = F.coalesce("cost", F.lit(0.0))
    return (sales.join(costs, ["product_id", "month"], "left")
            .select("product_id", "month", "name", "units_sold", "revenue", cost.alias("ingredient_cost"),
                    (F.col("revenue").cast("double") - cost).alias("margin"), F.coalesce("incomplete_lines", F.lit(0)).cast("bigint").alias("incomplete_lines")))
