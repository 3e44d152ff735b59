"""Bill-of-materials expansion: completed lines through recipes to ingredient demand.

One level of recipes, no sub-recipes. Products without a recipe, add-ons and
sizes consume nothing. The recipe join is on ``product_id``; a best-selling
product makes that key hot, which adaptive execution handles by broadcasting
the recipe table when it is small and by splitting skewed partitions of a
shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.numbers import MONEY_SUM
from brewlytics.operators.sales import distinct_lines


def ingredient_demand(events: DataFrame, items: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per (completion event, line, recipe ingredient) with ``demand = quantity_needed x quantity``.

    ``events`` has ``seq, order_id, ts``. ``ts`` is kept for ordering the
    deductions and for daily totals.
    """
    lines = (distinct_lines(items)
             .select("order_id", F.col("id").alias("line_id"), "product_id", "product_name", "quantity"))
    per_line = events.select("seq", "order_id", "ts").join(lines, "order_id")
    recipe = recipes.select("product_id", "ingredient_id", "quantity_needed")
    return (per_line.join(recipe, "product_id")
            .select("seq", "ts", "order_id", "line_id", "product_id", "product_name", "ingredient_id",
                    (F.col("quantity_needed") * F.col("quantity")).cast(MONEY_SUM).alias("demand")))


def daily_ingredient_usage(demand: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Demand per ingredient and completion day, with the number of completions behind it."""
    names = ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit")
    daily = (demand.groupBy("ingredient_id", F.to_date("ts").alias("day"))
             .agg(F.sum("demand").cast(MONEY_SUM).alias("demand"),
                  F.count_distinct("seq").alias("completions")))
    return daily.join(names, "ingredient_id").select("ingredient_id", "day", "name", "unit", "demand",
                                                     "completions")


def stock_cover(closing: DataFrame, demand: DataFrame, ingredients: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock left per ingredient at its recent completion demand.

    The window is the last ``window_days`` calendar days up to the latest
    completion day in ``demand``; average daily demand is the window's total
    divided by ``window_days``, and cover is the closing balance divided by it
    (null when there was no demand).
    """
    days = demand.select(F.to_date("ts").alias("day"), "ingredient_id", "demand")
    last = days.agg(F.max("day").alias("_last"))
    recent = (days.join(last, F.col("day") > F.date_sub(F.col("_last"), window_days), "left_semi")
              .groupBy("ingredient_id").agg(F.sum("demand").alias("_window")))
    names = ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit")
    avg = F.coalesce(F.col("_window"), F.lit(0)) / F.lit(window_days)
    return (names.join(closing, "ingredient_id").join(recent, "ingredient_id", "left")
            .select("ingredient_id", "name", "unit", "closing_quantity",
                    F.round(avg, 2).cast(MONEY_SUM).alias("avg_daily_demand"),
                    F.round(F.try_divide(F.col("closing_quantity"), avg), 1).cast("decimal(20,1)").alias("days_of_cover")))
