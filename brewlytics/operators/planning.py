"""What the stock on hand is good for: what to buy, what can still be sold, and how old it is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.operators import ledger


def _whole_parts(amount: str, part: str) -> Column:
    """How often ``part`` fits into ``amount``, both with two decimal places, without rounding."""
    return F.expr(f"CAST({amount} * 100 AS BIGINT) DIV CAST({part} * 100 AS BIGINT)")


def purchase_plan(ingredients: DataFrame, closing: DataFrame, demand: DataFrame, packs: DataFrame) -> DataFrame:
    """Packs to buy and their cost, so that the stock covers the use in ``demand`` once more and stays at its threshold.

    ``demand`` holds what completions of the period used; ``packs`` comes from :func:`costs.stock_packs`, of which the
    latest counts. Packs and cost are null where something is short but has no price, or units that don't convert.
    """
    used = demand.groupBy("ingredient_id").agg(F.sum("demand").alias("used"))
    latest = packs.groupBy("ingredient_id").agg(
        F.max_by(F.struct("pack_price", "pack_size", "stock_size"), F.struct("effective_at", "id")).alias("pack"))
    expected = F.coalesce("used", F.lit(0)).cast(ledger.BALANCE)
    short = F.col("expected_use") + F.coalesce("min_threshold", F.lit(0)) - F.col("closing_quantity")
    plan = (ingredients.select(F.col("id").alias("ingredient_id"), "min_threshold")
            .join(closing, "ingredient_id").join(used, "ingredient_id", "left").join(latest, "ingredient_id", "left")
            .withColumn("expected_use", expected).withColumn("shortage", F.greatest(short, F.lit(0)).cast(ledger.BALANCE))
            .withColumn("_needed", F.col("shortage") * F.col("pack.stock_size")))
    full = F.expr("_needed DIV pack.pack_size")
    rest = (full * F.col("pack.pack_size") < F.col("_needed")).cast("bigint")
    plan = plan.withColumn("packs", F.when(F.col("shortage") == 0, F.lit(0)).otherwise(full + rest).cast("bigint"))
    cost = F.when(F.col("packs") == 0, F.lit(0)).otherwise(F.col("packs") * F.col("pack.pack_price")).cast(ledger.BALANCE)
    return plan.select("ingredient_id", "closing_quantity", "expected_use", "shortage", "packs", cost.alias("cost"))


def sellable_menu(products: DataFrame, recipes: DataFrame, closing: DataFrame) -> DataFrame:
    """Units of each product that the stock allows, were it used for that product alone, and the ingredient that limits it.

    A product without a recipe, or whose recipe names no known ingredient, is not limited.
    """
    needs = recipes.groupBy("product_id", "ingredient_id").agg(F.sum("quantity_needed").alias("need")).filter("need > 0")
    units = F.when(F.col("closing_quantity") <= 0, F.lit(0)).otherwise(_whole_parts("closing_quantity", "need")).cast("bigint")
    least = (needs.join(closing, "ingredient_id").groupBy("product_id")
             .agg(F.min(F.struct(units.alias("units"), "ingredient_id")).alias("least")))
    served = F.coalesce(F.col("is_available"), F.lit(False)) & F.coalesce(F.col("least.units") != 0, F.lit(True))
    return (products.select(F.col("id").alias("product_id"), "is_available").join(least, "product_id", "left")
            .select("product_id", F.col("least.units").alias("units_left"), F.col("least.ingredient_id").alias("limiting_ingredient_id"),
                    served.alias("on_menu")))


def stock_arrivals(ingredients: DataFrame, log: DataFrame) -> DataFrame:
    """``ingredient_id, seq, arrived_at, arrived_quantity``: opening stock, restocks and counts that found more than expected."""
    opening = (ingredients.filter("available_quantity > 0")
               .select(F.col("id").alias("ingredient_id"), F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
                       F.col("available_quantity").cast(ledger.BALANCE).alias("arrived_quantity")))
    # For both types the log's change is what arrived: the restocked amount, or the difference that was counted.
    came = F.col("change_type").isin(ledger.RESTOCK, ledger.ADJUSTMENT) & (F.col("quantity_change") > 0)
    return opening.unionByName(log.filter(came).select("ingredient_id", "seq", F.col("created_at").alias("arrived_at"),
                                                       F.col("quantity_change").alias("arrived_quantity")))


def stock_age(arrivals: DataFrame, closing: DataFrame, today: dt.date) -> DataFrame:
    """What is left of each arrival if the oldest stock is always used first.

    The balance then consists of the latest arrivals. Totals per day tell on which days these lie, so only the arrivals
    of those days are put in order, and an ingredient with a long history costs one row per day.
    """
    day = F.coalesce(F.to_date("arrived_at"), F.lit("0001-01-01").cast("date"))  # the opening stock is older than all others
    arrivals = arrivals.withColumn("_day", day)
    later_days = Window.partitionBy("ingredient_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (arrivals.groupBy("ingredient_id", "_day").agg(F.sum("arrived_quantity").alias("_sum"))
            .withColumn("_after", F.coalesce(F.sum("_sum").over(later_days), F.lit(0)))
            .join(closing, "ingredient_id").filter("_after < closing_quantity"))
    later = Window.partitionBy("ingredient_id", "_day").orderBy(F.desc("arrived_at"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    unused = F.col("closing_quantity") - F.col("_after") - F.coalesce(F.sum("arrived_quantity").over(later), F.lit(0))
    left = F.least(F.greatest(unused, F.lit(0)), F.col("arrived_quantity")).cast(ledger.BALANCE)
    return (arrivals.join(days.drop("_sum"), ["ingredient_id", "_day"]).withColumn("remaining_quantity", left).filter("remaining_quantity > 0")
            .select("ingredient_id", "seq", "arrived_at", "arrived_quantity", "remaining_quantity",
                    F.date_diff(F.lit(today), F.to_date("arrived_at")).alias("age_days")))
