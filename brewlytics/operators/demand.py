"""What sells together, and what will sell: pair counts of products in orders, and a daily forecast per product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.operators.sales import completed_lines, distinct_lines, is_completed

LEVEL_WEEKS = [4, 8, 13, 26, 52]  # spans whose mean may stand for a product's present level
WEEKDAY_WEEKS = 26


def products_bought_together(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products in completed orders, with ``lift``: how much more often they meet than by chance.

    An order has a product once, however many lines or units. Pairs are made within an order and counted before the shuffle.
    """
    known = products.select(F.col("id").alias("product_id"))
    baskets = (completed_lines(orders, items).join(known, "product_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("ids")))
    single = baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    pair = F.flatten(F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = baskets.filter(F.size("ids") > 1).select(F.explode(pair).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("orders_together"))
    side = lambda name: single.select(F.col("product").alias(name), F.col("orders").alias(f"orders_{name}"))
    total = baskets.agg(F.count("*").alias("n"))
    lift = F.col("orders_together") * F.col("n").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").crossJoin(F.broadcast(total))  # one row
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def daily_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``product_id, day, units`` of completed orders with a date."""
    days = orders.filter(is_completed() & F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), F.to_date("order_date").alias("day"))
    return distinct_lines(items).join(days, "order_id").groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))


def _calendar(products: DataFrame, start: dt.date, days: int) -> DataFrame:
    last = start + dt.timedelta(days=days - 1)
    return products.select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))


def _levels(units: DataFrame, start: dt.date) -> DataFrame:
    """Each product's mean daily units over the spans of ``LEVEL_WEEKS`` before ``start``."""
    since = lambda weeks: F.lit(start - dt.timedelta(weeks=weeks))
    means = [(F.sum(F.when(F.col("day") >= since(w), F.col("units"))) / (7 * w)).alias(f"level_{w}") for w in LEVEL_WEEKS]
    return units.filter(F.col("day") < F.lit(start)).groupBy("product_id").agg(*means)


def _weekdays(units: DataFrame, start: dt.date) -> DataFrame:
    """How the units of each weekday compare with an even share, over all products."""
    recent = units.filter((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - dt.timedelta(weeks=WEEKDAY_WEEKS))))
    sums = recent.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("units"))
    total = recent.agg(F.sum("units").alias("total"))
    return sums.crossJoin(F.broadcast(total)).select("weekday", F.try_divide(7.0 * F.col("units"), F.col("total")).alias("factor"))


def _expected(units: DataFrame, products: DataFrame, start: dt.date, days: int) -> DataFrame:
    """``product_id, day`` and what each span of ``LEVEL_WEEKS`` lets expect."""
    weekdays = F.broadcast(_weekdays(units, start))  # seven rows
    grid = _calendar(products, start, days).withColumn("weekday", F.weekday("day"))
    grid = grid.join(_levels(units, start), "product_id", "left").join(weekdays, "weekday", "left")
    sums = [F.greatest(F.coalesce(F.col(f"level_{w}") * F.col("factor"), F.lit(0.0)), F.lit(0.0)).alias(f"level_{w}") for w in LEVEL_WEEKS]
    return grid.select("product_id", "day", *sums)


def best_span(units: DataFrame, products: DataFrame, start: dt.date, days: int) -> int:
    """The span whose forecast of the ``days`` before ``start`` has the least squared error."""
    earlier = start - dt.timedelta(days=days)
    tried = _expected(units, products, earlier, days).join(units.filter(F.col("day") < F.lit(start)), ["product_id", "day"], "left")
    errors = tried.agg(*[F.sum(F.pow(F.col(f"level_{w}") - F.coalesce("units", F.lit(0)), 2)).alias(str(w)) for w in LEVEL_WEEKS]).first()
    return min(LEVEL_WEEKS, key=lambda w: (errors[str(w)] or 0.0, w))


def forecast_demand(units: DataFrame, products: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """``product_id, day, forecast`` for each product and the ``days`` from ``start`` on, learned from earlier days only.

    A product's present level is its mean over a recent span, times the weekday's share over all products. Of several
    spans, the one that best forecasts the days just before ``start`` is taken.
    """
    span = best_span(units, products, start, days)
    return _expected(units, products, start, days).select("product_id", "day", F.col(f"level_{span}").alias("forecast"))


def checked_forecast(units: DataFrame, products: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """The forecast beside what was sold, and the mean of the last four equal weekdays before ``start`` as a baseline."""
    recent = units.filter((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - dt.timedelta(weeks=4))))
    baseline = recent.groupBy("product_id", F.weekday("day").alias("weekday")).agg((F.sum("units") / 4).alias("baseline"))
    return (forecast_demand(units, products, start, days).withColumn("weekday", F.weekday("day"))
            .join(baseline, ["product_id", "weekday"], "left").join(units, ["product_id", "day"], "left")
            .select("product_id", "day", "forecast", F.coalesce("baseline", F.lit(0.0)).alias("baseline"), F.coalesce("units", F.lit(0)).cast("bigint").alias("actual")))
