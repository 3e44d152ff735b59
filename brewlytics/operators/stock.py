"""Stock classification of the ingredient catalog.

Two incompatible percentages are in use and both are kept: ``usage``
(capacity ignored, high is bad) drives the status bands and the low-stock
badge, ``remaining`` (share of bottled capacity, low is bad) drives the
dashboard panel, the inventory report and the warnings. Thresholds differ by
report on purpose: usage 89.5 is LOW in the status list yet CRITICAL in the
low-stock list, which rounds first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions import stock as S
from brewlytics.functions.numbers import MONEY_SUM, badge


def inventory_status(ingredients: DataFrame) -> DataFrame:
    """Every ingredient with whole-number usage and a band from the unrounded usage."""
    u = S.usage()
    return ingredients.select("id", "name", "available_quantity", "bottles_count",
                              F.round(u, 0).cast("bigint").alias("percentage"),
                              S.usage_band(u).alias("stock_status"))


def low_stock_by_usage(ingredients: DataFrame) -> DataFrame:
    """Ingredients with bottles and unrounded usage at least 80; CRITICAL when rounded usage is 90+."""
    u = S.usage()
    rounded = F.round(u, 0).cast("bigint")
    return (ingredients.filter((F.col("bottles_count") > 0) & (u >= 80))
            .select("id", "name", rounded.alias("percentage"),
                    F.when(rounded >= 90, F.lit("CRITICAL")).otherwise(F.lit("LOW")).alias("status")))


def low_stock_counts(ingredients: DataFrame) -> DataFrame:
    """Count of low-stock ingredients, its critical and low split, and the badge label."""
    low = low_stock_by_usage(ingredients)
    counted = low.agg(F.count(F.lit(1)).alias("low_stock_count"),
                      F.count_if(F.col("status") == "CRITICAL").alias("critical_count"),
                      F.count_if(F.col("status") == "LOW").alias("low_count"))
    return counted.select("low_stock_count", "critical_count", "low_count",
                          badge(F.col("low_stock_count")).alias("badge"))


def low_stock_by_capacity(ingredients: DataFrame) -> DataFrame:
    """At or under threshold, or at most 20% of bottled capacity; null share is reported as 0."""
    rem = S.remaining()
    rule = S.low_stock_by_capacity_rule(F.col("available_quantity"), F.col("min_threshold"), rem)
    return (ingredients.filter(rule)
            .select("id", "name", "available_quantity", "min_threshold",
                    F.coalesce(F.round(rem, 2), F.lit(0)).cast(MONEY_SUM).alias("percentage")))


def inventory_report(ingredients: DataFrame) -> DataFrame:
    """Every ingredient: share of capacity left, CRITICAL at or under threshold, LOW at 30% or less."""
    rem = S.remaining()
    status = (F.when(F.col("available_quantity") <= F.col("min_threshold"), F.lit("CRITICAL"))
              .when(rem.isNotNull() & (rem <= 30), F.lit("LOW"))
              .otherwise(F.lit("OK")))
    return ingredients.select("id", "name", "unit", "bottles_count", "available_quantity",
                              F.round(rem, 2).cast(MONEY_SUM).alias("percentage"),
                              status.alias("stock_status"))


def low_stock_warnings(ingredients: DataFrame, available: str = "available_quantity") -> DataFrame:
    """``<name> (<p>% remaining)`` for ingredients at or under threshold or at most 20% with bottles."""
    rem = S.remaining(F.col(available))
    rule = S.low_stock_by_capacity_rule(F.col(available), F.col("min_threshold"), rem, F.col("bottles_count"))
    return ingredients.filter(rule).select("id", S.warning_text(F.col("name"), rem).alias("warning"))


def stock_gauges(ingredients: DataFrame) -> DataFrame:
    """Bounded gauges: capped share of capacity, usage clamped to 0..100, and its colour band."""
    total = F.col("bottles_count") * F.col("bottle_capacity")
    rem = F.lit(100) * F.col("available_quantity") / total
    remaining_gauge = (F.when(total.isNull() | (total <= 0), F.lit(0))
                       .otherwise(F.least(F.lit(100), F.round(rem, 2))).cast(MONEY_SUM))
    bottles = F.col("bottles_count")
    clamped = F.least(F.lit(100), F.greatest(F.lit(0), S.usage()))
    usage_gauge = F.when(bottles.isNull() | (bottles <= 0), F.lit(0)).otherwise(F.round(clamped, 0)).cast("int")
    band = (F.when(usage_gauge >= 80, F.lit("high")).when(usage_gauge >= 50, F.lit("medium"))
            .otherwise(F.lit("low")))
    return ingredients.select("id", remaining_gauge.alias("remaining_gauge"), usage_gauge.alias("usage_gauge"),
                              band.alias("band"))
