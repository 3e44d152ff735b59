"""Declared-rule checks for stored tables whose files enforce none of them.

One row per (table, rule, column) check with its violation count, zeros
included. Single-column rules of a table (not null, allowed values, length)
are counted in one aggregate pass over that table; key and reference rules
use one grouped count or anti join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.sources.schemas import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES, PRODUCT_CATEGORIES

NOT_NULL = {
    "products": ["name", "category", "base_price"],
    "ingredients": ["name", "unit", "available_quantity"],
    "shop_orders": ["order_number", "customer_name", "total_amount", "final_amount"],
    "order_items": ["order_id", "product_id", "product_name", "quantity", "unit_price", "subtotal"],
}

ENUMS = {
    "products": {"category": PRODUCT_CATEGORIES},
    "shop_orders": {"status": ORDER_STATUSES, "payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
}

# Maximum lengths in characters of the bounded text columns.
LENGTHS = {
    "products": {"name": 100, "image_url": 255},
    "ingredients": {"name": 100, "unit": 20},
    "shop_orders": {"order_number": 20, "customer_name": 100, "customer_email": 100, "customer_phone": 20,
                    "room_number": 20, "payment_proof": 255},
    "order_items": {"product_name": 100, "size": 20, "temperature": 20},
}

TABLES = ["products", "ingredients", "product_ingredients", "shop_orders", "order_items"]


def _rows(table: str, df: DataFrame, checks: list[tuple[str, str, object]]) -> DataFrame:
    """Evaluate (rule, column, count expression) checks in one aggregate and unpivot them."""
    agg = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)]))
    return agg.select(stacked.alias("r")).select(F.lit(table).alias("table_name"), "r.rule", "r.column_name",
                                                  "r.violations")


def _repeated_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of rows whose key occurs more than once."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))


def _orphans(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias(fk)).distinct()
    return (child.filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))


def _keyed(table: str, rule: str, column: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                          F.lit(column).alias("column_name"), "violations")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table, rule and column for the five stored tables."""
    parts = []
    for table in TABLES:
        df = tables[table]
        checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(table, [])]
        checks += [("enum", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
                   for c, allowed in ENUMS.get(table, {}).items()]
        checks += [("length", c, F.count_if(F.char_length(F.col(c)) > n)) for c, n in LENGTHS.get(table, {}).items()]
        if checks:
            parts.append(_rows(table, df, checks))
        parts.append(_keyed(table, "primary_key", "id", _repeated_rows(df, ["id"])))
    parts.append(_keyed("shop_orders", "unique", "order_number",
                        _repeated_rows(tables["shop_orders"].filter(F.col("order_number").isNotNull()),
                                       ["order_number"])))
    parts.append(_keyed("product_ingredients", "unique", "product_id,ingredient_id",
                        _repeated_rows(tables["product_ingredients"], ["product_id", "ingredient_id"])))
    parts.append(_keyed("order_items", "foreign_key", "order_id",
                        _orphans(tables["order_items"], "order_id", tables["shop_orders"])))
    parts.append(_keyed("product_ingredients", "foreign_key", "product_id",
                        _orphans(tables["product_ingredients"], "product_id", tables["products"])))
    parts.append(_keyed("product_ingredients", "foreign_key", "ingredient_id",
                        _orphans(tables["product_ingredients"], "ingredient_id", tables["ingredients"])))
    return reduce(DataFrame.unionByName, parts)
