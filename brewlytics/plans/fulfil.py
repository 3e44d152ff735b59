"""The fulfilment job: apply all staff status changes and write every output table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators import ledger, lifecycle, recipes, rollup, stock
from brewlytics.session import new_work_dir
from brewlytics.sources.tables import Tables


def run_fulfilment(spark: SparkSession, source: str, out_dir: str) -> dict[str, str]:
    """Write the fulfilment outputs under ``out_dir``; returns output name -> path.

    Each heavy step is computed once and written before the steps that use
    it: completion events feed the rollup and the demand expansion; the
    deduction log is written once, and the new balances and warnings are
    derived from the written log instead of replaying the ledger again.
    """
    t = Tables(spark, source)
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
        return spark.read.parquet(paths[name])

    completions = write("completion_events", lifecycle.completion_events(t.orders, t.order_requests))
    _, updated, status_rejects = lifecycle.apply_status_changes(t.orders, t.order_requests)
    write("orders", updated)
    write("status_rejects", status_rejects)
    stats, rollup_rejects = rollup.merge_product_stats(None, t.orders, t.items, t.products, completions)
    write("product_order_stats", stats)
    write("rollup_rejects", rollup_rejects)
    demand = write("ingredient_demand", recipes.ingredient_demand(completions, t.items, t.product_ingredients))
    log, _ = ledger.deduct_stock(t.ingredients, demand)
    log = write("inventory_logs", log)
    closing = ledger.closing_from_log(log.withColumnRenamed("created_at", "ts"), t.ingredients,
                                      ["ts", "seq", "line_id"])
    balances = write("ingredients", ledger.with_closing_balances(t.ingredients, closing))
    write("low_stock_warnings", stock.low_stock_warnings(balances))
    return paths


def fulfil_orders(spark: SparkSession, source: str) -> DataFrame:
    """Run the fulfilment into a fresh work folder; one row per written table with its row count."""
    paths = run_fulfilment(spark, source, new_work_dir(spark, "fulfil-orders"))
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), F.lit(p).alias("path"), "rows") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)
