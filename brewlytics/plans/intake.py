"""Checkout intake jobs over the raw request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import intake
from brewlytics.sources.results import save_results, stored_table
from brewlytics.sources.tables import Tables


def order_intake(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Take in the requests that no earlier run into ``output`` has, and number their orders after those stored there."""
    t = Tables(spark, source)
    payloads, numbers = t.order_payloads, t.orders.select("order_number")
    if (done := stored_table(spark, output, "result", adds=True)) is not None:
        payloads = payloads.join(done.select("seq"), "seq", "left_anti")
        numbers = numbers.union(done.where("accepted").select("order_number"))
    summary, orders, lines, rejects = intake.order_intake(payloads, numbers)
    return save_results("order-intake", output, summary, adds=True, shop_orders=orders, order_items=lines, rejects=rejects)


def ingest_orders(spark: SparkSession, source: str) -> DataFrame:
    checked = intake.check_payloads(Tables(spark, source).order_payloads)
    return intake.ingest_orders(checked).drop("item_count")


def explode_order_items(spark: SparkSession, source: str) -> DataFrame:
    return intake.explode_order_items(intake.check_payloads(Tables(spark, source).order_payloads))


def assign_order_numbers(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    checked = intake.check_payloads(t.order_payloads)
    return intake.assign_order_numbers(checked.filter("accepted").select("seq", "ts"),
                                       t.orders.select("order_number"))
