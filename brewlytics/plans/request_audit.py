"""Jobs that audit checkout requests before their orders are trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import intake, request_audit
from brewlytics.session import materialize
from brewlytics.sources.results import save_results
from brewlytics.sources.tables import Tables


def reprice_requests(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return request_audit.reprice_requests(intake.check_payloads(t.order_payloads), t.products)


def resubmitted_orders(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Find repeated requests, and store the accepted orders and their lines without them."""
    checked = intake.check_payloads(Tables(spark, source).order_payloads)
    repeats = materialize(request_audit.resubmitted_orders(checked), "repeats")
    once = checked.join(repeats.select("seq"), "seq", "left_anti")
    return save_results("resubmitted-orders", output, repeats, shop_orders=intake.ingest_orders(once), order_items=intake.explode_order_items(once))
