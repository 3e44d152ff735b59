"""Audits of accepted checkout requests: what they should have paid, and which are retries of an earlier one.

All functions take the checked payloads of :func:`intake.check_payloads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.sequencing import with_latest, with_previous
from brewlytics.operators import checkout, intake

AMOUNT = "decimal(20,2)"
RETRY_SECONDS = 60


def reprice_requests(checked: DataFrame, products: DataFrame) -> DataFrame:
    """What each request offers to pay against what the menu asks for its lines, less the student discount.

    A line whose product is not on the menu is due what the request says, and counted in ``unknown_lines``.
    """
    menu = products.select(F.col("id").alias("product_id"), "base_price")
    lines = intake.explode_order_items(checked).join(menu, "product_id", "left")
    unit = F.col("base_price") + checkout.extras_price(F.col("customizations"))
    due = F.coalesce((unit * F.greatest("quantity", F.lit(1))).cast(AMOUNT), F.col("subtotal").cast(AMOUNT))
    sums = lines.groupBy("seq").agg(F.sum(due).cast(AMOUNT).alias("total"), F.count_if(F.col("base_price").isNull()).alias("unknown_lines"))
    discount = F.when(F.col("is_student"), F.round(F.col("total") * F.lit(checkout.STUDENT_DISCOUNT).cast("decimal(3,2)"), 2)).otherwise(F.lit(0))
    priced = (intake.ingest_orders(checked).select("seq", "is_student", F.col("final_amount").alias("sent_amount")).join(sums, "seq")
              .withColumn("due_amount", (F.col("total") - discount).cast(AMOUNT)))
    return priced.select("seq", "sent_amount", "due_amount", (F.col("sent_amount") - F.col("due_amount")).cast(AMOUNT).alias("difference"), "unknown_lines")


def resubmitted_orders(checked: DataFrame) -> DataFrame:
    """``seq, original_seq, final_amount`` of each request that repeats an equal one within a minute.

    Requests are equal if they make the same order with the same lines in any order. A repeat may itself be repeated, so
    a chain of retries can last longer; all its members name the first one. A digest stands for the whole order, and
    equal orders are compared day by day, so one that is sent all the time doesn't gather in one task.
    """
    orders, lines = intake.ingest_orders(checked), intake.explode_order_items(checked)
    content = lambda df, *without: F.to_json(F.struct(*[c for c in df.columns if c not in without]), {"ignoreNullFields": "false"})
    lines = lines.groupBy("seq").agg(F.sort_array(F.collect_list(content(lines, "seq", "line_no"))).alias("lines"))
    body = F.sha2(F.to_json(F.struct(content(orders, "seq", "order_date").alias("order"), "lines")), 256)
    sent = orders.join(lines, "seq").select("seq", F.col("order_date").alias("ts"), "final_amount", body.alias("body"))
    day = F.to_date("ts")
    sent = with_previous(sent, "body", ["ts", "seq"], "ts", day, "previous_ts")
    repeats = F.coalesce(F.expr(f"ts <= previous_ts + INTERVAL {RETRY_SECONDS} SECONDS"), F.lit(False))
    sent = sent.withColumn("start", F.when(~repeats, F.col("seq")))
    chained = with_latest(sent, "body", ["ts", "seq"], {"original_seq": "start"}, day)
    return chained.filter("start IS NULL").select("seq", "original_seq", "final_amount")
