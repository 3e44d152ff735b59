"""Jobs that change something store their results, and running them again adds nothing."""

import datetime as dt
import decimal
import json
import os

import pytest

from brewlytics.operators import sales
from brewlytics.plans import  rollup
from brewlytics.plans import intake as intake_jobs
from brewlytics.sources.results import stored_table
from brewlytics.sources.tables import Tables, read_table
from tests.builders import at
from tests.helpers import rows_of


def _with_rows_of(spark, source, folder, name, condition):
    """A folder with the tables of ``source``, and only some rows of one of them."""
    os.makedirs(folder)
    for file in os.listdir(source):
        if file != f"{name}.parquet":
            os.symlink(f"{source}/{file}", f"{folder}/{file}")
    Tables(spark, source).read(name).where(condition).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_later_requests_are_added_and_interrupted_runs_done_again(spark, sf0001, scratch):
    early = _with_rows_of(spark, sf0001, f"{scratch}/early", "order_payloads", "seq % 3 > 0")
    late = _with_rows_of(spark, sf0001, f"{scratch}/late", "order_payloads", "seq % 3 = 0")
    first = rows_of(intake_jobs.order_intake(spark, early, f"{scratch}/out"))
    os.makedirs(f"{scratch}/out/shop_orders/run=2")  # as an interrupted run leaves it
    both = intake_jobs.order_intake(spark, late, f"{scratch}/out")
    assert set(first) < set(rows_of(both))
    assert both.count() == both.select("seq").distinct().count() == Tables(spark, sf0001).order_payloads.count()
    numbers = stored_table(spark, f"{scratch}/out", "shop_orders", adds=True).select("order_number")
    assert numbers.count() == numbers.distinct().count() == both.where("accepted").count()


def test_rollup_grows_by_increments(spark, sf001, scratch):
    """Late requests in the second half change which of the first half completed an order."""
    halves = [_with_rows_of(spark, sf001, f"{scratch}/half{i}", "order_requests", f"seq % 2 = {i}") for i in range(2)]
    for half in halves:
        grown = rollup.merge_product_stats(spark, half, f"{scratch}/out")
    assert rows_of(grown) == rows_of(rollup.merge_product_stats(spark, sf001))
    applied = stored_table(spark, f"{scratch}/out", "applied", adds=True)
    before = applied.count()
    assert before == applied.distinct().count()
    assert rows_of(rollup.merge_product_stats(spark, sf001, f"{scratch}/out")) == rows_of(grown)
    assert stored_table(spark, f"{scratch}/out", "applied", adds=True).count() == before


def test_averages_are_rounded_once(spark):
    # 10,000 of 20,001 orders cost a cent more than 1.00: a mean just under half a cent above it.
    orders = spark.range(20001).selectExpr("'completed' AS status", "CAST(IF(id < 10000, 1.01, 1.00) AS decimal(10,2)) AS final_amount", "true AS is_student")
    assert sales.order_kpis(orders).first().avg_order_value == decimal.Decimal("1.00")
    assert sales.customer_distribution(orders).first().avg_spent == decimal.Decimal("1.00")
