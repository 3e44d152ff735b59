"""The chunked ledger equals a sequential fold, whatever the chunk size."""

import datetime as dt
from decimal import Decimal

from brewlytics.operators import ledger
from tests.builders import ingredient, make


def test_ingredient_listed_twice_is_deducted_twice(spark):
    ing = make(spark, "ingredients", [ingredient(1, available="10.00")])
    demand = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 7, 3, 2, "Latte", 1, Decimal("2.00"))] * 2,
                                   "seq long, ts timestamp, order_id long, line_id long, product_id long, "
                                   "product_name string, ingredient_id long, demand decimal(20,2)")
    log, closing = ledger.deduct_stock(ing, demand)
    assert sorted(r.new_quantity for r in log.collect()) == [Decimal("6.00"), Decimal("8.00")]
    assert closing.first().closing_quantity == Decimal("6.00")
