"""The fulfilment job writes what the composed operators compute."""

from brewlytics.operators import fulfil as fulfil_ops
from brewlytics.operators import lifecycle
from brewlytics.plans import fulfil
from brewlytics.sources.tables import Tables
from tests.helpers import rows_of


def test_written_outputs_equal_the_composition(spark, sf001, scratch):
    paths = fulfil.run_fulfilment(spark, sf001, f"{scratch}/out")
    t = Tables(spark, sf001)
    events = lifecycle.completion_events(t.orders, t.order_requests)
    ref = fulfil_ops.fulfil_orders(t.orders, t.items, t.products, t.product_ingredients, t.ingredients,
                                   t.order_requests, events)
    for name in ["orders", "status_rejects", "product_order_stats", "rollup_rejects", "ingredients",
                 "inventory_logs", "low_stock_warnings"]:
        assert rows_of(spark.read.parquet(paths[name])) == rows_of(getattr(ref, name)), name


def test_merging_into_a_stored_rollup_equals_rebuilding(spark, sf001):
    t = Tables(spark, sf001)
    events = lifecycle.completion_events(t.orders, t.order_requests)
    rebuilt = fulfil_ops.fulfil_orders(t.orders, t.items, t.products, t.product_ingredients, t.ingredients,
                                       t.order_requests, events)
    from brewlytics.operators import rollup
    stored, _ = rollup.merge_product_stats(None, t.orders, t.items, t.products, None)
    merged = fulfil_ops.fulfil_orders(t.orders, t.items, t.products, t.product_ingredients, t.ingredients,
                                      t.order_requests, events, stats=stored)
    assert rows_of(merged.product_order_stats) == rows_of(rebuilt.product_order_stats)
