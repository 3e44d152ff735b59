"""Hand-worked cases for the reports, stock bands, lifecycle and catalog rules."""

import datetime as dt
from decimal import Decimal

from brewlytics.operators import checkout, lifecycle, rollup, sales, search, stock
from brewlytics.operators import orders as order_ops
from tests.builders import T0, at, ingredient, line, make, order, product


def d(x):
    return Decimal(x)


def test_kpis_of_no_orders_are_zeros(spark):
    empty = make(spark, "shop_orders", [])
    row = sales.order_kpis(empty).collect()[0]
    assert row.total_orders == 0 and row.completed_orders == 0
    assert row.total_revenue == d("0.00") and row.avg_order_value == d("0.00")


def test_week_trend_keeps_latest_seven_days_oldest_first(spark):
    days = [1, 3, 4, 8, 10, 15, 16, 20, 28]
    rows = [order(i, when=dt.datetime(2024, 2, day, 12)) for i, day in enumerate(days, 1)]
    got = sales.sales_trend(make(spark, "shop_orders", rows), "week").collect()
    assert [r.period for r in got] == [f"2024-02-{day:02d}" for day in days[-7:]]


def test_null_payment_method_labels(spark):
    o = make(spark, "shop_orders", [order(1, payment_method=None)])
    assert sales.payment_distribution(o).collect()[0].method == "Not specified"
    items = make(spark, "order_items", [line(10, 1, 1)])
    assert order_ops.order_receipts(o, items).collect()[0].payment_text == "Cash"


def test_daily_summary_window_has_no_upper_bound(spark):
    rows = [order(1, when=dt.datetime(2024, 1, 2, 23, 59)), order(2, when=dt.datetime(2024, 1, 3, 0, 0)),
            order(3, when=dt.datetime(2024, 1, 11, 9, 0))]
    got = sales.daily_summary(make(spark, "shop_orders", rows), "2024-01-10").collect()
    assert [r.date for r in got] == [dt.date(2024, 1, 11), dt.date(2024, 1, 3)]


def test_peak_hour_23_label(spark):
    o = make(spark, "shop_orders", [order(1, when=dt.datetime(2024, 1, 1, 23, 30))])
    assert sales.peak_hours(o).collect()[0].time_range == "23:00-24:00"


def test_order_without_lines(spark):
    o = make(spark, "shop_orders", [order(1)])
    items = make(spark, "order_items", [])
    assert sales.sales_report(o, items, "2024-01-01", "2024-01-31").collect()[0].item_count == 0
    nested = order_ops.orders_with_items(o, items).collect()[0]
    assert nested.items == [] and nested.items_count == 0


def test_nested_lines_are_distinct_and_sorted(spark):
    o = make(spark, "shop_orders", [order(1)])
    items = make(spark, "order_items", [line(12, 1, 1), line(11, 1, 2), line(12, 1, 1)])
    got = order_ops.orders_with_items(o, items).collect()[0]
    assert [i.id for i in got.items] == [11, 12] and got.items_count == 2


def test_unsold_product_in_reports(spark):
    p = make(spark, "products", [product(1), product(2)])
    o = make(spark, "shop_orders", [order(1, when=dt.datetime(2024, 1, 5, 10))])
    items = make(spark, "order_items", [line(10, 1, 1)])
    assert {r.product_id for r in sales.product_report(p, items, o, "2024-01-01", "2024-01-31").collect()} == {1}
    stats, _ = rollup.merge_product_stats(None, o, items, p, None)
    summary = {r.product_id: r for r in rollup.product_stats_summary(stats, p, "2024-01-01", "2024-01-31").collect()}
    assert summary[2].total_orders == 0 and summary[2].total_revenue == d("0.00")
    top = rollup.top_products_by_quantity(stats, p, "2024-01-01", "2024-01-31").collect()
    assert [r.product_id for r in top] == [1]


def test_rollup_counts_lines_not_orders(spark):
    p = make(spark, "products", [product(1)])
    o = make(spark, "shop_orders", [order(1)])
    items = make(spark, "order_items", [line(10, 1, 1, 2, "98.00"), line(11, 1, 1, 1, "49.00")])
    stats, _ = rollup.merge_product_stats(None, o, items, p, None)
    row = stats.collect()[0]
    assert (row.order_count, row.total_quantity, row.total_revenue) == (2, 3, d("147.00"))


def test_rollup_batches_equal_backfill(spark):
    p = make(spark, "products", [product(1), product(2)])
    o = make(spark, "shop_orders", [order(1, when=at(0)), order(2, status="pending", when=at(1500))])
    items = make(spark, "order_items", [line(10, 1, 1), line(20, 2, 2, 3, "147.00")])
    events = spark.createDataFrame([(1, 2, at(3000))], "seq long, order_id long, ts timestamp_ntz")
    full, _ = rollup.merge_product_stats(None, o, items, p, events)
    first, _ = rollup.merge_product_stats(None, o, items, p, None)
    delta, _ = rollup.rollup_delta(
        rollup.distinct_lines(items).join(rollup.completion_weights(o, events), "order_id"), p)
    merged = rollup.merge_rollup(first, delta)
    assert sorted(full.collect()) == sorted(merged.collect())


def test_usage_bands_round_differently(spark):
    ing = make(spark, "ingredients", [ingredient(1, 200, "21.00"), ingredient(2, 200, "41.00")])
    status = {r.id: r for r in stock.inventory_status(ing).collect()}
    assert (status[1].percentage, status[1].stock_status) == (90, "LOW")
    assert (status[2].percentage, status[2].stock_status) == (80, "MEDIUM")
    low = {r.id: r for r in stock.low_stock_by_usage(ing).collect()}
    assert low[1].status == "CRITICAL" and 2 not in low


def test_zero_bottles_and_negative_usage(spark):
    ing = make(spark, "ingredients", [ingredient(1, 0, "50.00"), ingredient(2, 2, "1000.00")])
    status = {r.id: r for r in stock.inventory_status(ing).collect()}
    assert (status[1].percentage, status[1].stock_status) == (0, "OK")
    assert (status[2].percentage, status[2].stock_status) == (-49900, "OK")
    cap = {r.id: r for r in stock.low_stock_by_capacity(ing).collect()}
    assert cap[1].percentage == d("0.00") and 2 not in cap
    report = {r.id: r for r in stock.inventory_report(ing).collect()}
    assert report[1].percentage is None and report[1].stock_status == "CRITICAL"
    assert report[2].percentage == d("25.00") and report[2].stock_status == "LOW"


def test_warning_rounds_twice(spark):
    ing = make(spark, "ingredients", [ingredient(1, 1, "248.90", name="Milk"), ingredient(2, 1, "500.00", name="Ice",
                                                                                          threshold="0.00")])
    got = {r.id: r.warning for r in stock.low_stock_warnings(ing).collect()}
    assert got[1] == "Milk (12.5% remaining)"
    assert 2 not in got


def test_gauges_are_bounded(spark):
    ing = make(spark, "ingredients", [ingredient(1, 1, "5000.00"), ingredient(2, 2, "-10.00"), ingredient(3, 0, "1")])
    got = {r.id: r for r in stock.stock_gauges(ing).collect()}
    assert got[1].remaining_gauge == d("100.00") and got[1].usage_gauge == 0 and got[1].band == "low"
    assert got[2].usage_gauge == 100 and got[2].band == "high"
    assert got[3].remaining_gauge == d("0.00") and got[3].usage_gauge == 0


def test_completions_count_reopened_orders(spark):
    o = make(spark, "shop_orders", [order(1, status="pending")])
    req = make(spark, "order_requests", [
        {"seq": s, "ts": at(s), "method": "PUT", "order_id": 1, "status": st}
        for s, st in [(1, "completed"), (2, "completed"), (3, "pending"), (4, "completed")]])
    assert sorted(r.seq for r in lifecycle.completion_events(o, req).collect()) == [1, 4]


def test_late_change_is_ordered_by_time(spark):
    o = make(spark, "shop_orders", [order(1, status="pending")])
    req = make(spark, "order_requests", [
        {"seq": 1, "ts": at(10), "method": "PUT", "order_id": 1, "status": "approved"},
        {"seq": 2, "ts": at(5), "method": "PUT", "order_id": 1, "status": " rejected"},
        {"seq": 3, "ts": at(6), "method": "PUT", "order_id": 1, "status": "Completed"},
        {"seq": 4, "ts": at(7), "method": "PUT", "order_id": 9, "status": "pending"}])
    summary, _, rejects = lifecycle.apply_status_changes(o, req)
    row = summary.collect()[0]
    assert (row.status, row.change_count) == ("approved", 2)
    assert {r.seq: r.reason for r in rejects.collect()} == {3: "invalid status", 4: "unknown order"}
    audit = {r.seq: (r.previous_status, r.status) for r in lifecycle.audit_transitions(o, req).collect()}
    assert audit == {1: ("rejected", "approved")}


def test_deleting_an_order_leaves_rollup_and_stock(spark):
    o = make(spark, "shop_orders", [order(1), order(2)])
    items = make(spark, "order_items", [line(10, 1, 1), line(11, 1, 1), line(20, 2, 1)])
    req = make(spark, "order_requests", [{"seq": 1, "ts": at(1), "method": "DELETE", "order_id": 1},
                                         {"seq": 2, "ts": at(2), "method": "DELETE", "order_id": 1},
                                         {"seq": 3, "ts": at(3), "method": "DELETE", "order_id": 5}])
    out, left_orders, left_items = lifecycle.delete_orders(o, items, req)
    assert {r.seq: (r.found, r.lines_removed) for r in out.collect()} == {1: (True, 2), 2: (False, 0), 3: (False, 0)}
    assert [r.id for r in left_orders.collect()] == [2] and [r.id for r in left_items.collect()] == [20]


def test_cart_pricing_and_student_discount(spark):
    p = make(spark, "products", [product(1, price="49.00")])
    carts = make(spark, "carts", [
        {"cart_id": 1, "created_at": T0, "customer_name": "A", "customer_phone": "1", "room_number": "R",
         "payment_method": "cash", "is_student": True, "terms": True,
         "lines": [{"line_no": 1, "product_id": 1, "quantity": 2, "add_ons": [" Extra Shot", " Vanilla", "Mint"],
                    "custom_text": " less ice "}]},
        {"cart_id": 2, "created_at": T0, "customer_name": "B", "customer_phone": "1", "room_number": "R",
         "payment_method": "card", "payment_proof": "  ", "is_student": False, "terms": True,
         "lines": [{"line_no": 1, "product_id": 1, "quantity": None, "add_ons": [], "custom_text": None}]},
        {"cart_id": 3, "created_at": T0, "customer_name": "C", "customer_phone": "1", "room_number": "R",
         "payment_method": "cash", "is_student": True, "terms": None, "lines": []}])
    lines = {r.cart_id: r for r in checkout.price_cart_lines(carts, p).collect()}
    assert (lines[1].unit_price, lines[1].subtotal) == (d("99.00"), d("198.00"))
    assert lines[1].customizations == "Extra Shot, Vanilla, Custom: less ice"
    assert lines[2].quantity == 1 and lines[2].customizations == ""
    totals = {r.cart_id: r for r in checkout.checkout_totals(carts, p).collect()}
    assert (totals[1].discount_amount, totals[1].final_amount) == (d("19.80"), d("178.20"))
    assert totals[3].total_amount == d("0.00") and totals[3].line_count == 0
    assert {r.cart_id: r.violation for r in checkout.checkout_violations(carts).collect()} == {
        2: "payment_proof", 3: "no_lines"}


def test_discount_rounds_half_up_then_subtracts(spark):
    p = make(spark, "products", [product(1, price="49.05")])
    carts = make(spark, "carts", [{"cart_id": 1, "created_at": T0, "customer_name": "A", "is_student": True,
                                   "terms": True, "payment_method": "cash", "room_number": "R",
                                   "lines": [{"line_no": 1, "product_id": 1, "quantity": 1}]}])
    row = checkout.checkout_totals(carts, p).collect()[0]
    assert (row.discount_amount, row.final_amount) == (d("4.91"), d("44.14"))


def test_email_labels(spark):
    # Addresses are made up for the test.
    emails = ["", None, "a@b.co", "A.B+c@Mail.Example.COM", "a..b@x.com", ".a@x.com", "a@x", "a b@x.com",
              "a@-x.com", "a@x.c0m", "x" * 65 + "@x.com", "a@x.com\n"]
    o = make(spark, "shop_orders", [order(i, customer_email=e) for i, e in enumerate(emails, 1)])
    got = {r.id: r.email_status for r in order_ops.audit_emails(o).collect()}
    assert [got[i] for i in range(1, len(emails) + 1)] == [
        "missing", "missing", "valid", "valid", "invalid", "invalid", "invalid", "invalid", "invalid", "invalid",
        "invalid", "invalid"]


def test_text_cleaning(spark):
    # Made-up cart text with blanks and markup characters.
    df = spark.createDataFrame([(1, "\tA&B's <b> \"q\" ", None)], "cart_id long, customer_name string, room_number string")
    row = order_ops.clean_text_columns(df, ["customer_name", "room_number"]).collect()[0]
    assert row.customer_name == "A&amp;B&#039;s &lt;b&gt; &quot;q&quot;" and row.room_number is None
    again = order_ops.clean_text_columns(order_ops.clean_text_columns(df, ["customer_name"]), ["customer_name"])
    assert again.collect()[0].customer_name.startswith("A&amp;amp;")


def test_public_menu_placeholder_encodes_name(spark):
    p = make(spark, "products", [product(1, name="Café Latte* & Co", image_url=None), product(2, is_available=None),
                                 product(3, name="Pic", image_url="img/3.jpg")])
    got = {r.id: r.img for r in search.public_menu(p).collect()}
    assert got == {1: "https://placeholder.invalid/300x200?text=Caf%C3%A9+Latte%2A+%26+Co", 3: "img/3.jpg"}


def test_stock_cover_uses_last_four_weeks(spark):
    from brewlytics.operators import recipes
    ing = make(spark, "ingredients", [ingredient(1), ingredient(2)])
    closing = spark.createDataFrame([(1, d("100.00")), (2, d("5.00"))], "ingredient_id long, closing_quantity decimal(20,2)")
    last = dt.datetime(2024, 3, 31, 12)
    demand = spark.createDataFrame(
        [(1, last - dt.timedelta(days=k), 1, d("2.00")) for k in range(28)]
        + [(2, last - dt.timedelta(days=40), 2, d("9.00"))],
        "seq long, ts timestamp_ntz, ingredient_id long, demand decimal(20,2)")
    got = {r.ingredient_id: r for r in recipes.stock_cover(closing, demand, ing, 28).collect()}
    assert (got[1].avg_daily_demand, got[1].days_of_cover) == (d("2.00"), d("50.0"))
    assert got[2].avg_daily_demand == d("0.00") and got[2].days_of_cover is None


def test_literal_search_matches_raw_text_and_phone(spark):
    o = make(spark, "shop_orders", [order(1, status="pending", customer_name="O'Neil", customer_phone="0917-555"),
                                    order(2, status="pending", customer_name="O&#039;Hara")])
    assert [r.id for r in search.search_orders(o, "pending", "O'").collect()] == [2]
    assert [r.id for r in search.search_orders(o, "pending", "o'", literal=True).collect()] == [1]
    assert [r.id for r in search.search_orders(o, None, "555", literal=True).collect()] == [1]
    p = make(spark, "products", [product(1, name="Cold", category="milk"), product(2, name="50%_off")])
    assert [r.id for r in search.search_products(p, None, "MILK", literal=True).collect()] == [1]
    assert {r.id for r in search.search_products(p, None, "%").collect()} == {1, 2}
    assert [r.id for r in search.search_products(p, None, "%", literal=True).collect()] == [2]


def test_lookup_by_id_flags_missing_keys(spark):
    p = make(spark, "products", [product(1, name="One")])
    ids = spark.createDataFrame([(1,), (1,), (7,)], "id long")
    got = {r.id: (r.found, r.name) for r in order_ops.lookup_by_id(p, ids).collect()}
    assert got == {1: (True, "One"), 7: (False, None)}


def test_cleaning_string_arrays(spark):
    df = spark.createDataFrame([(1, [" Extra Shot", "<b>", None])], "id long, add_ons array<string>")
    assert order_ops.clean_text_columns(df, ["add_ons"]).collect()[0].add_ons == ["Extra Shot", "&lt;b&gt;", None]


def test_trend_ranges(spark):
    rows = [order(i, when=dt.datetime(2023, 1 + i % 12, 1 + i % 27, i % 24)) for i in range(1, 200)]
    o = make(spark, "shop_orders", rows)
    day = sales.sales_trend(o, "day").collect()
    year = sales.sales_trend(o, "year").collect()
    unknown = sales.sales_trend(o, "decade").collect()
    assert len(day) == 24 and all(len(r.period) == 16 and r.period.endswith(":00") for r in day)
    assert [r.period for r in day] == sorted(r.period for r in day)
    assert len(year) == 12 and all(len(r.period) == 7 for r in year)
    assert [r.period for r in unknown] == [r.period for r in sales.sales_trend(o, "month").collect()]


def test_tables_read_json_and_csv_against_declared_schema(spark, scratch):
    import pytest as _pytest
    from brewlytics.sources.tables import MissingColumnError, Tables
    p = make(spark, "products", [product(1), product(2, is_available=None)])
    p.write.json(f"{scratch}/products.json")
    p.drop("category").write.option("header", "true").csv(f"{scratch}/products.csv")
    read = Tables(spark, scratch, fmt="json").products
    assert read.schema == make(spark, "products", []).schema and read.count() == 2
    with _pytest.raises(MissingColumnError):
        Tables(spark, scratch, fmt="csv").products


def test_public_menu_matches_form_encoding_on_the_catalog(spark, sf001):
    from urllib.parse import quote_plus

    from brewlytics.sources.tables import Tables
    products = Tables(spark, sf001).products
    got = {r.id: r for r in search.public_menu(products).collect()}
    rows = [r for r in products.collect() if r.is_available is True]
    assert set(got) == {r.id for r in rows}
    for r in rows:
        want = r.image_url if r.image_url else search.PLACEHOLDER_IMAGE + quote_plus(r.name, safe="")
        assert got[r.id].img == want
    ordered = sorted(rows, key=lambda r: (r.category, r.name.lower(), r.id))
    assert [got[r.id].position for r in ordered] == list(range(1, len(rows) + 1))
