"""Repriced and repeated checkout requests against plain Python over the ingested orders and lines."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from brewlytics.operators.checkout import ADD_ON_PRICES
from brewlytics.plans import request_audit as jobs
from tests.builders import T0, make, product

CENT = Decimal("0.01")


def extras(text):
    total, rest = Decimal(0), text
    while rest:
        part, _, after = rest.partition(",")
        if part.strip().startswith("Custom:"):
            return total + (20 if rest.strip()[len("Custom:"):].strip() else 0)
        total += Decimal(ADD_ON_PRICES.get(part.strip(), 0))
        rest = after
    return total


def test_chain_of_retries_over_midnight(spark, scratch):
    """Requests are made up: one order sent again and again around midnight, with its lines in either order."""
    items = [{"product_id": p, "product_name": "Drink", "quantity": 1, "unit_price": 10, "subtotal": 10, "customizations": c}
             for p, c in ((1, " Extra Shot, Caramel"), (9, "Custom: hot, sweet"))]
    body = lambda lines, **more: json.dumps({"customer_name": "Made Up", "total_amount": 20, "items": lines, **more})
    midnight = dt.datetime(2024, 1, 2)
    times = {5: -70, 2: -30, 3: 20, 4: 80, 6: 141, 7: 150}
    rows = [{"seq": seq, "ts": midnight + dt.timedelta(seconds=s), "route": "staff", "body": body(items[::-1 if seq % 2 else 1], unused=seq)} for seq, s in times.items()]
    rows.append({"seq": 8, "ts": midnight, "route": "staff", "body": body(items, room_number="7")})
    make(spark, "order_payloads", rows).write.parquet(f"{scratch}/order_payloads.parquet")
    make(spark, "products", [product(1, created_at=T0)]).write.parquet(f"{scratch}/products.parquet")
    assert sorted((r.seq, r.original_seq) for r in jobs.resubmitted_orders(spark, scratch).collect()) == [(2, 5), (3, 5), (4, 5), (7, 6)]
    assert {(r.due_amount, r.unknown_lines) for r in jobs.reprice_requests(spark, scratch).collect()} == {(Decimal("94.00"), 1)}
