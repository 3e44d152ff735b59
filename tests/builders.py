"""Small typed DataFrames built inside tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brewlytics.sources import schemas

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def make(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` with its declared schema; absent columns are null."""
    schema = schemas.schema(name)
    data = [tuple(_coerce(r.get(f.name), f.dataType.simpleString()) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _coerce(value, type_name):
    if value is None:
        return None
    if type_name.startswith("decimal") and not isinstance(value, Decimal):
        return Decimal(str(value))
    return value


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def product(i, name="Drink", category="brewed", price="49.00", **kw):
    return {"id": i, "name": name, "category": category, "description": "Made up.", "base_price": price,
            "image_url": "", "is_available": True, "created_at": T0, **kw}


def ingredient(i, bottles=1, available="100.00", capacity="2000.00", threshold="100.00", name=None, **kw):
    return {"id": i, "name": name or f"Ingredient {i}", "unit": "ml", "bottles_count": bottles,
            "available_quantity": available, "bottle_capacity": capacity, "min_threshold": threshold, **kw}


def order(i, status="completed", final="100.00", when=None, **kw):
    return {"id": i, "order_number": f"ORD-20240101-{i:04d}", "customer_name": "Test Customer",
            "total_amount": final, "final_amount": final, "status": status, "payment_method": "cash",
            "payment_status": "pending", "is_student": False, "discount_amount": "0.00",
            "order_date": when or T0, **kw}


def line(i, order_id, product_id, quantity=1, subtotal="49.00", **kw):
    return {"id": i, "order_id": order_id, "product_id": product_id, "product_name": "Drink", "size": "medium",
            "temperature": "iced", "quantity": quantity, "unit_price": subtotal, "subtotal": subtotal,
            "customizations": "", **kw}
