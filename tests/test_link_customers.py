"""Persons behind orders, against a union of sets one link at a time."""

import os
import re

import pytest

from brewlytics.operators.customers import link_customers
from brewlytics.operators.orders import EMAIL_PATTERN
from brewlytics.sources.tables import Tables
from tests.builders import make, order

BLANKS = " \t\n\r\x00\x0b"


def one_by_one(rows):
    person = {r.id: {r.id} for r in rows}
    seen = {}
    for r in rows:
        email, name = ((v or "").strip(BLANKS).lower() for v in (r.customer_email, r.customer_name))
        digits = re.sub("[^0-9]", "", r.customer_phone or "")
        keys = [("email", email)] if re.match(EMAIL_PATTERN.replace(r"\z", r"\Z"), email) else []
        keys += [(name, digits)] if digits and name not in ("", "walk-in") else []
        for key in keys:
            other = person[seen.setdefault(key, r.id)]
            if other is not person[r.id]:
                other |= person[r.id]
                for i in person[r.id]:
                    person[i] = other
    return sorted((i, min(ids), len(ids)) for i, ids in person.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_joining_one_by_one(spark, data_root, folder):
    orders = Tables(spark, os.path.join(data_root, folder)).orders
    got = sorted(map(tuple, link_customers(orders).collect()))
    assert got == one_by_one(orders.select("id", "customer_name", "customer_email", "customer_phone").collect())


def test_links_chain_over_email_and_phone(spark):
    """Names, addresses and numbers are made up for this test."""
    person = lambda i, name, email, phone: order(i, customer_name=name, customer_email=email, customer_phone=phone)
    orders = make(spark, "shop_orders", [
        person(1, "Ana", "ANA@example.com ", None), person(2, "ana r.", "ana@example.com", "0917-1"), person(3, " Ana R.", "", "(09171)"),
        person(4, "Walk-in", None, "09171"), person(5, "Ben", "not an email", "5"), person(6, "Cy", "not an email", "6"), person(7, "Ben", None, "--")])
    assert sorted(map(tuple, link_customers(orders).collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)]
