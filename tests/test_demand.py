"""The demand forecast on held-out weeks and on made-up sales."""

import datetime as dt
import os

import pytest

from brewlytics.operators import demand
from brewlytics.plans import demand as jobs
from brewlytics.sources.results import stored_table
from brewlytics.sources.tables import Tables
from tests.builders import make, product

START = dt.date(2025, 12, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_baseline(spark, data_root, scratch, folder):
    source = os.path.join(data_root, folder)
    rows = jobs.forecast_product_demand(spark, source, scratch).collect()
    products = Tables(spark, source).products.count()
    assert len(rows) == 28 * products and all(r.forecast >= 0 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= sum((r.baseline - r.actual) ** 2 for r in rows)
    ahead = stored_table(spark, scratch, "forecast")
    assert ahead.count() == 28 * products and ahead.agg({"day": "min"}).first()[0] == dt.date(2026, 1, 1)


def test_later_sales_change_nothing(spark):
    products = make(spark, "products", [product(1), product(2), product(3)])
    past = [(p, START - dt.timedelta(days=d), p * (1 + d % 7)) for p in (1, 2) for d in range(1, 200)]
    later = [(p, START + dt.timedelta(days=d), 1000) for p in (1, 3) for d in range(28)]
    schema = "product_id bigint, day date, units bigint"
    first, second = (sorted(map(tuple, demand.forecast_demand(spark.createDataFrame(rows, schema), products, START).collect())) for rows in (past, past + later))
    assert first == second and len(first) == 84
    assert {f for p, _, f in first if p == 3} == {0.0}
    assert all(f == pytest.approx(p * (1 + (START - day).days % 7)) for p, day, f in first if p < 3)
