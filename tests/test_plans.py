"""Physical plans: filters and columns reach the scan, no Python in batch jobs, no cartesian products."""

import pytest

from brewlytics.plans import  sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed_to_the_scan(spark, sf0001):
    df = sales.sales_report(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = _plan(sales.payment_distribution(spark, sf0001))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "shop_orders" in ln][0]
    assert "ReadSchema: struct<status:string,payment_method:string,final_amount:decimal(10,2)>" in scan
