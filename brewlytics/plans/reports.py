"""Dashboard and report export jobs.

The dashboard runs the nine panels of the staff analytics screen as one
Spark job and returns one row per panel row, its values as JSON text. The
exports write the sales report as quoted CSV and the product report as JSON
records with a summary, into a fresh folder under the session's work folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators import sales, stock
from brewlytics.plans.sales import REPORT_END, REPORT_START, SUMMARY_AS_OF
from brewlytics.session import new_work_dir
from brewlytics.sources import exports
from brewlytics.sources.tables import Tables

TREND_RANGE = "month"


def dashboard_panels(orders: DataFrame, items: DataFrame, products: DataFrame, ingredients: DataFrame,
                     range_: str = TREND_RANGE, as_of: str = SUMMARY_AS_OF) -> dict[str, DataFrame]:
    """The nine panels, keyed by panel name."""
    return {
        "stats": sales.order_kpis(orders),
        "sales_trend": sales.sales_trend(orders, range_),
        "product_performance": sales.top_products_by_revenue(orders, items, products, k=10),
        "category_performance": sales.category_performance(orders, items, products),
        "payment_distribution": sales.payment_distribution(orders),
        "customer_distribution": sales.customer_distribution(orders),
        "daily_summary": sales.daily_summary(orders, as_of),
        "low_stock_ingredients": stock.low_stock_by_capacity(ingredients),
        "peak_hours": sales.peak_hours(orders, k=5),
    }


def analytics_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """All nine panels in one result: ``panel`` and the row's values as JSON ``data``."""
    t = Tables(spark, source)
    panels = dashboard_panels(t.orders, t.items, t.products, t.ingredients)
    parts = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("data"))
             for name, df in panels.items()]
    return reduce(DataFrame.unionByName, parts)


SALES_CSV_COLUMNS = ["order_number", "customer_name", "order_date", "status", "total_amount", "discount_amount",
                     "final_amount", "payment_method", "item_count"]


def export_report_csv(spark: SparkSession, source: str) -> DataFrame:
    """Write the sales report for the first half of 2025 as quoted CSV; return the rows read back."""
    t = Tables(spark, source)
    report = sales.sales_report(t.orders, t.items, REPORT_START, REPORT_END).select(*SALES_CSV_COLUMNS)
    return exports.export_csv(report, new_work_dir(spark, "sales-report-csv"))


def export_report_json(spark: SparkSession, source: str) -> DataFrame:
    """Write the product report for the first half of 2025 as JSON records; return the summary row."""
    t = Tables(spark, source)
    report = sales.product_report(t.products, t.items, t.orders, REPORT_START, REPORT_END)
    return exports.export_json(report, new_work_dir(spark, "product-report-json"), "products", REPORT_START,
                               REPORT_END)


EXPORT_REPORT_CSV_SQL = """
WITH counts AS (SELECT order_id, count(DISTINCT id) AS n FROM order_items GROUP BY order_id)
SELECT coalesce(o.order_number, '') AS order_number, coalesce(o.customer_name, '') AS customer_name,
       coalesce(strftime(o.order_date, '%Y-%m-%d %H:%M:%S'), '') AS order_date, coalesce(o.status, '') AS status,
       coalesce(CAST(o.total_amount AS VARCHAR), '') AS total_amount,
       coalesce(CAST(o.discount_amount AS VARCHAR), '') AS discount_amount,
       coalesce(CAST(o.final_amount AS VARCHAR), '') AS final_amount,
       coalesce(o.payment_method, '') AS payment_method, CAST(coalesce(c.n, 0) AS VARCHAR) AS item_count
FROM shop_orders o LEFT JOIN counts c ON c.order_id = o.id
WHERE CAST(o.order_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""


def build_report(t: Tables, report_type: str, start: str, end: str) -> DataFrame:
    """The sales, products or inventory report in its order, without ids. The inventory is today's, whatever the range."""
    for day in (start, end):
        dt.date.fromisoformat(day)
    if report_type == "sales":
        return sales.sales_report(t.orders, t.items, start, end).select(*SALES_CSV_COLUMNS).orderBy(F.desc("order_date"))
    if report_type == "products":
        return sales.product_report(t.products, t.items, t.orders, start, end).drop("product_id", "id").orderBy(F.desc("total_revenue"))
    if report_type == "inventory":
        return stock.inventory_report(t.ingredients).drop("id").orderBy(F.asc_nulls_first("percentage"))
    raise ValueError(f"unknown report type {report_type!r}")


def report_exports(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write each report in each format under ``output`` and return the six summaries."""
    t, folder = Tables(spark, source), output or new_work_dir(spark, "reports")
    done = []
    for report_type in ("sales", "products", "inventory"):
        report = build_report(t, report_type, REPORT_START, REPORT_END)
        for fmt in ("csv", "json"):
            summary = exports.export_report(report, f"{folder}/{report_type}-{fmt}", fmt, report_type, REPORT_START, REPORT_END)
            done.append(summary.select("report_type", F.lit(fmt).alias("format"), "start_date", "end_date", "generated_at", "total_records",
                                       F.lit(",".join(report.columns)).alias("column_names")))
    return reduce(DataFrame.unionByName, done)
