"""Stock classification jobs over the ingredient catalog.

The SQL constants restate each report for DuckDB in integer hundredths
(``A`` = available quantity in cents, ``C`` = capacity in cents), so that
thresholds and half-away-from-zero rounding are exact there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators import stock
from brewlytics.sources.tables import Tables


def inventory_status(spark: SparkSession, source: str) -> DataFrame:
    return stock.inventory_status(Tables(spark, source).ingredients)


def low_stock_by_usage(spark: SparkSession, source: str) -> DataFrame:
    return stock.low_stock_by_usage(Tables(spark, source).ingredients)


def low_stock_counts(spark: SparkSession, source: str) -> DataFrame:
    return stock.low_stock_counts(Tables(spark, source).ingredients)


def low_stock_by_capacity(spark: SparkSession, source: str) -> DataFrame:
    return stock.low_stock_by_capacity(Tables(spark, source).ingredients)


def inventory_report(spark: SparkSession, source: str) -> DataFrame:
    return stock.inventory_report(Tables(spark, source).ingredients)


def low_stock_warnings(spark: SparkSession, source: str) -> DataFrame:
    return stock.low_stock_warnings(Tables(spark, source).ingredients)


def stock_gauges(spark: SparkSession, source: str) -> DataFrame:
    return stock.stock_gauges(Tables(spark, source).ingredients)


# Usage is N / b with N = 100 * b - A (b = bottles); rounded half away from zero.
def _usage_sql(table: str) -> str:
    return f"""
    cents AS (
        SELECT *, CAST(round(available_quantity * 100) AS HUGEINT) AS a_c,
               CAST(round(bottle_capacity * 100) AS HUGEINT) AS c_c,
               CAST(coalesce(bottles_count, 0) AS HUGEINT) AS b
        FROM {table}),
    u AS (
        SELECT *, 100 * b - a_c AS n,
               CASE WHEN b > 0 THEN
                   CASE WHEN 100 * b - a_c >= 0 THEN (2 * (100 * b - a_c) + b) // (2 * b)
                        ELSE -((2 * (a_c - 100 * b) + b) // (2 * b)) END
               ELSE 0 END AS pct
        FROM cents)"""


_USAGE = _usage_sql("ingredients")

INVENTORY_STATUS_SQL = f"""
WITH {_USAGE}
SELECT id, name, available_quantity, bottles_count, CAST(pct AS BIGINT) AS percentage,
       CASE WHEN b > 0 AND n >= 90 * b THEN 'CRITICAL' WHEN b > 0 AND n >= 80 * b THEN 'LOW'
            WHEN b > 0 AND n >= 50 * b THEN 'MEDIUM' ELSE 'OK' END AS stock_status
FROM u
"""

LOW_STOCK_BY_USAGE_SQL = f"""
WITH {_USAGE}
SELECT id, name, CAST(pct AS BIGINT) AS percentage, CASE WHEN pct >= 90 THEN 'CRITICAL' ELSE 'LOW' END AS status
FROM u WHERE b > 0 AND n >= 80 * b
"""

LOW_STOCK_COUNTS_SQL = f"""
WITH {_USAGE}, low AS (SELECT pct FROM u WHERE b > 0 AND n >= 80 * b)
SELECT count(*) AS low_stock_count, count(*) FILTER (WHERE pct >= 90) AS critical_count,
       count(*) FILTER (WHERE pct < 90) AS low_count,
       CASE WHEN count(*) = 0 THEN '' WHEN count(*) > 99 THEN '99+' ELSE CAST(count(*) AS VARCHAR) END AS badge
FROM low
"""

# remaining = 100 * A / (b * C); in hundredths of a percent, 10000 * A / (b * C).
def _remaining_sql(table: str) -> str:
    return f"""
    {_usage_sql(table)},
    r AS (
        SELECT *, b * c_c AS d,
               CASE WHEN b * c_c <> 0 THEN
                   CASE WHEN (10000 * a_c >= 0) = (b * c_c > 0)
                        THEN (2 * abs(10000 * a_c) + abs(b * c_c)) // (2 * abs(b * c_c))
                        ELSE -((2 * abs(10000 * a_c) + abs(b * c_c)) // (2 * abs(b * c_c))) END
               END AS rem_h,
               CASE WHEN b * c_c > 0 THEN 5 * a_c <= b * c_c WHEN b * c_c < 0 THEN 5 * a_c >= b * c_c END AS le20,
               CASE WHEN b * c_c > 0 THEN 10 * a_c <= 3 * b * c_c
                    WHEN b * c_c < 0 THEN 10 * a_c >= 3 * b * c_c END AS le30
        FROM u)"""


_REMAINING = _remaining_sql("ingredients")

LOW_STOCK_BY_CAPACITY_SQL = f"""
WITH {_REMAINING}
SELECT id, name, available_quantity, min_threshold, CAST(coalesce(rem_h, 0) / 100.0 AS DECIMAL(20,2)) AS percentage
FROM r WHERE coalesce(available_quantity <= min_threshold, false) OR coalesce(le20, false)
"""

INVENTORY_REPORT_SQL = f"""
WITH {_REMAINING}
SELECT id, name, unit, bottles_count, available_quantity, CAST(rem_h / 100.0 AS DECIMAL(20,2)) AS percentage,
       CASE WHEN available_quantity <= min_threshold THEN 'CRITICAL' WHEN coalesce(le30, false) THEN 'LOW'
            ELSE 'OK' END AS stock_status
FROM r
"""

STOCK_GAUGES_SQL = f"""
WITH {_REMAINING}
SELECT id,
       CAST(CASE WHEN d IS NULL OR d <= 0 THEN 0 ELSE least(10000, rem_h) / 100.0 END AS DECIMAL(20,2))
           AS remaining_gauge,
       CAST(CASE WHEN coalesce(bottles_count, 0) <= 0 THEN 0 ELSE greatest(0, least(100, pct)) END AS INTEGER)
           AS usage_gauge,
       CASE WHEN coalesce(bottles_count, 0) > 0 AND greatest(0, least(100, pct)) >= 80 THEN 'high'
            WHEN coalesce(bottles_count, 0) > 0 AND greatest(0, least(100, pct)) >= 50 THEN 'medium'
            ELSE 'low' END AS band
FROM r
"""

def _warnings_sql(table: str) -> str:
    return f"""{_remaining_sql(table)},
    t AS (SELECT *, CASE WHEN rem_h >= 0 THEN (rem_h + 5) // 10 ELSE -((5 - rem_h) // 10) END AS tenths FROM r)
    SELECT id, name || ' (' ||
       CASE WHEN tenths IS NULL THEN '0'
            WHEN tenths % 10 = 0 THEN CAST(tenths // 10 AS VARCHAR)
            ELSE (CASE WHEN tenths < 0 THEN '-' ELSE '' END) || CAST(abs(tenths) // 10 AS VARCHAR) || '.'
                 || CAST(abs(tenths) % 10 AS VARCHAR) END
       || '% remaining)' AS warning
FROM t WHERE coalesce(available_quantity <= min_threshold, false) OR (coalesce(bottles_count, 0) > 0 AND coalesce(le20, false))"""


LOW_STOCK_WARNINGS_SQL = f"WITH {_warnings_sql('ingredients')}"
