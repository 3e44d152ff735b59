"""The two stock percentages and their classifications.

``usage`` ignores capacity: ``100 - 100 * available / bottles``, 0 without
bottles; high is bad and it can be negative. ``remaining`` is the share of
bottled capacity left: ``100 * available / (bottles * capacity)``, null when
that product is 0 or null; low is bad and it can exceed 100. Both are exact
decimals, so thresholds compare exact values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usage(available: Column | None = None, bottles: Column | None = None) -> Column:
    """Unrounded usage percentage; 0 when bottles is 0 or null."""
    available = F.col("available_quantity") if available is None else available
    bottles = F.col("bottles_count") if bottles is None else bottles
    return F.when(bottles > 0, F.lit(100) - F.lit(100) * available / bottles).otherwise(F.lit(0))


def usage_percentage(available: Column | None = None, bottles: Column | None = None) -> Column:
    """Usage rounded half away from zero to a whole number, as ``bigint``."""
    return F.round(usage(available, bottles), 0).cast("bigint")


def remaining(available: Column | None = None, bottles: Column | None = None,
              capacity: Column | None = None) -> Column:
    """Unrounded share of bottled capacity left; null when ``bottles * capacity`` is 0 or null."""
    available = F.col("available_quantity") if available is None else available
    bottles = F.col("bottles_count") if bottles is None else bottles
    capacity = F.col("bottle_capacity") if capacity is None else capacity
    total = bottles * capacity
    return F.when(total != 0, F.lit(100) * available / total)


def usage_band(u: Column) -> Column:
    """Status band of unrounded usage: CRITICAL, LOW, MEDIUM or OK."""
    return (F.when(u >= 90, F.lit("CRITICAL")).when(u >= 80, F.lit("LOW"))
            .when(u >= 50, F.lit("MEDIUM")).otherwise(F.lit("OK")))


def low_stock_by_capacity_rule(available: Column, min_threshold: Column, rem: Column,
                               bottles: Column | None = None) -> Column:
    """At or under the threshold, or at most 20% of capacity (optionally only with bottles)."""
    cond = (available <= min_threshold) | (rem.isNotNull() & (rem <= 20))
    if bottles is not None:
        cond = (available <= min_threshold) | ((bottles > 0) & rem.isNotNull() & (rem <= 20))
    return F.coalesce(cond, F.lit(False))


def remaining_text(rem: Column) -> Column:
    """Remaining rounded to 2 places, then 1, as shortest text; null gives ``0``."""
    one_place = F.round(F.round(rem, 2), 1)
    return F.coalesce(F.regexp_replace(one_place.cast("string"), r"\.0$", ""), F.lit("0"))


def warning_text(name: Column, rem: Column) -> Column:
    """``<name> (<p>% remaining)``."""
    return F.concat(name, F.lit(" ("), remaining_text(rem), F.lit("% remaining)"))
