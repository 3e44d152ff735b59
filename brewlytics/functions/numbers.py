"""Numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"


def round_money(col: Column, to: str = MONEY_SUM) -> Column:
    """Round half away from zero to 2 places and cast to the money type ``to``."""
    return F.round(col, 2).cast(to)


def mean_money(amount: Column) -> Column:
    """The exact mean of amounts, to be rounded once; ``avg`` would already round it to six places."""
    return F.try_divide(F.sum(amount).cast(MONEY_SUM), F.count(amount))


def zero_money(to: str = MONEY_SUM) -> Column:
    return F.lit(0).cast(to)


def badge(count: Column) -> Column:
    """The staff badge label: blank at 0, ``99+`` above 99, else the count."""
    return (F.when(count == 0, F.lit(""))
            .when(count > 99, F.lit("99+"))
            .otherwise(count.cast("string")))


def shortest_decimal(col: Column) -> Column:
    """A one-place decimal as text without a trailing ``.0`` (``12.5`` stays, ``25.0`` gives ``25``)."""
    return F.regexp_replace(col.cast("string"), r"\.0$", "")
