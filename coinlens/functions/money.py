"""Money and ratio expressions.

Money is DECIMAL(18,2) throughout, so sums do not depend on partitioning.
Ratios are computed on decimals with enough scale that rounding half up to
two places is exact for any realistic amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(10, 2)
RATE = T.DecimalType(12, 2)
WIDE = T.DecimalType(22, 2)


def money(col: Column) -> Column:
    """Cast a (summed) amount back to DECIMAL(18,2)."""
    return col.cast(MONEY)


def expense_value(amount: Column) -> Column:
    """``-amount`` for expenses (amount < 0), null otherwise."""
    return F.when(amount < 0, -amount)


def income_value(amount: Column) -> Column:
    """``amount`` for income (amount > 0), null otherwise."""
    return F.when(amount > 0, amount)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def sum_money(col: Column) -> Column:
    """Sum of a money column, 0 when there is nothing to sum."""
    return money(F.coalesce(F.sum(col), F.lit(0)))


def wide_percent(num: Column, den: Column, scale: int = 2) -> Column:
    """``round(100 * num / den, scale)`` half up, however large; 0 when ``den`` is 0 or null."""
    ratio = F.try_divide(num.cast(WIDE) * F.lit(100), den.cast(WIDE))
    return F.coalesce(F.round(ratio, scale), F.lit(0))


def percent(num: Column, den: Column, scale: int = 2, out: T.DataType = PERCENT) -> Column:
    """:func:`wide_percent` as an output column; null if it doesn't fit ``out``."""
    return wide_percent(num, den, scale).try_cast(out)


def percent_or_null(num: Column, den: Column, scale: int = 2, out: T.DataType = PERCENT) -> Column:
    """Like :func:`percent` but null when ``den`` is 0."""
    ratio = F.try_divide(num.cast(WIDE) * F.lit(100), den.cast(WIDE))
    return F.round(ratio, scale).try_cast(out)


def round_money(col: Column) -> Column:
    """Round half up to cents and type as money."""
    return F.round(col, 2).cast(MONEY)


def mean_money(total: Column, count: Column, out: T.DataType = MONEY) -> Column:
    """``round(total / count, 2)`` half up, exact for money totals; null when count is 0."""
    return F.round(F.try_divide(total.cast(WIDE), count.cast("decimal(20,0)")), 2).cast(out)
