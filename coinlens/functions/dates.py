"""Calendar helpers; months are ``YYYY-MM`` strings in tables and outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date_col: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp column (UTC session)."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(month: str) -> dt.date:
    year, mon = month.split("-")
    return dt.date(int(year), int(mon), 1)


def shift_month(month: str, offset: int) -> str:
    """Calendar month ``offset`` months from ``month``."""
    start = month_start(month)
    index = start.year * 12 + start.month - 1 + offset
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def month_end(month: str) -> dt.date:
    nxt = month_start(shift_month(month, 1))
    return nxt - dt.timedelta(days=1)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_range(month: str) -> tuple[Column, Column]:
    """Literal first and last day of ``month``, for range filters on ``date``
    that the Parquet reader can use."""
    return F.lit(month_start(month)), F.lit(month_end(month))


def in_month(date_col: Column, month: str) -> Column:
    first, last = month_range(month)
    return date_col.between(first, last)
