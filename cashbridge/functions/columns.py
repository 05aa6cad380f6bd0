"""Column expressions shared by every report.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c: str | Column) -> Column:
    """A money sum widened to decimal(38,2); NULL over no rows."""
    return F.sum(col_(c)).cast(MONEY_TOTAL)


def cents(c: str | Column) -> Column:
    """Round a money value half away from zero to cents as decimal(38,2).

    Spark's ``round`` on decimals rounds half up (away from zero), which is the
    accounting convention; ``bround`` would round half to even.
    """
    return F.round(col_(c).cast(MONEY_TOTAL), 2).cast(MONEY_TOTAL)


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` where ``cond`` holds, 0 elsewhere; NULL only on empty input."""
    return F.sum(F.when(cond, col_(value)).otherwise(F.lit(0))).cast(MONEY_TOTAL)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 on empty input)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(0).cast(MONEY))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date.

    Going through ``to_date`` keeps the result independent of the session time
    zone for zoneless timestamps.
    """
    return F.trunc(F.to_date(col_(ts)), "month")


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``.

    24 times the difference in calendar dates plus the difference in the hour of
    day, so 10:05 to 09:55 on the same day is -1 and 10:05 to 10:01 is 0.
    """
    s, e = col_(start), col_(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return (days * 24 + (F.hour(e) - F.hour(s)).cast("bigint")).cast("bigint")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", col_(start), col_(end)).cast("bigint")


def fractional_hours(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in hours, as a fraction."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, as a fraction."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return micros.cast("double") / F.lit(86_400_000_000.0)
