"""Reference-rate lookup: the latest published rate on or before a date.

An as-of lookup is turned into an equi-join.  The published rates are
expanded into a daily calendar per currency (each day carries the rate in
effect: the latest rate date on or before it), and a date past the last
published day is clamped to it.  The calendar's size is bounded by the number
of days between the first and last published rate times the number of
currencies - it does not grow with the payments - so it is broadcast, and the
payment side is never shuffled for the lookup.

US dollars convert at 1 without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL

BASE_CURRENCY = "USD"


def rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """(currency, day) -> rate in effect, for every day from a currency's first to last rate."""
    rates = fx_rates.dropDuplicates(["currency", "rate_date"])
    w = Window.partitionBy("currency").orderBy("rate_date")
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(w), 1), F.col("rate_date"))
    spans = rates.select("currency", "rate_date", "usd_per_unit", until.alias("_until"))
    return spans.select(
        "currency",
        F.explode(F.sequence("rate_date", "_until")).alias("day"),
        F.col("rate_date").alias("rate_in_effect"),
        "usd_per_unit",
    )


def rate_bounds(fx_rates: DataFrame) -> DataFrame:
    """Last published rate date per currency."""
    return fx_rates.groupBy("currency").agg(F.max("rate_date").alias("_last_rate_date"))


def with_rate(df: DataFrame, fx_rates: DataFrame, currency: str, day: Column, prefix: str = "") -> DataFrame:
    """Add ``<prefix>usd_per_unit`` and ``<prefix>rate_date`` for each row's currency and day.

    Both are NULL when the currency is NULL, unknown, or the day precedes the
    first published rate.  USD rows get 1 and their own day.
    """
    calendar = rate_calendar(fx_rates)
    bounds = rate_bounds(fx_rates)
    keyed = df.withColumn(f"{prefix}_day", day).join(
        F.broadcast(bounds).withColumnRenamed("currency", f"{prefix}_bcur"),
        F.col(currency) == F.col(f"{prefix}_bcur"),
        "left",
    )
    lookup_day = F.least(F.col(f"{prefix}_day"), F.col("_last_rate_date"))
    keyed = keyed.withColumn(f"{prefix}_lookup", lookup_day).drop(f"{prefix}_bcur", "_last_rate_date")
    cal = calendar.select(
        F.col("currency").alias(f"{prefix}_ccur"),
        F.col("day").alias(f"{prefix}_cday"),
        F.col("rate_in_effect").alias(f"{prefix}_rin"),
        F.col("usd_per_unit").alias(f"{prefix}_rate"),
    )
    joined = keyed.join(
        F.broadcast(cal),
        (F.col(currency) == F.col(f"{prefix}_ccur")) & (F.col(f"{prefix}_lookup") == F.col(f"{prefix}_cday")),
        "left",
    )
    is_base = F.col(currency) == BASE_CURRENCY
    rate = F.when(is_base, F.lit(1).cast("decimal(18,6)")).otherwise(F.col(f"{prefix}_rate"))
    rate_date = F.when(is_base, F.col(f"{prefix}_day")).otherwise(F.col(f"{prefix}_rin"))
    return joined.withColumn(f"{prefix}usd_per_unit", rate).withColumn(
        f"{prefix}rate_date", rate_date
    ).drop(
        f"{prefix}_day", f"{prefix}_lookup", f"{prefix}_ccur", f"{prefix}_cday",
        f"{prefix}_rin", f"{prefix}_rate",
    )


def to_usd(amount: Column, rate: Column) -> Column:
    """``amount`` times ``rate``, rounded half away from zero to cents (NULL without a rate).

    decimal(19,2) times decimal(18,6) is exact at eight decimals in 38 digits,
    so the only rounding is the final one to cents.
    """
    return F.round(amount.cast("decimal(19,2)") * rate.cast("decimal(18,6)"), 2).cast(MONEY_TOTAL)
