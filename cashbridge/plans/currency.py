"""Reports restated in US dollars with daily reference rates.

Money is kept in each row's own currency everywhere else; these reports
convert row by row at the rate in effect on the row's own date, then round
each converted amount to cents before summing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, month_start, total
from cashbridge.operators.fx import rate_calendar, rate_bounds, to_usd, with_rate
from cashbridge.operators.settlement import successful

RATED_CURRENCIES = ["GBP", "EUR"]


def fx_rate_gaps(payments: DataFrame, fx_rates: DataFrame, currencies=RATED_CURRENCIES) -> DataFrame:
    """Days on which captured payments need a rate that is not published for that date."""
    days = (
        successful(payments)
        .where(F.col("processed_at").isNotNull() & F.col("currency").isin(*currencies))
        .groupBy("currency", F.to_date("processed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            total("payment_amount").alias("amount"),
        )
    )
    published = fx_rates.select("currency", F.col("rate_date").alias("day")).distinct()
    gaps = days.join(F.broadcast(published), ["currency", "day"], "left_anti")
    calendar = rate_calendar(fx_rates)
    bounds = rate_bounds(fx_rates)
    keyed = gaps.join(F.broadcast(bounds), "currency", "left").withColumn(
        "_lookup", F.least("day", "_last_rate_date")
    )
    cal = calendar.select(
        F.col("currency").alias("_ccur"),
        F.col("day").alias("_cday"),
        F.col("rate_in_effect").alias("fallback_date"),
    )
    found = keyed.join(
        F.broadcast(cal),
        (F.col("currency") == F.col("_ccur")) & (F.col("_lookup") == F.col("_cday")),
        "left",
    )
    return found.select("currency", "day", "payments", "amount", "fallback_date")


def revenue_restated_usd(ledger: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Recognised revenue by month of payment, restated in US dollars."""
    rows = ledger.where(
        (F.col("revenue_category") == "recognisable") & F.col("paid_at").isNotNull()
    ).select("currency", "paid_at", "recognised_revenue")
    rated = with_rate(rows, fx_rates, "currency", F.to_date("paid_at"))
    usd = to_usd(F.col("recognised_revenue"), F.col("usd_per_unit"))
    return rated.groupBy(month_start("paid_at").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(usd).cast(MONEY_TOTAL).alias("recognised_usd"),
        F.count_if(F.col("usd_per_unit").isNull()).cast("bigint").alias("unconverted_rows"),
    )


def _conv_sum(value: Column, cond: Column) -> Column:
    """Sum of converted ``value`` over convertible rows where ``cond`` holds."""
    return F.sum(F.when(cond & F.col("usd_per_unit").isNotNull(), to_usd(value, F.col("usd_per_unit"))))


def _skipped(cond: Column) -> Column:
    return F.count_if(cond & F.col("usd_per_unit").isNull()).cast("bigint")


def bridge_restated_usd(
    ledger: DataFrame, payments: DataFrame, settlements: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """The ten-step bridge with every contributing amount converted at its own date's rate.

    Payment rows (steps 1-2) convert in their own currency at the date of the
    attempt; ledger rows at the order's currency and order date.  Rows that
    cannot be converted are left out of every step and counted per step.
    """
    amount = F.col("payment_amount")
    gateway = with_rate(
        successful(payments).select("currency", "attempted_at", "payment_amount"),
        fx_rates, "currency", F.to_date("attempted_at"),
    ).agg(
        _conv_sum(amount, F.lit(True)).alias("g"),
        _skipped(F.lit(True)).alias("g_skip"),
    )
    kept = with_rate(
        settlements.select("currency", "attempted_at", "payment_amount"),
        fx_rates, "currency", F.to_date("attempted_at"),
    ).agg(
        _conv_sum(amount, F.lit(True)).alias("d"),
        _skipped(F.lit(True)).alias("d_skip"),
    )
    cat = F.col("revenue_category")
    rec = cat == "recognisable"
    fee = F.coalesce(F.col("gateway_fee"), F.lit(0))
    led = with_rate(
        ledger.select(
            "currency", "ordered_at", "revenue_category", "payment_amount",
            "refund_amount", "recognised_revenue", "gateway_fee",
        ),
        fx_rates, "currency", F.to_date("ordered_at"),
    ).agg(
        _conv_sum(amount, cat == "cancelled_but_charged").alias("s3"),
        _conv_sum(amount, cat == "placed_but_charged").alias("s4"),
        _conv_sum(amount, cat == "charged_not_shipped").alias("s5"),
        _conv_sum(F.col("refund_amount"), rec).alias("s6"),
        _conv_sum(F.col("recognised_revenue"), F.lit(True)).alias("s7"),
        _conv_sum(fee, rec).alias("s8"),
        _conv_sum(fee, ~rec).alias("s10"),
        _skipped(cat == "cancelled_but_charged").alias("k3"),
        _skipped(cat == "placed_but_charged").alias("k4"),
        _skipped(cat == "charged_not_shipped").alias("k5"),
        _skipped(rec).alias("k6"),
        _skipped(F.lit(True)).alias("k7"),
        _skipped(rec).alias("k8"),
        _skipped(~rec).alias("k10"),
    )
    row = gateway.crossJoin(kept).crossJoin(led)
    c = F.col
    steps = [
        (1, c("g"), c("g_skip")),
        (2, -(c("g") - c("d")), c("g_skip") + c("d_skip")),
        (3, -c("s3"), c("k3")),
        (4, -c("s4"), c("k4")),
        (5, -c("s5"), c("k5")),
        (6, -c("s6"), c("k6")),
        (7, c("s7"), c("k7")),
        (8, -c("s8"), c("k8")),
        (9, c("s7") - c("s8"), c("k7")),
        (10, -c("s10"), c("k10")),
    ]
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(step).cast("int").alias("step"),
                        value.cast(MONEY_TOTAL).alias("amount_usd"),
                        skipped.cast("bigint").alias("skipped_rows"),
                    )
                    for step, value, skipped in steps
                ]
            )
        )
    )
