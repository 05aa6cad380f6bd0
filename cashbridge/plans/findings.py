"""Headline findings: how much revenue leaks, where, and what it costs.

These restate the reconciliation's conclusions as queries, so the figures in a
client memo come from the same ledger as the reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, cents, count_where, month_start, ratio, total
from cashbridge.plans.reports import captured_cash, ledger_steps


def _recognisable(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("revenue_category") == "recognisable")


def leakage_summary(ledger: DataFrame, payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Overstatement of gateway cash over recognised revenue, per currency and overall.

    Per-currency rows are those of the bridge by currency, with the fees of
    recognisable orders.  The overall row adds them up, while its fees cover
    every currency in the ledger.  Each ledger currency contributes to its own
    row and to the overall one, so the ledger is read once.
    """
    joined = ledger_steps(ledger, "currency").join(captured_cash(payments, settlements, "currency"), "currency", "left")
    reported = F.col("gateway_total").isNotNull() & F.col("defensible_revenue").isNotNull()

    def part(currency: Column, is_total: bool) -> Column:
        return F.struct(currency.alias("currency"), F.lit(is_total).alias("is_total"), reported.alias("reported"))

    sums = (
        joined.select("*", F.explode(F.array(part(F.col("currency"), False), part(F.lit(None), True))).alias("row"))
        .where("row.is_total OR row.reported")
        .groupBy("row.currency", "row.is_total")
        .agg(
            F.sum(F.when(reported, F.col("gateway_total"))).alias("gateway_total"),
            F.sum(F.when(reported, F.col("defensible_revenue"))).alias("defensible_revenue"),
            F.coalesce(F.sum(-F.col("fees_on_revenue")), F.lit(0)).alias("fees"),
        )
    )
    rows = sums.withColumn("overstatement", F.col("gateway_total") - F.col("defensible_revenue"))
    return rows.select(
        "currency",
        "is_total",
        cents("gateway_total").alias("gateway_total"),
        cents("defensible_revenue").alias("defensible_revenue"),
        cents("overstatement").alias("overstatement"),
        cents("fees").alias("fees"),
        ratio("overstatement", "gateway_total").alias("overstatement_share"),
        ratio("overstatement", "defensible_revenue").alias("share_of_recognised"),
        ratio("fees", "defensible_revenue").alias("fee_rate"),
    )


def improper_charge_exposure(ledger: DataFrame) -> DataFrame:
    """For cancelled and placed orders: charges, cash returned, cash kept, fees lost."""
    charged = F.col("payment_amount").isNotNull()
    grouped = (
        ledger.where(F.col("order_status").isin("cancelled", "placed"))
        .groupBy("order_status")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count("payment_amount").cast("bigint").alias("charged_orders"),
            total("payment_amount").alias("cash_charged"),
            total(F.when(charged, F.col("refund_amount")).otherwise(F.lit(0))).alias("cash_returned"),
            total(
                F.when(charged, F.coalesce(F.col("gateway_fee"), F.lit(0))).otherwise(F.lit(0))
            ).alias("fees_lost"),
        )
    )
    return grouped.select(
        "order_status",
        "orders",
        "charged_orders",
        ratio("charged_orders", "orders").alias("charged_share"),
        cents("cash_charged").alias("cash_charged"),
        cents("cash_returned").alias("cash_returned"),
        ratio("cash_returned", "cash_charged").alias("returned_share"),
        cents(F.col("cash_charged") - F.col("cash_returned")).alias("never_returned"),
        cents("fees_lost").alias("fees_lost"),
    )


def completed_refunds(refunds: DataFrame) -> DataFrame:
    return refunds.where(F.col("refund_status") == "completed")


def refund_timing(ledger: DataFrame, refunds: DataFrame, period_end: dt.date | str = "2025-12-31") -> DataFrame:
    """Completed refunds landing in a later month than the sale, and after a period closes."""
    end = F.lit(str(period_end)).cast("date")
    sales = ledger.where(F.col("paid_at").isNotNull()).select(
        "order_id", "paid_at", "revenue_category"
    )
    joined = completed_refunds(refunds).select("order_id", "refund_amount", "refunded_at").join(
        sales, "order_id"
    )
    later = month_start("refunded_at") > month_start("paid_at")
    after_close = (
        (F.col("revenue_category") == "recognisable")
        & (F.to_date("paid_at") <= end)
        & (F.to_date("refunded_at") > end)
    )
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        count_where(later).alias("later_month"),
        total(F.when(after_close, F.col("refund_amount")).otherwise(F.lit(0))).alias("_after"),
    ).select(
        "refunds",
        "later_month",
        ratio("later_month", "refunds").alias("later_month_share"),
        cents("_after").alias("after_close_amount"),
    )


def fees_on_refunds(ledger: DataFrame, rate: float | str = "0.029") -> DataFrame:
    """Estimated fees paid on refunded money: ``rate`` times refunds on recognisable orders."""
    refunds = _recognisable(ledger).agg(total("refund_amount").alias("r"))
    rate_col = F.lit(str(rate)).cast("decimal(10,6)")
    return refunds.select(
        cents("r").alias("refunds_on_recognisable"),
        cents(F.col("r") * rate_col).alias("estimated_fees"),
    )


def payment_recovery(attempts: DataFrame) -> DataFrame:
    """Orders with a failed attempt, how many recovered, and value never collected."""
    outcome = F.col("attempt_outcome")
    agg = attempts.agg(
        count_where(F.col("failed_attempts") > 0).alias("orders_with_failure"),
        count_where(outcome == "recovered_after_retry").alias("recovered"),
        total(F.when(outcome == "all_attempts_failed", F.col("order_amount"))).alias("_lost"),
    )
    return agg.select(
        "orders_with_failure",
        "recovered",
        ratio("recovered", "orders_with_failure").alias("recovery_rate"),
        cents("_lost").alias("never_collected"),
    )
