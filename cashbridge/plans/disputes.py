"""Chargebacks: captures that customers dispute, and what is lost of recognised revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, month_start, ratio
from cashbridge.operators.settlement import successful


def dispute_states(disputes: DataFrame) -> DataFrame:
    """The latest event of every dispute (the highest event id at equal times).

    ``max_by`` combines map-side, so a payment with very many dispute events
    reaches the shuffle as one row per task and dispute.
    """
    event = F.struct("payment_id", "amount", F.lower("event_type").alias("state"))
    latest = F.max_by(event, F.struct("occurred_at", "event_id"))
    return disputes.groupBy("dispute_id").agg(latest.alias("event")).select("dispute_id", "event.*")


def captures(payments: DataFrame) -> DataFrame:
    """Successful payments, rows delivered more than once taken once."""
    return successful(payments).dropDuplicates(["payment_id"])


def _or_zero(amount) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def chargeback_exposure(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Captures, and what is disputed of them, per capture month, currency and method."""
    state = F.col("state")
    per_payment = (
        dispute_states(disputes).where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
            F.sum(F.when(state.isin("opened", "under_review"), F.col("amount"))).alias("open_amount"),
            F.sum(F.when(state == "lost", F.col("amount"))).alias("lost_amount"),
            F.sum(F.when(state == "reversed", F.col("amount"))).alias("reversed_amount"),
            F.lit(True).alias("disputed"),
        )
    )
    sums = (
        captures(payments).join(per_payment, "payment_id", "left")
        .groupBy(month_start("processed_at").alias("month"), "currency", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            _or_zero("payment_amount").alias("captured_amount"),
            F.count("disputed").alias("disputed_captures"),
            *(_or_zero(c).alias(c) for c in ("open_amount", "lost_amount", "reversed_amount")),
        )
    )
    at_stake = F.col("open_amount") + F.col("lost_amount") + F.col("reversed_amount")
    return sums.withColumn("exposure_share", ratio(at_stake, "captured_amount"))


def chargebacks_by_verdict(ledger: DataFrame, payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Recognised revenue per verdict and currency, less what disputes took back.

    The ledger repeats an order for each of its shipments; here it counts once,
    by its recognisable row if it has one.
    """
    taken = dispute_states(disputes).where(F.col("state").isin("lost", "reversed"))
    per_order = (
        taken.join(captures(payments).select("payment_id", "order_id"), "payment_id")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.sum("amount").alias("charged_back"), F.lit(True).alias("disputed"))
    )
    recognisable = F.col("revenue_category") == "recognisable"
    row = F.struct("revenue_category", "currency", "refund_amount", "recognised_revenue")
    orders = (
        ledger.groupBy("order_id").agg(F.max_by(row, F.struct(recognisable, "revenue_category")).alias("row"))
        .select("order_id", "row.*")
    )
    sums = (
        orders.join(per_order, "order_id", "left").groupBy("revenue_category", "currency").agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("disputed").alias("charged_back_orders"),
            _or_zero("charged_back").alias("charged_back"),
            _or_zero(F.when(F.col("disputed"), F.col("refund_amount"))).alias("refunded_too"),
            _or_zero("recognised_revenue").alias("recognised"),
        )
    )
    left = F.when(recognisable, F.col("recognised") - F.col("charged_back")).otherwise(F.lit(0))
    return sums.withColumn("after_chargebacks", left.cast(MONEY_TOTAL))
