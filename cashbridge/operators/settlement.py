"""Settlements: one kept payment per order, and completed refunds per order.

A gateway can log the same capture twice (webhook retries), so the payments
feed holds several successful rows for one order.  The kept row is the
earliest capture; an undated capture ranks after every dated one, and ties go
to the lowest payment id.  The key is the order alone, so a genuine second
instalment of another amount is dropped as well.

Plan: ``row_number`` over (order) filtered to 1 is planned by Catalyst as a
partial ``WindowGroupLimit`` *before* the shuffle, so each map task forwards at
most one candidate per order.  A retry storm that puts a large share of all
payment rows on one order is therefore cut down map-side and never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL

SETTLEMENT_COLUMNS = [
    "payment_id",
    "order_id",
    "payment_amount",
    "currency",
    "payment_method",
    "gateway_fee",
    "attempted_at",
    "processed_at",
]


def successful(payments: DataFrame) -> DataFrame:
    """Staged payment rows whose status is exactly 'succeeded'."""
    return payments.where(F.col("payment_status") == "succeeded")


def settlement_order():
    """Ordering that ranks the kept payment of an order first."""
    return [F.col("processed_at").asc_nulls_last(), F.col("payment_id").asc_nulls_last()]


def keep_first_per_order(candidates: DataFrame) -> DataFrame:
    """The first row per order in settlement order, among rows with settlement columns.

    Also used to merge newly arrived candidates with stored winners: the rule
    is a minimum, so merging in any order and any batch split gives the same
    winner.
    """
    w = Window.partitionBy("order_id").orderBy(*settlement_order())
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*SETTLEMENT_COLUMNS)
    )


def settle_payments(payments: DataFrame) -> DataFrame:
    """Keep each order's earliest successful payment (ties: lowest payment id).

    Rows with a NULL order id form one group and yield one row, as in SQL
    window partitioning.
    """
    return keep_first_per_order(successful(payments).select(*SETTLEMENT_COLUMNS))


def refunds_per_order(refunds: DataFrame) -> DataFrame:
    """Total and earliest time of completed refunds per order.

    Aggregated before any join so that several refunds of one order cannot
    fan the order out.  Repeated rows count each time they appear.
    """
    return (
        refunds.where(F.col("refund_status") == "completed")
        .groupBy("order_id")
        .agg(
            F.sum("refund_amount").cast(MONEY_TOTAL).alias("refund_amount"),
            F.min("refunded_at").alias("first_refunded_at"),
        )
    )
