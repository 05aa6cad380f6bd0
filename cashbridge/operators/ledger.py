"""The order revenue ledger: every order, one verdict, the revenue it may recognise.

All joins key on ``order_id``.  The settlement window and the refund
aggregate already leave their outputs hash-partitioned on that key, so the
joins reuse that partitioning and only orders and shipments are shuffled for
them.  No side is forced to broadcast: every feed grows with the number of
orders, so a side is broadcast only under Spark's size threshold (estimated
at planning, or measured at run time with adaptive execution).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL
from cashbridge.operators.settlement import refunds_per_order, settle_payments

VERDICTS = [
    "never_charged",
    "cancelled_but_charged",
    "placed_but_charged",
    "charged_not_shipped",
    "recognisable",
]

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "currency",
    "order_amount",
    "ordered_at",
    "payment_amount",
    "gateway_fee",
    "paid_at",
    "refund_amount",
    "refunded_at",
    "shipped_at",
    "delivered_at",
]

LEDGER_COLUMNS = FACT_COLUMNS + ["revenue_category", "recognised_revenue"]


@dataclass(frozen=True)
class RecognitionPolicy:
    """An ordered list of (verdict, condition); the first matching rule wins.

    ``default`` is the verdict of an order no rule matches.  Conditions are
    Spark column expressions over the order facts.
    """

    name: str
    rules: tuple[tuple[str, Column], ...]
    default: str = "recognisable"

    def verdict(self) -> Column:
        expr = None
        for verdict, condition in self.rules:
            expr = F.when(condition, verdict) if expr is None else expr.when(condition, verdict)
        return F.lit(self.default) if expr is None else expr.otherwise(self.default)


def either_date_policy() -> RecognitionPolicy:
    """Revenue is recognisable once a ship date or a delivery date is known."""
    return RecognitionPolicy(
        name="either_date",
        rules=(
            ("never_charged", F.col("payment_amount").isNull()),
            ("cancelled_but_charged", F.col("order_status") == "cancelled"),
            ("placed_but_charged", F.col("order_status") == "placed"),
            (
                "charged_not_shipped",
                F.col("shipped_at").isNull() & F.col("delivered_at").isNull(),
            ),
        ),
    )


def ship_date_required_policy() -> RecognitionPolicy:
    """Stricter policy: only a ship date is evidence of shipment."""
    return RecognitionPolicy(
        name="ship_date_required",
        rules=(
            ("never_charged", F.col("payment_amount").isNull()),
            ("cancelled_but_charged", F.col("order_status") == "cancelled"),
            ("placed_but_charged", F.col("order_status") == "placed"),
            ("charged_not_shipped", F.col("shipped_at").isNull()),
        ),
    )


def order_facts(
    orders: DataFrame,
    settlements: DataFrame,
    refunds_by_order: DataFrame,
    shipping: DataFrame,
) -> DataFrame:
    """Attach kept payment, completed refund total and shipment times to every order.

    The kept payment and the refund total are at most one row per order.  No
    order is lost; a second shipment row repeats the order, which the grain
    checks report rather than hide.
    """
    pay = settlements.select(
        "order_id",
        "payment_amount",
        "gateway_fee",
        F.col("processed_at").alias("paid_at"),
    )
    ref = refunds_by_order.select(
        "order_id",
        F.col("refund_amount").alias("_refund_total"),
        F.col("first_refunded_at").alias("refunded_at"),
    )
    o = orders.select(
        "order_id", "customer_id", "order_status", "currency", "order_amount", "ordered_at"
    )
    ship = shipping.select("order_id", "shipped_at", "delivered_at")
    joined = o.join(pay, "order_id", "left").join(ref, "order_id", "left").join(ship, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "currency",
        "order_amount",
        "ordered_at",
        "payment_amount",
        "gateway_fee",
        "paid_at",
        F.coalesce(F.col("_refund_total"), F.lit(0).cast(MONEY_TOTAL)).alias("refund_amount"),
        "refunded_at",
        "shipped_at",
        "delivered_at",
    )


def classify_revenue(facts: DataFrame, policy: RecognitionPolicy | None = None) -> DataFrame:
    """Add ``revenue_category`` and ``recognised_revenue`` under ``policy``.

    Recognised revenue is payment less refunds for recognisable rows, else 0.
    Refunds are not capped, so it can be negative.
    """
    policy = policy or either_date_policy()
    category = policy.verdict()
    with_cat = facts.withColumn("revenue_category", category)
    recognised = F.when(
        F.col("revenue_category") == "recognisable",
        F.col("payment_amount") - F.col("refund_amount"),
    ).otherwise(F.lit(0))
    return with_cat.withColumn("recognised_revenue", recognised.cast(MONEY_TOTAL))


def order_revenue_ledger(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    shipping: DataFrame,
    policy: RecognitionPolicy | None = None,
    settlements: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger from staged feeds (settlements may be passed in to reuse them)."""
    settled = settlements if settlements is not None else settle_payments(payments)
    facts = order_facts(orders, settled, refunds_per_order(refunds), shipping)
    return classify_revenue(facts, policy).select(*LEDGER_COLUMNS)
