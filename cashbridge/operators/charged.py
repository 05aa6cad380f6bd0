"""Charged orders, one row each, with every recognition rule that excludes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = ("cancelled", "placed", "not_shipped")


def charged_orders(orders: DataFrame, settlements: DataFrame, shipping: DataFrame) -> DataFrame:
    """Every order with a kept payment, that payment, and a flag per rule of ``RULES``.

    An order counts as shipped if any of its shipments has a date, so a split
    shipment neither repeats nor excludes it.  An order without a flag is one
    that the ledger calls recognisable.
    """
    shipped = (
        shipping.where("shipped_at IS NOT NULL OR delivered_at IS NOT NULL")
        .select("order_id").distinct().withColumn("shipped", F.lit(True))
    )
    kept = settlements.select("order_id", "payment_amount", "payment_method", F.col("processed_at").alias("paid_at"))
    has_status = lambda status: F.coalesce(F.col("order_status") == status, F.lit(False))
    return (
        orders.select("order_id", "customer_id", "order_status", "currency")
        .join(kept, "order_id")
        .join(shipped, "order_id", "left")
        .select("order_id", "customer_id", "currency", "payment_amount", "payment_method", "paid_at",
                has_status("cancelled").alias("cancelled"), has_status("placed").alias("placed"),
                F.col("shipped").isNull().alias("not_shipped"))
    )
