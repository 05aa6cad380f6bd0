"""Staging: rename and case-fold the raw feeds.

Staging never filters, joins, trims or corrects.  Categories are case-folded
with Unicode case mapping so that 'Completed' and 'COMPLETED' meet 'completed',
but white space is kept, so 'completed ' stays a distinct (and invalid) value
that the accepted-values check reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashbridge.sources.feeds import RawFeeds


# Each projection is written as SQL expressions: one call per column when the
# plan is built, rather than one per function in a Column chain.


def stage_orders(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "order_id",
        "customer_id",
        "lower(order_status) AS order_status",
        "order_amount",
        "upper(currency) AS currency",
        "created_at AS ordered_at",
        "updated_at AS status_updated_at",
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "payment_id",
        "order_id",
        "lower(payment_status) AS payment_status",
        "amount AS payment_amount",
        "upper(currency) AS currency",
        "lower(payment_method) AS payment_method",
        "gateway_fee",
        "attempted_at",
        "processed_at",
    )


def stage_refunds(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "refund_id",
        "order_id",
        "payment_id",
        "refund_amount",
        "upper(currency) AS currency",
        "lower(refund_reason) AS refund_reason",
        "lower(refund_status) AS refund_status",
        "requested_at",
        "processed_at AS refunded_at",
    )


def stage_shipping(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "shipment_id",
        "order_id",
        "lower(carrier) AS carrier",
        "shipping_cost",
        "lower(status) AS shipment_status",
        "shipped_at",
        "delivered_at",
    )


STAGERS = {
    "orders": stage_orders,
    "payments": stage_payments,
    "refunds": stage_refunds,
    "shipping": stage_shipping,
}


class StagedFeeds:
    """The four feeds after staging, each staged on first use."""

    def __init__(self, raw: RawFeeds):
        self._raw = raw
        self._frames: dict[str, DataFrame] = {}

    def feed(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = STAGERS[name](self._raw.feed(name))
        return self._frames[name]

    @property
    def orders(self) -> DataFrame:
        return self.feed("orders")

    @property
    def payments(self) -> DataFrame:
        return self.feed("payments")

    @property
    def refunds(self) -> DataFrame:
        return self.feed("refunds")

    @property
    def shipping(self) -> DataFrame:
        return self.feed("shipping")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.feed(name) for name in STAGERS}


def stage_all(raw: RawFeeds) -> StagedFeeds:
    return StagedFeeds(raw)
