"""A ten-order shop, made up for the tests, covering every verdict and outcome.

Each order exercises one case: case folding, a double-logged capture across
a month end, retries, rule order, equal-time duplicates, a shipment row with
no dates, all attempts failed, no attempt with clock skew under an hour, an
undated duplicate and a NULL fee.  All times are in 2024.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cashbridge.sources.feeds import RAW_ORDERS, RAW_PAYMENTS, RAW_REFUNDS, RAW_SHIPPING, RawFeeds


def t(month: int, day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


def m(x: str) -> Decimal:
    return Decimal(x)


# order_id, status, amount, currency, created_at, updated_at
ORDERS = [
    (1, "completed", "100.00", "USD", t(1, 10, 10), t(1, 15, 10)),
    (2, "Completed", "200.00", "usd", t(1, 31, 23, 50), t(2, 5, 10)),
    (3, "confirmed", "50.00", "GBP", t(2, 10, 9), t(2, 14, 9)),
    (4, "cancelled", "80.00", "USD", t(1, 20, 12), t(1, 21, 12)),
    (5, "placed", "40.00", "EUR", t(2, 1, 8), t(2, 1, 9)),
    (6, "completed", "60.00", "EUR", t(2, 12, 11), t(2, 16, 11)),
    (7, "cancelled", "30.00", "USD", t(2, 15, 14), t(2, 15, 15)),
    (8, "placed", "20.00", "GBP", t(2, 20, 10, 5), t(2, 20, 9, 55)),
    (9, "completed", "70.00", "USD", t(2, 22, 16), t(2, 25, 16)),
    (10, "confirmed", "10.00", "GBP", t(2, 25, 7), t(2, 25, 8)),
]

# payment_id, order_id, status, amount, fee, processed_at
PAYMENTS = [
    (11, 1, "succeeded", "100.00", "3.20", t(1, 10, 10, 1)),
    (21, 2, "succeeded", "200.00", "6.10", t(2, 1, 0, 5)),
    (22, 2, "SUCCEEDED", "200.00", "6.10", t(1, 31, 23, 55)),
    (31, 3, "failed", "50.00", "0.00", None),
    (32, 3, "failed", "50.00", "0.00", None),
    (33, 3, "succeeded", "50.00", "1.75", t(2, 10, 9, 10)),
    (41, 4, "succeeded", "80.00", "2.62", t(1, 20, 12, 1)),
    (51, 5, "succeeded", "40.00", "1.46", t(2, 1, 8, 1)),
    (52, 5, "succeeded", "40.00", "1.46", t(2, 1, 8, 1)),
    (61, 6, "succeeded", "60.00", "2.04", t(2, 12, 11, 1)),
    (71, 7, "failed", "30.00", "0.00", None),
    (91, 9, "succeeded", "70.00", "2.33", None),
    (92, 9, "succeeded", "70.00", "2.33", t(2, 22, 16, 1)),
    (101, 10, "succeeded", "10.00", None, t(2, 25, 7, 1)),
]

# refund_id, order_id, amount, status, processed_at
REFUNDS = [
    (1, 2, "50.00", "completed", t(2, 10, 10)),
    (2, 2, "25.00", "Completed", t(3, 5, 10)),
    (3, 3, "50.00", "pending", None),
    (4, 4, "60.00", "completed", t(1, 22, 10)),
]

# order_id, shipped_at, delivered_at
SHIPPING = [
    (1, t(1, 12, 10), t(1, 15, 10)),
    (2, t(2, 2, 10), t(2, 5, 10)),
    (3, None, t(2, 14, 9)),
    (5, t(2, 3, 8), None),
    (6, None, None),
    (9, t(2, 24, 16), None),
]


def order_rows(orders=ORDERS):
    return [(oid, oid, st, m(a) if a is not None else None, cur, c, u) for oid, st, a, cur, c, u in orders]


def payment_rows(payments=PAYMENTS, orders=ORDERS):
    info = {o[0]: o for o in orders}
    rows = []
    for pid, oid, st, amount, fee, processed in payments:
        order = info.get(oid)
        currency = order[3] if order else "USD"
        attempted = order[4] if order else t(3, 1, 0)
        rows.append(
            (pid, oid, st, m(amount), currency, "card", m(fee) if fee is not None else None, attempted, processed)
        )
    return rows


def refund_rows(refunds=REFUNDS, orders=ORDERS):
    info = {o[0]: o for o in orders}
    return [
        (rid, oid, None, m(a), info[oid][3], "return", st, info[oid][4], processed)
        for rid, oid, a, st, processed in refunds
    ]


def shipping_rows(shipping=SHIPPING):
    return [
        (oid, oid, "road", m("5.00"), "Delivered" if d else "In_Transit", s, d) for oid, s, d in shipping
    ]


def fixture_feeds(spark, orders=None, payments=None, refunds=None, shipping=None) -> RawFeeds:
    """The fixture as raw feeds; each list may be replaced to inject a fault."""
    return RawFeeds(
        orders=spark.createDataFrame(orders if orders is not None else order_rows(), RAW_ORDERS),
        payments=spark.createDataFrame(payments if payments is not None else payment_rows(), RAW_PAYMENTS),
        refunds=spark.createDataFrame(refunds if refunds is not None else refund_rows(), RAW_REFUNDS),
        shipping=spark.createDataFrame(shipping if shipping is not None else shipping_rows(), RAW_SHIPPING),
    )
