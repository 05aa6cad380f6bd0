"""Deduction shares, leakage drivers, recovery curves, paths and keys on small tables worked out by hand."""

import datetime as dt
from itertools import combinations

import pytest

from cashbridge import jobs
from cashbridge.operators.charged import charged_orders
from cashbridge.plans.build import Reconciliation
from cashbridge.plans.deductions import deduction_rule_shares, leakage_drivers
from cashbridge.plans.key_discovery import _hashed, feed_keys
from cashbridge.plans.recovery import order_paths, recovery_time_curve
from tests.conftest import data_folder
from tests.fixture import fixture_feeds, m


@pytest.fixture(scope="module")
def shop(spark):
    return Reconciliation.from_raw(fixture_feeds(spark))


def test_rules_share_what_several_of_them_exclude(shop):
    found = deduction_rule_shares(charged_orders(shop.orders, shop.settlements, shop.shipping)).collect()
    rows = {(r.currency, r.rule): tuple(r)[2:] for r in found}
    # Order 4 is cancelled and unshipped, 5 placed but shipped, 6 and 10 unshipped only.
    assert rows == {
        ("USD", "cancelled"): (1, m("80.00"), m("0.00"), m("40.00")),
        ("USD", "not_shipped"): (1, m("80.00"), m("0.00"), m("40.00")),
        ("EUR", "placed"): (1, m("40.00"), m("40.00"), m("40.00")),
        ("EUR", "not_shipped"): (1, m("60.00"), m("60.00"), m("60.00")),
        ("GBP", "not_shipped"): (1, m("10.00"), m("10.00"), m("10.00")),
    }


def test_pruned_search_finds_the_best_segments_of_the_full_cube(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.01"))
    charged = jobs._charged(r)
    for min_orders, top in ((3, 15), (20, 3)):
        found = leakage_drivers(charged, r.refunds_by_order, min_orders, top).collect()
        cells = leaking_rows(charged, r)
        assert {(x.currency, x.position): (x.payment_method, x.month, x.customer_id, x.orders) for x in found} == \
            best_segments(cells, min_orders, top)


def leaking_rows(charged, r):
    refunds = {x.order_id: x.refund_amount for x in r.refunds_by_order.collect()}
    for x in charged.where("currency IS NOT NULL").collect():
        excluded = x.cancelled or x.placed or x.not_shipped
        month = x.paid_at and x.paid_at.date().replace(day=1)
        yield x.currency, (x.payment_method, month, x.customer_id), x.payment_amount, x.payment_amount if excluded else refunds.get(x.order_id, 0)


def best_segments(rows, min_orders, top):
    totals, segments = {}, {}
    for currency, values, cash, leakage in rows:
        sums = totals.setdefault(currency, [0, 0])
        sums[0], sums[1] = sums[0] + cash, sums[1] + leakage
        for size in (1, 2, 3):
            for chosen in combinations(range(3), size):
                if all(values[i] is not None for i in chosen):
                    key = (currency, tuple(values[i] if i in chosen else None for i in range(3)))
                    s = segments.setdefault(key, [0, 0, 0])
                    s[0], s[1], s[2] = s[0] + 1, s[1] + cash, s[2] + leakage
    best = {}
    for currency, (cash, leakage) in totals.items():
        rated = []
        for (c, values), (n, charged, lost) in segments.items():
            excess = float(lost) - float(charged) * float(leakage) / float(cash)
            if c == currency and n >= min_orders and excess > 0:
                last = [(v is None, v if v is not None else 0) for v in values]
                rated.append((-excess, sum(v is not None for v in values), last, values, n))
        best |= {(currency, i + 1): (*x[3], x[4]) for i, x in enumerate(sorted(rated, key=lambda x: x[:3])[:top])}
    return best


def test_recovery_curve_counts_open_orders_while_they_are_watched(spark):
    start, hour = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    payment = lambda i, order, status, at, method="card": (i, order, status, method, start + at)
    rows = [
        payment(1, 1, "failed", 0 * hour), payment(2, 1, "succeeded", 1 * hour),
        payment(3, 2, "failed", 0 * hour), payment(4, 2, "failed", 1 * hour, "wallet"), payment(5, 2, "succeeded", 5 * hour),
        payment(6, 3, "failed", 8 * hour), payment(7, 4, "failed", 0 * hour), payment(7, 4, "failed", 0 * hour),
        payment(8, 5, "succeeded", 0 * hour), payment(9, 5, "failed", 0 * hour), payment(10, None, "failed", 0 * hour),
        payment(11, 6, "failed", 0 * hour, "wallet"), payment(12, 6, "succeeded", 1 * hour, "wallet"),
    ]
    feed = spark.createDataFrame(rows, "payment_id long, order_id long, payment_status string, payment_method string, attempted_at timestamp_ntz")
    found = {(r.payment_method, r.hours): tuple(r)[2:] for r in recovery_time_curve(feed, "2024-01-01 10:00:00").collect()}
    # Order 3 is watched for two hours only, so three orders are at risk after five.
    assert found["card", 0.25] == (4, 0, 1.0)
    assert found["card", 1.0] == (4, 1, pytest.approx(3 / 4))
    assert found["card", 6.0] == (4, 2, pytest.approx(3 / 4 * 1 / 2))
    assert found["wallet", 1.0] == (1, 1, 0.0)
    assert len(found) == 12


def test_paths_follow_the_clock(spark, shop):
    disputes = spark.createDataFrame([(11, dt.datetime(2024, 1, 11))], "payment_id long, occurred_at timestamp_ntz")
    found = {(r.order_status, r.path): r.orders for r in order_paths(
        shop.orders, shop.payments, shop.refunds, shop.shipping, disputes, shop.settlements).collect()}
    assert found["completed", "ordered > paid > disputed > shipped > delivered"] == 1
    # Order 2 was delivered on the fifth and first refunded on the tenth.
    assert found["completed", "ordered > paid > shipped > delivered > refunded"] == 1
    assert found["cancelled", "ordered > failed"] == 1
    assert sum(found.values()) == 10


def test_keys_equal_a_search_of_all_column_sets(spark):
    rows = [(i // 2, i % 2, "a" if i % 3 else None, "x", m("1.00")) for i in range(40)] + [(0, 0, None, "x", m("1.00"))] * 3
    rows += [(5, 1, "a", "y", m("2.00")), (5, 1, "a ", "y", m("2.00"))]
    table = spark.createDataFrame(rows, "one long, two long, three string, four string, money decimal(18,2)")
    for share in (0.0, 0.02, 0.1, 0.5):
        assert set(feed_keys(table, share)) == all_keys(set(rows), ["one", "two", "three", "four"], share)
    assert feed_keys(table.limit(0)) == []


def test_key_search_shuffles_short_hashes(spark):
    rows = spark.createDataFrame([("a" * 100, None), (None, "a" * 100)], "one string, two string")
    found = _hashed(rows, [("one",), ("one", "two")]).collect()
    assert {len(r["values"]) for r in found} == {16}
    assert len({tuple(r) for r in found}) == 4


def all_keys(rows, names, share):
    keys = {}
    for size in range(1, len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            groups = {}
            for row in rows:
                groups.setdefault(tuple(row[i] for i in chosen), []).append(row)
            colliding = sum(len(g) for g in groups.values() if len(g) > 1)
            if colliding <= share * len(rows) and not any(set(k) < set(chosen) for k in keys):
                keys[chosen] = colliding
    return {(", ".join(names[i] for i in k), len(rows), n) for k, n in keys.items()}
