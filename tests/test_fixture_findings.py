"""Values worked out by hand on the ten-order fixture: diagnostics, findings, follow-ups and user-written checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashbridge.plans import diagnostics, findings, followups, quality
from cashbridge.plans.build import Reconciliation
from cashbridge.plans.user_checks import DEFAULT_CHECKS, UserCheck, run_user_checks
from cashbridge.sources.feeds import read_raw_tables
from tests import fixture
from tests.fixture import m, t


@pytest.fixture(scope="module")
def raw(spark):
    return fixture.fixture_feeds(spark)


@pytest.fixture(scope="module")
def shop(spark, raw):
    return Reconciliation.from_raw(raw).materialize()


def rows(df):
    """Rows as tuples in order of their first columns, ratios rounded to six places."""
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(found, key=lambda r: [str(v) for v in r])


def test_staged_shipments(shop):
    found = {r["order_id"]: tuple(r) for r in shop.shipping.collect()}
    assert len(found) == 6
    assert found[3] == (3, 3, "road", m("5.00"), "delivered", None, t(2, 14, 9))
    assert found[5] == (5, 5, "road", m("5.00"), "in_transit", t(2, 3, 8), None)


def test_feed_counts_and_years(raw):
    assert rows(diagnostics.feed_row_counts(raw)) == [("orders", 10), ("payments", 14), ("refunds", 4), ("shipping", 6)]
    assert rows(diagnostics.timestamp_years(raw)) == [
        ("orders", "created_at", 2024, 10), ("orders", "updated_at", 2024, 10),
        ("payments", "attempted_at", 2024, 14), ("payments", "processed_at", 2024, 10), ("payments", "processed_at", None, 4),
        ("refunds", "processed_at", 2024, 3), ("refunds", "processed_at", None, 1), ("refunds", "requested_at", 2024, 4),
        ("shipping", "delivered_at", 2024, 3), ("shipping", "delivered_at", None, 3),
        ("shipping", "shipped_at", 2024, 4), ("shipping", "shipped_at", None, 2),
    ]


def test_orders_by_status(shop):
    assert [tuple(r)[:3] for r in diagnostics.order_status_breakdown(shop.orders).collect()] == [
        ("completed", 4, m("430.00")), ("cancelled", 2, m("110.00")), ("confirmed", 2, m("60.00")), ("placed", 2, m("60.00")),
    ]
    assert rows(diagnostics.order_status_breakdown(shop.orders))[0][3] == round(110 / 660, 6)


def test_double_logged_payments(shop):
    # Orders 2, 5 and 9 are logged twice: 200 + 40 + 70.
    assert rows(diagnostics.duplicate_payment_summary(shop.payments)) == [(3, 3, m("310.00"))]


def test_cash_by_status_and_what_is_still_held(shop):
    assert rows(diagnostics.cash_by_status(shop.orders, shop.settlements)) == [
        ("cancelled", 1, m("80.00")), ("completed", 4, m("430.00")), ("confirmed", 2, m("60.00")), ("placed", 1, m("40.00")),
    ]
    assert rows(diagnostics.cash_still_held(shop.orders, shop.settlements, shop.refunds_by_order)) == [
        ("cancelled", 1, m("80.00"), m("60.00"), m("20.00")), ("completed", 4, m("430.00"), m("75.00"), m("355.00")),
        ("confirmed", 2, m("60.00"), m("0.00"), m("60.00")), ("placed", 1, m("40.00"), m("0.00"), m("40.00")),
    ]


def test_grain(shop):
    assert rows(diagnostics.grain_check(shop.ledger, "ledger", "order_id")) == [("ledger", "order_id", 10, 10, False)]
    assert rows(diagnostics.grain_check(shop.payments, "payments", "order_id")) == [("payments", "order_id", 14, 9, True)]


def test_shipping_evidence(shop):
    assert rows(diagnostics.shipping_evidence(shop.orders, shop.settlements, shop.shipping)) == [
        ("cancelled", 1, 0, 0, 0, m("80.00")), ("completed", 4, 4, 3, 2, m("60.00")),
        ("confirmed", 2, 1, 0, 1, m("60.00")), ("placed", 1, 1, 1, 0, m("0.00")),
    ]


def test_recognised_by_currency(shop):
    assert rows(diagnostics.recognised_by_currency(shop.ledger)) == [("GBP", 1, m("50.00")), ("USD", 3, m("295.00"))]


def test_clock_skew_and_defects(shop):
    assert rows(diagnostics.worst_clock_skew(shop.orders)) == [(1, 8, "placed", t(2, 20, 10, 5), t(2, 20, 9, 55), -1)]
    # Order 3 lacks a ship date, 8 went back in time, 4 was cancelled and charged, 7 and 8 never paid.
    assert rows(diagnostics.data_defect_summary(shop.orders, shop.settlements, shop.shipping)) == [(1, 1, 1, 2)]


def test_leakage(shop):
    found = {r["currency"]: tuple(r)[2:6] for r in findings.leakage_summary(shop.ledger, shop.payments, shop.settlements).collect()}
    assert found == {
        "USD": (m("720.00"), m("295.00"), m("425.00"), m("11.63")), "GBP": (m("60.00"), m("50.00"), m("10.00"), m("1.75")),
        "EUR": (m("140.00"), m("0.00"), m("140.00"), m("0.00")), None: (m("920.00"), m("345.00"), m("575.00"), m("13.38")),
    }


def test_improper_charges(shop):
    assert rows(findings.improper_charge_exposure(shop.ledger)) == [
        ("cancelled", 2, 1, 0.5, m("80.00"), m("60.00"), 0.75, m("20.00"), m("2.62")),
        ("placed", 2, 1, 0.5, m("40.00"), m("0.00"), 0.0, m("40.00"), m("1.46")),
    ]


def test_refund_timing_fees_and_recovery(shop):
    # Both refunds of order 2 follow its January sale in later months; the second comes after February.
    assert rows(findings.refund_timing(shop.ledger, shop.refunds, "2024-02-29")) == [(3, 2, 0.666667, m("25.00"))]
    # 2.9 % of 75.00 is 2.175.
    assert rows(findings.fees_on_refunds(shop.ledger)) == [(m("75.00"), m("2.18"))]
    assert rows(findings.payment_recovery(shop.attempts)) == [(2, 1, 0.5, m("30.00"))]


def test_invariants(shop):
    found = quality.invariant_checks(shop.ledger, shop.settlements, shop.attempts, shop.revenue_bridge(),
                                     shop.revenue_bridge_by_currency(), shop.revenue_by_month())
    assert rows(found) == [
        ("currencies_sum_to_total", m("345.00"), m("345.00"), True), ("distortion_nets_to_zero", Decimal(0), Decimal(0), True),
        ("ledger_cash_equals_settled", m("610.00"), m("610.00"), True), ("never_charged_split", Decimal(2), Decimal(2), True),
    ]


def test_refunds_due(shop):
    due = followups.refunds_due(shop.orders, shop.settlements, shop.refunds)
    assert rows(due.select("order_id", "charged", "returned", "in_progress", "owed")) == [
        (4, m("80.00"), m("60.00"), m("0.00"), m("20.00")), (5, m("40.00"), m("0.00"), m("0.00"), m("40.00")),
    ]


def test_next_order_after_a_failed_one(spark):
    orders = [(o[0], 1, *o[2:]) for o in fixture.order_rows()]
    r = Reconciliation.from_raw(fixture.fixture_feeds(spark, orders=orders))
    found = followups.failed_order_reorders(r.orders, r.attempts, r.settlements)
    assert rows(found.select("order_id", "next_order_id", "next_order_amount", "hours_between")) == [(7, 9, m("70.00"), 170)]


def test_restatement_since_a_close(shop):
    def report(as_of):
        return followups.close_restatement(shop.orders, shop.payments, shop.refunds, shop.shipping, as_of)

    # The second refund of order 2 came after the close.
    found = {(r["currency"], r["closed_category"]): tuple(r)[3:] for r in report("2024-02-15 00:00:00").collect()}
    assert found[("USD", "recognisable")] == (2, m("250.00"), m("225.00"), m("-25.00"))
    assert sum(n for n, *_ in found.values()) == 6
    assert report("2030-01-01").where((F.col("restated") != 0) | (F.col("closed_category") != F.col("current_category"))).count() == 0


def test_checks_written_by_users_over_catalog_tables(spark, raw):
    names = {feed: f"shop_{feed}" for feed in raw.as_dict()}
    for feed, name in names.items():
        raw.feed(feed).createOrReplaceTempView(name)
    relations = Reconciliation.from_raw(read_raw_tables(spark, names)).relations()
    own = [
        UserCheck("unknown_column", "warn", "SELECT no_such_column FROM {orders}"),
        UserCheck("fails_on_a_row", "error", "SELECT CAST(order_status AS INT) AS n FROM {orders}"),
        UserCheck("large_orders", "error", "SELECT * FROM {ledger} WHERE order_amount >= 100"),
        UserCheck("odd_currency", "error", "SELECT * FROM {orders} WHERE NOT currency RLIKE '^[A-Z]{3}$'"),
        UserCheck("raises", "warn", lambda relations: 1 / 0),
    ]
    assert rows(run_user_checks(spark, relations, [*DEFAULT_CHECKS, *own])) == [
        ("bridge_balances", "error", 0, "pass"), ("delivery_has_ship_date", "warn", 1, "warn"),
        ("fails_on_a_row", "error", None, "fail"), ("large_orders", "error", 2, "fail"),
        ("odd_currency", "error", 0, "pass"), ("order_timestamps_sane", "warn", 1, "warn"), ("raises", "warn", None, "fail"),
        ("refunds_within_payment", "error", 0, "pass"),
        ("unknown_column", "warn", None, "fail"),
    ]
    with pytest.raises(ValueError):
        run_user_checks(spark, relations, [own[0], own[0]])
    with pytest.raises(ValueError):
        run_user_checks(spark, relations, [UserCheck("x", "fatal", "SELECT 1")])
