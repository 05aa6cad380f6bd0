"""Golden values on the ten-order fixture, and each check failing on a broken input."""

from decimal import Decimal

import pytest

from cashbridge.operators.ledger import ship_date_required_policy
from cashbridge.plans import diagnostics, quality
from cashbridge.plans.build import Reconciliation
from tests import fixture
from tests.fixture import m, t

BRIDGE = ["920.00", "-310.00", "-80.00", "-40.00", "-70.00", "-75.00", "345.00", "-13.38", "331.62", "-6.12"]


def recon(spark, **faults):
    return Reconciliation.from_raw(fixture.fixture_feeds(spark, **faults))


def bridge_amounts(r):
    return [row["amount"] for row in r.revenue_bridge().orderBy("step").collect()]


def test_kept_payments(spark):
    kept = sorted(r["payment_id"] for r in recon(spark).settlements.collect())
    assert kept == [11, 22, 33, 41, 51, 61, 92, 101]


def test_verdicts(spark):
    got = {r["order_id"]: r["revenue_category"] for r in recon(spark).ledger.collect()}
    assert got == {
        1: "recognisable", 2: "recognisable", 3: "recognisable", 4: "cancelled_but_charged",
        5: "placed_but_charged", 6: "charged_not_shipped", 7: "never_charged", 8: "never_charged",
        9: "recognisable", 10: "charged_not_shipped",
    }


def test_bridge(spark):
    assert bridge_amounts(recon(spark)) == [Decimal(x) for x in BRIDGE]


def test_bridge_by_currency(spark):
    rows = {r["currency"]: r for r in recon(spark).revenue_bridge_by_currency().collect()}
    cols = ["gateway_total", "duplicate_webhooks", "cancelled_but_charged", "placed_but_charged",
            "no_shipping_evidence", "refunds", "defensible_revenue"]
    expected = {
        "USD": ["720.00", "-270.00", "-80.00", "0.00", "0.00", "-75.00", "295.00"],
        "GBP": ["60.00", "0.00", "0.00", "0.00", "-10.00", "0.00", "50.00"],
        "EUR": ["140.00", "-40.00", "0.00", "-40.00", "-60.00", "0.00", "0.00"],
    }
    for cur, values in expected.items():
        assert [rows[cur][c] for c in cols] == [Decimal(v) for v in values]


def test_revenue_by_month(spark):
    rows = [tuple(r) for r in recon(spark).revenue_by_month().collect()]
    import datetime as dt

    assert rows == [
        (dt.date(2024, 1, 1), m("300.00"), m("0.00"), m("75.00"), m("300.00"), m("225.00"), m("-75.00")),
        (dt.date(2024, 2, 1), m("120.00"), m("50.00"), m("0.00"), m("70.00"), m("120.00"), m("50.00")),
        (dt.date(2024, 3, 1), m("0.00"), m("25.00"), m("0.00"), m("-25.00"), m("0.00"), m("25.00")),
    ]


def test_attempts_summary(spark):
    rows = {r["attempt_outcome"]: tuple(r)[1:] for r in recon(spark).payment_attempts_summary().collect()}
    assert rows == {
        "first_time_success": (7, 0, 1.43, m("560.00")),
        "recovered_after_retry": (1, 2, 3.0, m("50.00")),
        "all_attempts_failed": (1, 1, 1.0, m("30.00")),
        "no_payment_attempted": (1, 0, 0.0, m("20.00")),
    }


def test_clock_skew_and_quality_run(spark):
    r = recon(spark)
    skew = diagnostics.order_timestamp_check(r.orders).collect()
    assert [(s["order_id"], s["hours_difference"]) for s in skew] == [(8, -1)]
    run = quality.data_quality_run(r.relations()).collect()
    assert len(run) == 41
    statuses = sorted(x["status"] for x in run)
    assert statuses.count("pass") == 40 and statuses.count("warn") == 1


def test_compare_policies_keeps_cash(spark):
    r = recon(spark)
    rows = diagnostics.compare_policies(r.facts).collect()
    cash = {}
    for row in rows:
        cash[row["policy"]] = cash.get(row["policy"], 0) + row["cash_collected"]
    assert cash == {"either_date": m("610.00"), "ship_date_required": m("610.00")}
    strict = {x["order_id"]: x["revenue_category"] for x in r.with_policy(ship_date_required_policy()).ledger.collect()}
    assert strict[3] == "charged_not_shipped"


def _failing(run, check_type, relation, column=None):
    for row in run:
        if row["check_type"] == check_type and row["relation"] == relation and row["column_name"] == column:
            return row["failures"]
    raise AssertionError("check not found")


def test_second_shipment_fans_out(spark):
    ship = fixture.shipping_rows() + [(99, 1, "air", m("5.00"), "Delivered", t(1, 13, 10), t(1, 16, 10))]
    r = recon(spark, shipping=ship)
    assert bridge_amounts(r)[6] == m("445.00")
    run = quality.data_quality_run(r.relations()).collect()
    assert _failing(run, "unique", "shipping", "order_id") == 1
    assert _failing(run, "unique", "ledger", "order_id") == 1
    assert _failing(run, "bridge_balances", "bridge") == 1


@pytest.mark.parametrize("amount,fails", [("5.00", 1), ("0.01", 0)])
def test_unknown_order_payment(spark, amount, fails):
    pays = fixture.payment_rows() + [(999, 99, "succeeded", m(amount), "USD", "card", m("0.10"), t(3, 1, 0), t(3, 1, 0, 1))]
    r = recon(spark, payments=pays)
    run = quality.data_quality_run(r.relations()).collect()
    assert _failing(run, "relationships", "payments", "order_id") == 1
    assert _failing(run, "bridge_balances", "bridge") == fails


def test_unknown_status_is_reported_but_recognised(spark):
    orders = [("returned",) + o[2:] if o[0] == 1 else o[1:] for o in fixture.ORDERS]
    orders = [(i + 1,) + row for i, row in enumerate(orders)]
    r = recon(spark, orders=fixture.order_rows(orders))
    bad = quality.accepted_value_violations(r.relations()).collect()
    assert [(b["column_name"], b["bad_value"], b["occurrences"]) for b in bad] == [("order_status", "returned", 1)]
    verdict = {x["order_id"]: x["revenue_category"] for x in r.ledger.collect()}
    assert verdict[1] == "recognisable"


def test_empty_feeds(spark):
    r = recon(spark, orders=[], payments=[], refunds=[], shipping=[])
    # Missing fees count as none paid.
    assert bridge_amounts(r) == [None] * 7 + [Decimal(0), None, Decimal(0)]
    assert quality.bridge_balance_check(r.revenue_bridge()).count() == 0
    nulls = {(x["relation"], x["column_name"]): x["null_rows"] for x in quality.not_null_violations(r.relations()).collect()}
    assert nulls[("bridge", "amount")] == 8
    assert r.revenue_by_month().count() == 0 and r.payment_attempts_summary().count() == 0


def test_undated_kept_payment_makes_a_null_month(spark):
    pays = [p if p[0] != 11 else p[:5] + (None,) for p in fixture.PAYMENTS]
    r = recon(spark, payments=fixture.payment_rows(pays))
    rows = {x["month"]: x for x in r.revenue_by_month().collect()}
    assert None in rows and rows[None]["gross_revenue"] == m("0.00")
    import datetime as dt

    assert rows[dt.date(2024, 1, 1)]["gross_revenue"] == m("200.00")


def test_results_do_not_depend_on_partitioning(spark):
    feeds = fixture.fixture_feeds(spark)
    shuffled = type(feeds)(**{k: v.repartition(7) for k, v in feeds.as_dict().items()})
    a = Reconciliation.from_raw(feeds).revenue_bridge().collect()
    b = Reconciliation.from_raw(shuffled).revenue_bridge().collect()
    assert a == b


@pytest.mark.parametrize("hours,status", [(36, "pass"), (37, "warn"), (49, "error")])
def test_freshness_grades_the_orders_feed(spark, hours, status):
    import datetime as dt

    from cashbridge.sources.feeds import RawFeeds

    feeds = fixture.fixture_feeds(spark)
    newest = max(o[5] for o in fixture.ORDERS)
    as_of = (newest + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    rows = {r["feed"]: r for r in quality.feed_freshness_run(feeds, as_of).collect()}
    assert rows["orders"]["status"] == status
    assert rows["orders"]["age_seconds"] == hours * 3600
    empty = RawFeeds(orders=feeds.orders.limit(0), payments=feeds.payments, refunds=feeds.refunds, shipping=feeds.shipping)
    assert {r["feed"]: r["status"] for r in quality.feed_freshness_run(empty, as_of).collect()}["orders"] == "error"
