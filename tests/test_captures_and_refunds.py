"""Second charges, refunds per capture, and refunds still to come."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashbridge import jobs
from cashbridge.operators.allocation import refund_allocation
from cashbridge.operators.second_charges import second_charge_review
from cashbridge.plans.build import Reconciliation
from cashbridge.plans.reserve import refund_reserve
from tests.conftest import data_folder
from tests.fixture import m

PAYMENT = ("payment_id long, order_id long, payment_status string, payment_amount decimal(18,2), currency string, "
           "payment_method string, gateway_fee decimal(18,2), attempted_at timestamp_ntz, processed_at timestamp_ntz")
REFUND = ("refund_id long, order_id long, refund_amount decimal(18,2), refund_status string, refunded_at timestamp_ntz")
START = dt.datetime(2024, 3, 1, 12)


def capture(payment_id, order_id, amount="50.00", after=dt.timedelta(0), status="succeeded", dated=True, method="card"):
    at = START + after
    return (payment_id, order_id, status, m(amount), "USD", method, m("1.00"), at, at if dated else None)


def planted(orders):
    """Made-up feed: of every ten orders with a further charge, one pays an instalment a month later."""
    rows = []
    for i in range(orders):
        rows.append(capture(10 * i, i))
        if i % 10 == 0:
            rows.append(capture(10 * i + 1, i, "50.00" if i % 20 else "35.00", dt.timedelta(days=28 + i % 5)))
        else:
            rows.append(capture(10 * i + 1, i, after=dt.timedelta(seconds=7 * i), dated=i % 3 > 0))
    return rows


@pytest.mark.parametrize("orders", [20, 400])
def test_instalments_survive_and_double_logs_go(spark, orders):
    verdicts = {r.payment_id: r.verdict for r in second_charge_review(spark.createDataFrame(planted(orders), PAYMENT)).collect()}
    assert len(verdicts) == orders
    instalments = [verdicts[10 * i + 1] for i in range(0, orders, 10)]
    logs = [v for p, v in verdicts.items() if p % 100 != 1]
    assert instalments.count("second_charge") >= 0.95 * len(instalments)
    assert logs.count("double_log") >= 0.95 * len(logs)


def test_a_feed_of_double_logs_only_has_no_second_charge(spark):
    rows = [r for i in range(60) for r in (capture(2 * i, i), capture(2 * i + 1, i, after=dt.timedelta(seconds=i * i)))]
    assert {r.verdict for r in second_charge_review(spark.createDataFrame(rows, PAYMENT)).collect()} == {"double_log"}


def test_candidates_and_kept_payments_are_all_captures_once(spark):
    location = data_folder("odd")
    r = Reconciliation.from_location(spark, location)
    found = jobs.second_charge_review(spark, location).select("payment_id").collect()
    kept = r.settlements.where("order_id IS NOT NULL").select("payment_id").collect()
    captured = r.payments.where("payment_status = 'succeeded' AND order_id IS NOT NULL").select("payment_id").distinct().collect()
    assert sorted(x[0] for x in found + kept) == sorted(x[0] for x in captured)


def test_repeated_rows_and_no_rows_change_nothing_in_the_review(spark):
    feed = spark.createDataFrame(planted(40), PAYMENT)
    once = second_charge_review(feed).orderBy("payment_id").collect()
    assert second_charge_review(feed.union(feed)).orderBy("payment_id").collect() == once
    assert second_charge_review(feed.limit(0)).collect() == []


def allocated(spark, captures, refunds, **options):
    refunds = [(i, o, m(a), s, START + dt.timedelta(days=d) if d is not None else None) for i, o, a, s, d in refunds]
    found = refund_allocation(spark.createDataFrame(captures, PAYMENT), spark.createDataFrame(refunds, REFUND), **options)
    return sorted(((r.refund_id, r.payment_id, r.allocated_amount) for r in found.collect()), key=str)


def test_refunds_repay_captures_first_in_first_out(spark):
    captures = [capture(1, 7, "10.00", dt.timedelta(hours=2)), capture(2, 7, "20.00", dt.timedelta(hours=1)),
                capture(3, 7, "5.00", dated=False), capture(4, 7, "99.00", status="failed"), capture(2, 7, "20.00", dt.timedelta(hours=1))]
    refunds = [(1, 7, "15.00", "completed", 5), (2, 7, "12.50", "completed", 6), (3, 7, "9.00", "completed", None),
               (4, 7, "1.00", "pending", None), (5, 8, "3.00", "completed", 1), (6, 7, "0.00", "completed", 1)]
    assert allocated(spark, captures, refunds) == [
        (1, 2, m("15.00")), (2, 1, m("7.50")), (2, 2, m("5.00")), (3, 1, m("2.50")), (3, 3, m("5.00")),
        (3, None, m("1.50")), (5, None, m("3.00"))]


def test_an_order_cut_into_stretches_gives_the_same_allocations(spark):
    captures = [capture(i, 7, f"{1 + i % 9}.{i % 100:02}", dt.timedelta(hours=i % 50)) for i in range(300)]
    captures.append(capture(999, 7, "5000.00", dt.timedelta(hours=20)))
    refunds = [(i, 7, f"{1 + i * i % 40}.{i % 7}5", "completed", i % 11) for i in range(350)]
    whole = allocated(spark, captures, refunds)
    assert allocated(spark, captures, refunds, stretch_rows=7) == whole
    per_refund = {}
    for refund_id, _, money in whole:
        per_refund[refund_id] = per_refund.get(refund_id, Decimal(0)) + money
    assert per_refund == {i: m(a) for i, _, a, _, _ in refunds}


def test_reserve_predicts_the_refunds_that_came_later(spark):
    location, as_of = data_folder("sf0.1"), "2025-01-01 00:00:00"
    rows = jobs.refund_reserve_run(spark, location, as_of).collect()
    ledger = jobs.order_revenue_ledger(spark, location).where(f"revenue_category = 'recognisable' AND paid_at < '{as_of}'")
    later = (jobs.stage_refunds(spark, location).where(f"refund_status = 'completed' AND refunded_at >= '{as_of}'")
             .dropDuplicates(["refund_id"]).select("order_id", F.col("refund_amount").alias("later")))
    came = {(r.month, r.currency): r.n for r in ledger.select("order_id", "paid_at", "currency").distinct().join(later, "order_id")
            .groupBy(F.trunc("paid_at", "month").alias("month"), "currency").agg(F.count("*").alias("n")).collect()}
    usd = [r for r in rows if r.currency == "USD"]
    actual = sum(n for (_, currency), n in came.items() if currency == "USD")
    assert abs(sum(r.expected_refunds for r in usd) - actual) <= 0.25 * actual
    large = [r for r in rows if r.expected_refunds >= 20]
    held = [r.low <= came.get((r.month, r.currency), 0) <= r.high for r in large]
    assert len(large) >= 3 and sum(held) >= 0.75 * len(held)
    assert all(r.high <= 2 * r.expected_refunds for r in large)


def test_reserve_ignores_what_happens_after_the_close(spark):
    location = data_folder("sf0.001")
    r = Reconciliation.from_location(spark, location)
    charged, cut = jobs._charged(r), "2025-01-01 00:00:00"
    as_known = refund_reserve(charged.where(f"paid_at < '{cut}'"), r.refunds.where(f"refunded_at < '{cut}'"), cut)
    assert refund_reserve(charged, r.refunds, cut).collect() == as_known.collect()
    assert refund_reserve(charged, r.refunds, "2000-01-01 00:00:00").collect() == []
