"""Laws the reports must satisfy on any input, checked on the sample and odd-row tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashbridge import jobs
from tests.conftest import data_folder

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_policies_keep_orders_and_cash(spark, folder):
    rows = jobs.compare_policies(spark, data_folder(folder)).groupBy("policy").agg(
        F.sum("orders").alias("orders"), F.sum("cash_collected").alias("cash")
    ).collect()
    assert len(rows) == 2 and rows[0]["orders"] == rows[1]["orders"] and rows[0]["cash"] == rows[1]["cash"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_only_recognisable_rows_recognise_revenue(spark, folder):
    for row in jobs.revenue_category_summary(spark, data_folder(folder)).collect():
        if row["revenue_category"] != "recognisable":
            assert row["recognised"] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_currency_months_add_up_to_months(spark, folder):
    loc = data_folder(folder)
    amounts = ["gross_revenue", "refunds_as_booked", "refunds_matched_to_sale", "net_as_reported", "net_matched", "distortion"]
    split = jobs.revenue_by_month_currency(spark, loc).groupBy("month").agg(*[F.sum(a).alias(a) for a in amounts])
    whole = {r["month"]: r for r in jobs.revenue_by_month(spark, loc).collect()}
    for row in split.collect():
        if row["month"] is None:
            continue
        assert all(row[a] == whole[row["month"]][a] for a in amounts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_deferred_cash_rolls_forward_to_zero(spark, folder):
    rows = jobs.deferred_cash_rollforward(spark, data_folder(folder)).orderBy("month").collect()
    assert rows[0]["opening"] == 0 and rows[-1]["closing"] == 0
    assert sum(r["received"] for r in rows) == sum(r["earned"] for r in rows)
    for before, after in zip(rows, rows[1:]):
        assert after["opening"] == before["closing"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_never_adds_rows_and_settlements_are_per_order(spark, folder):
    loc = data_folder(folder)
    counts = jobs.dedup_counts(spark, loc).first()
    assert counts["after_dedup"] <= counts["before_dedup"]
    settled = jobs.settle_payments(spark, loc)
    assert settled.count() == settled.select("order_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_keeps_every_order(spark, folder):
    loc = data_folder(folder)
    ledger_ids = jobs.order_revenue_ledger(spark, loc).select("order_id").distinct().count()
    assert ledger_ids == jobs.stage_orders(spark, loc).select("order_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_bridge_has_ten_steps_and_step_nine_is_seven_plus_eight(spark, folder):
    rows = {r["step"]: r["amount"] for r in jobs.revenue_bridge(spark, data_folder(folder)).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[9] == rows[7] + rows[8]
    assert rows[2] <= Decimal("0")
