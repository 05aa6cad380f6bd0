"""Stored tables survive restarts: other session settings, other clocks, and stops between steps."""

import pytest
from pyspark.sql import functions as F

from cashbridge.operators.settlement import settle_payments
from cashbridge.plans.build import Reconciliation
from cashbridge.sources import sinks
from cashbridge.sources.feeds import FEED_TABLES, read_raw_feeds
from cashbridge.sources.staging import stage_payments
from cashbridge.streaming.restatement import MonthRevenueRestatement
from cashbridge.streaming.settlements import SettlementIngest
from tests.conftest import data_folder


def rows(df):
    return sorted(map(repr, df.collect()))


def test_settlements_reopened_with_other_partitions_and_an_earlier_clock(spark, scratch_dir, monkeypatch):
    payments = read_raw_feeds(spark, data_folder("sf0.001")).payments
    last = payments.agg(F.max("payment_id")).first()[0]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        SettlementIngest(spark, scratch_dir).merge_batch(payments.where(F.col("payment_id") != last), 0)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        monkeypatch.setattr(sinks, "new_run_id", lambda: "19990101T000000000000-00000000")
        reopened = SettlementIngest(spark, scratch_dir)
        reopened.merge_batch(payments.where(F.col("payment_id") == last), 1)
        assert reopened.table.buckets == 4
        assert rows(reopened.result()) == rows(settle_payments(stage_payments(payments)).select(reopened.result().columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("step", ["ledger", "report"])
def test_months_are_restated_after_a_stop_between_steps(spark, scratch_dir, monkeypatch, step):
    raw = read_raw_feeds(spark, data_folder("sf0.001"))
    parts = []
    for feed, (_, schema) in FEED_TABLES.items():
        others = [F.lit(None).cast(s).alias(f) if f != feed else F.struct(*schema.fieldNames()).alias(f)
                  for f, (_, s) in FEED_TABLES.items()]
        parts.append(raw.feed(feed).select(F.lit(feed).alias("feed"), *others))
    batch = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])

    def stop(*_):
        raise RuntimeError("stopped")

    target = MonthRevenueRestatement(spark, scratch_dir, 4)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        if step == "ledger":
            patch.setattr(target.ledger.feeds, "mark_applied", stop)
        else:
            patch.setattr(target, "_restate", stop)
        target.apply(batch, 0)
    again = MonthRevenueRestatement(spark, scratch_dir, 9)
    again.apply(batch, 0)
    again.apply(batch, 0)
    assert rows(again.report()) == rows(Reconciliation.from_raw(raw).revenue_by_month())
