"""Drift and silence of feeds that arrive bit by bit."""

import datetime as dt

import pytest

from cashbridge.plans.drift import FeedProfiles
from cashbridge.sources.feeds import FEED_TABLES
from cashbridge.streaming.silence import FeedSilence
from tests.fixture import fixture_feeds, m, order_rows


def orders(start, days, amount):
    """Made-up orders: forty a day with amounts around ``amount``."""
    return [(1000 * d + i, 1, "completed", m(f"{amount + i}.00"), "USD", start + dt.timedelta(days=d), None)
            for d in range(days) for i in range(40)]


def distances(profiles):
    return {r.month.month: (r.value_count, r.distance, r.drifted) for r in profiles.drift().where("feed = 'orders'").collect()}


def test_a_shifted_month_is_flagged_and_days_can_be_taken_in_again(spark, scratch_dir):
    january, feb, march = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = orders(january, 31, 10) + orders(feb, 29, 10) + orders(march, 31, 25)
    feeds = fixture_feeds(spark, orders=rows)
    profiles = FeedProfiles(spark, scratch_dir)
    profiles.take_in(feeds, end="2024-02-15")
    profiles.take_in(feeds, first="2024-02-15")
    expected = {2: (29 * 40, pytest.approx(0, abs=0.02), False), 3: (31 * 40, pytest.approx(15 / 40, abs=0.02), True)}
    assert distances(profiles) == expected
    profiles.take_in(feeds, "2024-03-01", "2024-03-11")
    assert distances(profiles) == expected
    # A day summed up again after its rows were withdrawn is empty.
    profiles.take_in(fixture_feeds(spark, orders=[]), "2024-03-01", "2024-03-02")
    assert distances(profiles)[3][0] == 30 * 40


def add_orders(spark, root, times):
    rows = [(i, *row[1:5], t, t) for i, (row, t) in enumerate(zip(order_rows() * 9, times))]
    spark.createDataFrame(rows, FEED_TABLES["orders"][1]).coalesce(1).write.mode("append").parquet(f"{root}/raw_orders.parquet")


def test_silence_is_reported_without_new_rows_and_mended_by_late_ones(spark, scratch_dir):
    locations = {feed: f"{scratch_dir}/{table}.parquet" for feed, (table, _) in FEED_TABLES.items()}
    for feed in ("payments", "refunds", "shipping"):
        spark.createDataFrame([], FEED_TABLES[feed][1]).write.parquet(locations[feed])
    day = lambda d, hour=0: dt.datetime(2024, 5, d, hour)
    silences = lambda monitor, as_of: sorted(tuple(r)[1:] for r in monitor.silences(as_of).collect())
    monitor = FeedSilence(spark, f"{scratch_dir}/monitor")
    add_orders(spark, scratch_dir, [day(1), day(2), day(6)])
    monitor.follow(locations)
    assert silences(monitor, "2024-05-06 12:00:00") == [(day(2), day(6), 4 * 86400, "error")]
    assert silences(monitor, "2024-05-08 00:00:00")[1] == (day(6), None, 2 * 86400, "warn")
    # Late rows split the silence into a shorter one; the same file is not read twice by a new monitor.
    add_orders(spark, scratch_dir, [day(3, 6), day(4, 20), day(4, 20)])
    monitor = FeedSilence(spark, f"{scratch_dir}/monitor")
    monitor.follow(locations)
    assert silences(monitor, "2024-05-06 12:00:00") == [(day(3, 6), day(4, 20), 38 * 3600, "warn")]
    add_orders(spark, scratch_dir, [day(4)])
    monitor.follow(locations)
    assert silences(monitor, "2024-05-06 12:00:00") == [(day(2), day(3, 6), 30 * 3600, "pass")]
