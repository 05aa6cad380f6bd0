"""Streams, incremental merges, run history and published runs agree with the batch rules."""

import os
import uuid

from pyspark.sql import functions as F

from cashbridge.operators.settlement import settle_payments
from cashbridge.plans.build import Reconciliation
from cashbridge.plans.history import LedgerHistory, merge_history, order_states
from cashbridge.plans.incremental import IncrementalLedger
from cashbridge.plans.nightly import reconcile_revenue_run
from cashbridge.sources.feeds import RAW_PAYMENTS, RawFeeds
from cashbridge.sources.sinks import TableStore, storage_root
from cashbridge.sources.staging import stage_payments
from cashbridge.sources.streams import BucketedTable
from cashbridge.streaming.gateway import (
    failure_rate_sliding_stream,
    hourly_cash,
    hourly_gateway_cash_stream,
    sliding_failure_rates,
)
from cashbridge.streaming.restatement import MonthRevenueRestatement
from cashbridge.streaming.settlements import SettlementIngest
from tests import fixture


def rows(df):
    return sorted(map(repr, df.collect()))


def write_files(spark, rows_, schema, folder, chunks):
    """Write ``rows_`` as one Parquet file per chunk, in the given order, under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        part = [rows_[j] for j in chunk]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    return folder


def payment_files(spark, scratch, order):
    pays = fixture.payment_rows()
    chunks = [[i] for i in order]
    src = f"{scratch}/payments_src"
    write_files(spark, pays, RAW_PAYMENTS, src, chunks)
    return pays, src


def stream_folder(spark, src, dst, parts):
    """Expose the chosen source parts as files of one folder the stream reads."""
    os.makedirs(dst, exist_ok=True)
    for p in parts:
        df = spark.read.parquet(f"{src}/part{p:03d}")
        df.coalesce(1).write.mode("overwrite").parquet(f"{dst}/tmp{p:03d}")
        for name in os.listdir(f"{dst}/tmp{p:03d}"):
            if name.endswith(".parquet"):
                os.replace(f"{dst}/tmp{p:03d}/{name}", f"{dst}/f{p:03d}.parquet")


def test_settlement_stream_matches_batch_in_any_order_with_restart(spark, scratch_dir):
    n = len(fixture.PAYMENTS)
    # Undated and later captures arrive first; the earliest capture of order 2 arrives last.
    order = list(reversed(range(n)))
    pays, src = payment_files(spark, scratch_dir, order)
    feed = f"{scratch_dir}/payments_feed"
    store = f"{scratch_dir}/settlements_store"
    stream_folder(spark, src, feed, range(0, n // 2))
    SettlementIngest(spark, store, buckets=4).run(feed, max_files_per_trigger=2)
    stream_folder(spark, src, feed, range(n // 2, n))
    result = SettlementIngest(spark, store, buckets=4).run(feed, max_files_per_trigger=3)
    batch = settle_payments(stage_payments(spark.createDataFrame(pays, RAW_PAYMENTS)))
    assert rows(result) == rows(batch)


def test_gateway_windows_match_batch(spark, scratch_dir):
    pays, src = payment_files(spark, scratch_dir, range(len(fixture.PAYMENTS)))
    feed = f"{scratch_dir}/feed"
    stream_folder(spark, src, feed, range(len(fixture.PAYMENTS)))
    staged = stage_payments(spark.createDataFrame(pays, RAW_PAYMENTS))
    hourly = hourly_gateway_cash_stream(spark, feed, f"{scratch_dir}/h", max_files_per_trigger=4)
    assert rows(hourly) == rows(hourly_cash(staged))
    sliding = failure_rate_sliding_stream(spark, feed, f"{scratch_dir}/s", max_files_per_trigger=5)
    assert rows(sliding) == rows(sliding_failure_rates(staged))


def test_incremental_ledger_is_idempotent_and_complete(spark, scratch_dir):
    feeds = fixture.fixture_feeds(spark)
    ledger = IncrementalLedger(spark, f"{scratch_dir}/inc", buckets=4)
    cut = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    times = {"orders": "updated_at", "payments": "attempted_at", "refunds": "requested_at", "shipping": "shipped_at"}
    early = {f: feeds.feed(f).where(F.col(c).isNull() | (F.col(c) < cut)) for f, c in times.items()}
    late = {f: feeds.feed(f).where(F.col(c) >= cut) for f, c in times.items()}
    ledger.apply_batch("0", early)
    # An attempt that stopped after storing its raw rows, before marking the batch.
    for feed, df in late.items():
        ledger.feeds.append(feed, df, "stopped-attempt")
    ledger.apply_batch("1", late)
    ledger.apply_batch("1", late)
    expected = Reconciliation.from_raw(feeds).ledger
    assert rows(ledger.current()) == rows(expected)


def test_month_restatement_stream(spark, scratch_dir):
    feeds = fixture.fixture_feeds(spark)
    locations = {}
    for feed, df in feeds.as_dict().items():
        folder = f"{scratch_dir}/{feed}"
        data = df.collect()
        write_files(spark, data, df.schema, f"{folder}_src", [[i] for i in range(len(data))])
        stream_folder(spark, f"{folder}_src", folder, range(len(data)))
        locations[feed] = folder
    job = MonthRevenueRestatement(spark, f"{scratch_dir}/month", buckets=4)
    report = job.run(locations, max_files_per_trigger=3)
    assert rows(report) == rows(Reconciliation.from_raw(feeds).revenue_by_month())


def test_history_opens_and_closes_intervals(spark, scratch_dir):
    feeds = fixture.fixture_feeds(spark)
    full = Reconciliation.from_raw(feeds).ledger
    no_refunds = Reconciliation.from_raw(RawFeeds(
        orders=feeds.orders, payments=feeds.payments,
        refunds=feeds.refunds.limit(0), shipping=feeds.shipping,
    )).ledger
    history = LedgerHistory(spark, f"{scratch_dir}/hist")
    history.record(no_refunds, "2024-02-01 00:00:00")
    out = history.record(full, "2024-04-01 00:00:00")
    changed = {r["order_id"] for r in out.where(~F.col("is_current")).collect()}
    assert changed == {2}
    assert out.where(F.col("is_current")).count() == 10
    again = history.record(full, "2024-04-01 00:00:00")
    assert rows(again) == rows(out)
    assert merge_history(None, order_states(full), "2024-01-01").count() == 10


def test_nightly_run_replaces_tables_atomically(spark, scratch_dir, tmp_path):
    folder = str(tmp_path / "feeds")
    feeds = fixture.fixture_feeds(spark)
    for feed, df in feeds.as_dict().items():
        df.write.parquet(f"{folder}/raw_{feed}.parquet")
    store_root = f"{scratch_dir}/nightly"
    first = reconcile_revenue_run(spark, folder, store_root, run_id="run-1")
    store = TableStore(spark, store_root)
    # A run that stops before committing leaves the previous run readable.
    store.write("run-2", "ledger", first.limit(1))
    assert store.current_run() == "run-1"
    second = reconcile_revenue_run(spark, folder, store_root, run_id="run-3")
    assert rows(first) == rows(second)
    assert rows(store.read("revenue_bridge")) == rows(Reconciliation.from_raw(feeds).revenue_bridge())
    assert spark.sql("SELECT count(*) AS n FROM settlements").first()["n"] == 8


def test_retry_sessions_stream_matches_batch_with_boundary_gaps(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal

    from cashbridge.operators.sessions import retry_sessions
    from cashbridge.streaming.sessions import RetrySessionStream

    base = dt.datetime(2024, 3, 1, 12, 0)
    minute = dt.timedelta(minutes=1)
    # Made-up attempts: equal times, a gap of exactly 30 minutes (same session),
    # a gap of 30 minutes and one microsecond (new session), and a NULL order.
    times = [base, base, base + 10 * minute, base + 40 * minute,
             base + 70 * minute + dt.timedelta(microseconds=1), base + 5 * minute]
    orders = [500, 500, 500, 500, 500, None]
    rows_ = [
        (9000 + i, oid, "failed" if i < 3 else "succeeded", Decimal("1.00"), "USD", "card", Decimal("0.00"), ts, None)
        for i, (oid, ts) in enumerate(zip(orders, times))
    ] + fixture.payment_rows()
    src = f"{scratch_dir}/src"
    order = list(reversed(range(len(rows_))))
    chunks = [order[i:i + 5] for i in range(0, len(order), 5)]
    write_files(spark, rows_, RAW_PAYMENTS, src, chunks)
    feed = f"{scratch_dir}/feed"
    stream_folder(spark, src, feed, range(len(chunks)))
    result = RetrySessionStream(spark, f"{scratch_dir}/sessions", buckets=4).run(feed, max_files_per_trigger=2)
    batch = retry_sessions(stage_payments(spark.createDataFrame(rows_, RAW_PAYMENTS)))
    assert rows(result) == rows(batch)
    mine = sorted((r["session_start"], r["attempts"]) for r in batch.where("order_id = 500").collect())
    assert mine == [(base, 4), (base + 70 * minute + dt.timedelta(microseconds=1), 1)]


def test_replaced_keys_meet_stored_rows_in_one_shuffle(spark, monkeypatch):
    table = BucketedTable(spark, storage_root(spark, "replaced_keys", uuid.uuid4().hex), "id", 3)
    rows = lambda *values: table.with_bucket(spark.createDataFrame(values, "id long, value string"))
    table.replace_keys(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), [0, 1, 2], "first")
    plans = []
    write = table._add_version
    monkeypatch.setattr(table, "_add_version", lambda df, batch: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, batch)))
    table.replace_keys(rows((1, "x"), (2, "y"), (2, "z")), [0, 1, 2], "second")
    found = sorted((r.id or 0, r.value) for r in table.read().collect())
    assert found == [(0, "e"), (1, "x"), (2, "y"), (2, "z"), (3, "d")]
    assert plans[0].count("Exchange") == 1
