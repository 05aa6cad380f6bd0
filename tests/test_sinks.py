"""Published tables: a new publication replaces the old one; listings ignore hidden files."""

import os

from cashbridge.sources.sinks import TableStore, publish_table, publish_view
from tests import fixture


def test_publish_table_replaces_previous_publication(spark, scratch_dir):
    feeds = fixture.fixture_feeds(spark)
    root = f"{scratch_dir}/published"
    first = publish_table(feeds.orders, root, "orders")
    assert first.count() == 10
    second = publish_table(feeds.orders.limit(3), root, "orders")
    assert second.count() == 3
    assert TableStore(spark, root).read("orders").count() == 3


def test_store_ignores_hidden_files_and_reads_markers_without_attempt(spark, scratch_dir):
    feeds = fixture.fixture_feeds(spark)
    root = f"{scratch_dir}/store"
    store = TableStore(spark, root)
    store.publish({"orders": feeds.orders}, run_id="run-1")
    # A checksum file beside the markers, as a local Hadoop file system writes them.
    open(f"{root}/commits/.zzz-run-9@x.crc", "w").close()
    assert store.current_run() == "run-1"
    # A run stored with tables directly under the run folder and a bare marker.
    feeds.orders.limit(2).write.parquet(f"{root}/runs/run-2/orders")
    open(f"{root}/commits/run-2", "w").close()
    assert store.current_run() == "run-2"
    assert store.read("orders").count() == 2
    assert sorted(os.listdir(f"{root}/commits"))


def test_publish_view_exposes_sql(spark):
    feeds = fixture.fixture_feeds(spark)
    publish_view(feeds.orders, "fixture_orders")
    assert spark.sql("SELECT count(*) AS n FROM fixture_orders").first()["n"] == 10
